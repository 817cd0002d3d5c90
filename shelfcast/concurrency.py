"""Helpers to improve cluster utilization for small jobs and compute-heavy rows."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_THREADS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions in a thread pool, inheriting the caller's job group and context."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def partition_count(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, with a minimum of one partition per core."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to process relative to their size.

    An explicit partition count prevents adaptive query execution from coalescing the partitions.
    """
    return df.repartition(partition_count(df.sparkSession), *keys)
