"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by several downstream steps is written once and read back. Unlike a cache, the written
table survives executor loss and gives the planner accurate size statistics for choosing joins.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import filesystem

# Directories created so far in the innermost `scratch_scope`; None if no scope is active.
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfcast-")
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that lasts until its `scratch_scope` or the application exits."""
    return _create_dir(spark, _scope.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created inside a `with` block when it exits.

    Yields a function that materializes a DataFrame in the parent scope, so it outlives the block.
    """
    parent_scope, created_dirs = _scope.get(), []
    token = _scope.set(created_dirs)
    try:
        yield lambda df: _write_and_read(spark, df, _create_dir(spark, parent_scope))
    finally:
        _scope.reset(token)
        for path in created_dirs:
            fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a `scratch_scope`. Its result may read only inputs and its published tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. `partition_by` enables partition pruning."""
    spark = df.sparkSession
    return _write_and_read(
        spark, df, create_scratch_dir(spark), partition_by, compression
    )


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a new `scratch_scope` and yield it, read back through `spark`."""
    with scratch_scope(spark):
        yield _write_and_read(spark, df, create_scratch_dir(spark))


def _create_dir(spark: SparkSession, scope: list[str] | None) -> str:
    path = f"{get_checkpoint_dir(spark)}/shelfcast-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if scope is not None:
        scope.append(path)
    return path


def _write_and_read(
    spark: SparkSession,
    df: DataFrame,
    scratch_dir: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    df.write.parquet(
        f"{scratch_dir}/rows", partitionBy=list(partition_by), compression=compression
    )
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
