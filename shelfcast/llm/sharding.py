"""Partition a corpus into byte-balanced shards using a k-d tree over its metadata.

Each shard covers a range of each chosen column, so similar rows are co-located. A node is split
at the exact weighted median of the column with the widest range relative to the whole corpus.
A node with an odd number of shards is split in proportion to its children's shard counts instead.

No input rows are shuffled: all medians of a level are found together by iterative histogram
refinement. The amount of data collected and broadcast is bounded by the number of shards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from shelfcast.llm.arrays import run_starts
from shelfcast.sources.scratch import materialize, scratch_scope

# A row's key along an axis is its scaled coordinate, followed by a hash of its id to break ties.
_COORDINATE_BITS = 30
_TIE_BITS = 32
_BUCKETS_PER_PASS = 1 << 16
_MIN_BUCKETS_PER_NODE = 16


class Axis(NamedTuple):
    """A metadata column and its coordinate range in the corpus."""

    column: str
    low: float
    high: float


class Split(NamedTuple):
    """A split that routes rows with key >= `cut` to `upper`. A node's id is its first shard id."""

    node: int
    axis: int
    cut: int
    upper: int


class _MedianSearch(NamedTuple):
    """The key range containing a node's split point and the remaining target weight below it."""

    node: int
    axis: int
    low: int
    high: int
    wanted: int
    upper: int


@dataclass(frozen=True)
class ShardTree:
    """A fitted k-d tree that assigns rows to shards, including rows not seen during fitting."""

    n_shards: int
    id_column: str
    axes: list[Axis]
    levels: list[list[Split]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `shard` column without shuffling rows or modifying other columns."""
        keys = _keys(df, self.axes, self.id_column)
        points = df.select(F.struct("*").alias("row"), keys, F.lit(0).alias("node"))
        for splits in self.levels:
            points = _apply_splits(points, splits)
        row = F.col("row").withField("shard", F.col("node").cast("int"))
        return points.select(row.alias("row")).select("row.*")


def fit_shard_tree(
    df: DataFrame,
    dimensions: Sequence[str],
    size_column: str,
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
    id_column: str = "doc_id",
) -> ShardTree:
    """Fit a tree whose leaves hold about `target_bytes`, or the total size divided by `n_shards`.

    Numbers, dates and timestamps are ordered by value, with null and NaN first; other types are
    ordered by hash. Ties are broken by id, so even a source or duplicate group spanning many shards
    is split evenly, and only duplicates with the same id must stay together. A null or negative
    size counts as 0. With too few rows, some shards stay empty.
    """
    axes = _measure_axes(df, dimensions)
    weight = F.greatest(F.col(size_column).cast("long"), F.lit(0)).alias("weight")
    levels = []
    with scratch_scope(df.sparkSession):
        points = materialize(df.select(_keys(df, axes, id_column), weight))
        points = points.withColumn("node", F.lit(0))
        if n_shards is None:
            n_shards = math.ceil(
                (points.agg(F.sum("weight")).first()[0] or 1) / target_bytes
            )
        shard_counts = {0: n_shards}
        while searches := _start_searches(points, len(axes), shard_counts):
            levels.append(_find_medians(points, searches))
            points = _apply_splits(points, levels[-1])
            for node, _, _, upper in levels[-1]:
                shard_counts[upper] = shard_counts[node] - (upper - node)
                shard_counts[node] = upper - node
    return ShardTree(n_shards, id_column, axes, levels)


def write_sharded(df: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard with one task per shard."""
    assigned = tree.assign(df).repartitionById(tree.n_shards, "shard")
    assigned.write.parquet(output_dir, partitionBy="shard")


def _coordinate(df: DataFrame, column: str) -> Column:
    data_type = df.schema[column].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return F.col(column).cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.nanvl(F.col(column).cast("double"), F.lit(None))
    return F.xxhash64(column).cast("double")


def _measure_axes(df: DataFrame, dimensions: Sequence[str]) -> list[Axis]:
    coordinates = [_coordinate(df, column) for column in dimensions]
    finite = [F.when(F.abs(value) < math.inf, value) for value in coordinates]
    ranges = df.agg(*[F.array(F.min(value), F.max(value)) for value in finite]).first()
    return [
        Axis(name, low or 0.0, high or 0.0)
        for name, (low, high) in zip(dimensions, ranges)
    ]


def _keys(df: DataFrame, axes: Sequence[Axis], id_column: str) -> Column:
    keys = []
    for column, low, high in axes:
        normalized = (_coordinate(df, column) - low) / (high - low or 1.0)
        clamped = F.least(F.greatest(normalized, F.lit(0.0)), F.lit(1.0))
        scaled = F.floor(clamped * ((1 << _COORDINATE_BITS) - 1))
        tiebreaker = F.shiftrightunsigned(
            F.xxhash64(F.lit(column), id_column), 64 - _TIE_BITS
        )
        keys.append(F.shiftleft(scaled, _TIE_BITS) + tiebreaker)
    return F.array(*keys).alias("keys")


def _start_searches(
    points: DataFrame, n_axes: int, shard_counts: dict[int, int]
) -> list[_MedianSearch]:
    """Start a median search on the widest axis of each non-empty node with multiple shards."""
    if max(shard_counts.values()) == 1:
        return []
    keys = [F.col("keys")[axis] for axis in range(n_axes)]
    node_stats = points.groupBy("node").agg(
        F.sum("weight"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    searches = []
    for node, weight, lows, highs in node_stats.collect():
        if n_lower := shard_counts[node] // 2:
            axis = int(
                np.ptp(np.right_shift([lows, highs], _TIE_BITS), axis=0).argmax()
            )
            target_weight = weight * n_lower // shard_counts[node]
            searches.append(
                _MedianSearch(
                    node, axis, lows[axis], highs[axis], target_weight, node + n_lower
                )
            )
    return searches


def _find_medians(points: DataFrame, searches: list[_MedianSearch]) -> list[Split]:
    """Narrow each search to the bucket that reaches its target weight until one key remains."""
    splits = []
    while searches:
        by_node = {search.node: search for search in searches}
        nodes, lows, highs, weights = _histograms(points, searches)
        searches = []
        starts = run_starts(nodes)
        for start, end in zip(starts, [*starts[1:], None]):
            search = by_node[nodes[start]]
            bucket = start + np.searchsorted(
                np.cumsum(weights[start:end]), search.wanted
            )
            remaining_weight = search.wanted - int(weights[start:bucket].sum())
            low, high = int(lows[bucket]), int(highs[bucket])
            if low < high:
                searches.append(
                    search._replace(low=low, high=high, wanted=remaining_weight)
                )
            else:
                split_point = (
                    low + 1 if 2 * remaining_weight >= weights[bucket] else low
                )
                splits.append(
                    Split(search.node, search.axis, split_point, search.upper)
                )
    return splits


def _histograms(points: DataFrame, searches: list[_MedianSearch]) -> list[np.ndarray]:
    """Return each non-empty bucket's node, min key, max key and weight, sorted by node and key."""
    n_buckets = max(_MIN_BUCKETS_PER_NODE, _BUCKETS_PER_PASS // len(searches))
    keyed = points.join(
        _broadcast_node_table(points.sparkSession, searches), "node"
    ).withColumn("key", _split_key())
    buckets = (
        keyed.filter(F.col("key").between(F.col("low"), F.col("high")))
        .groupBy(
            "node",
            F.expr(f"(key - low) div ((high - low) div {n_buckets} + 1)").alias("nth"),
        )
        .agg(F.min("key").alias("low"), F.max("key"), F.sum("weight"))
    )
    ordered = (
        buckets.drop("nth")
        .toArrow()
        .sort_by([("node", "ascending"), ("low", "ascending")])
    )
    return [column.to_numpy() for column in ordered.columns]


def _apply_splits(points: DataFrame, splits: list[Split]) -> DataFrame:
    joined = points.join(
        _broadcast_node_table(points.sparkSession, splits), "node", "left"
    )
    node = F.when(_split_key() >= F.col("cut"), F.col("upper")).otherwise(F.col("node"))
    return joined.withColumn("node", node).select(*points.columns)


def _split_key() -> Column:
    return F.get("keys", F.col("axis").cast("int"))


def _broadcast_node_table(
    spark: SparkSession, entries: Sequence[Split | _MedianSearch]
) -> DataFrame:
    return F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist([e._asdict() for e in entries]))
    )
