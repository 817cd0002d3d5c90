"""Skew-tolerant cumulative calculations over ordered groups.

A standard window processes each group in one task. Here rows are first range-partitioned into
evenly sized partitions (slices), so a large group spans many of them. Windows run within each
partition, and results from preceding partitions come from a summary with one row per group and
partition. The sort order must be ascending and should be unique within a group, because rows with
equal sort keys cannot be split across partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

_SLICE = "_slice"
_PIECE = "_piece"


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive cumulative sum `running_<name>` and group sum `total_<name>`."""
    partitioned = _range_partition(df, keys, order_by)
    local_sums = {
        f"running_{name}": F.sum(measure).over(_running_piece_window(order_by))
        for name, measure in measures.items()
    }
    if len(partitioned.inputFiles()) == 1:
        # All rows are in one partition, so no cross-partition offsets are needed.
        local_window = Window.partitionBy(_PIECE)
        totals = {
            f"total_{name}": F.sum(m).over(local_window) for name, m in measures.items()
        }
        return partitioned.withColumns(local_sums | totals).drop(_SLICE, _PIECE)

    group_window = Window.partitionBy(*keys)
    partition_totals = partitioned.groupBy(*keys, _SLICE).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = partition_totals.select(
        _piece(keys),
        *[
            F.sum(name).over(_preceding_slices_window(keys)).alias(f"running_{name}")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in measures],
    )
    global_sums = {
        name: F.coalesce(name, F.lit(0)) + expr for name, expr in local_sums.items()
    }
    return (
        partitioned.join(offsets, _PIECE).withColumns(global_sums).drop(_SLICE, _PIECE)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column `output_col`."""
    numbered = running_sums(df, keys, order_by, {"_rows": F.lit(1)})
    return numbered.withColumnRenamed("running__rows", output_col).drop("total__rows")


def forward_fill(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str = "filled",
) -> DataFrame:
    """Forward-fill nulls within each group, with unbounded lookback, and flag the filled rows."""
    partitioned = _range_partition(df, keys, order_by)
    value = F.col(column)
    # Only a partition's last non-null value can fill later ones, so broadcast one row for each.
    non_null_record = F.when(value.isNotNull(), F.struct(*keys, *order_by, column))
    preceding_values = (
        partitioned.groupBy(_SLICE)
        .agg(F.max(non_null_record).alias("_last"))
        .select(
            _SLICE, F.max("_last").over(_preceding_slices_window([])).alias("_last")
        )
    )
    same_group = F.lit(True)
    for key in keys:
        same_group &= F.col("_last")[key].eqNullSafe(F.col(key))
    last_value = F.coalesce(
        F.last(value, ignorenulls=True).over(_running_piece_window(order_by)),
        F.when(same_group, F.col("_last")[column]),
    )
    return (
        partitioned.join(F.broadcast(preceding_values), _SLICE)
        .withColumns(
            {column: last_value, flag_col: value.isNull() & last_value.isNotNull()}
        )
        .drop(_SLICE, _PIECE, "_last")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition ids stable across both reads.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_SLICE, F.spark_partition_id())).select(
        "*", _piece(keys)
    )


def _piece(keys: Sequence[str]) -> Column:
    """Return a composite key of group and partition id. The struct makes joins on it null-safe."""
    return F.struct(*keys, _SLICE).alias(_PIECE)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_piece_window(order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(_PIECE).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
