"""Top-k selection, with limits applied map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import sum_or_zero


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows per group by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit map-side for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`,
    which avoids shuffling an entire skewed group to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group by `order_by`."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def top_groups(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """Return the top `k` non-null keys by total, with `rank`. Ties are broken by ascending key."""
    totals = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(sum_or_zero(measure).alias(measure))
    )
    order_by = [F.desc(measure), F.asc(key)]
    return top_n_per_group(totals.orderBy(*order_by).limit(k), [], order_by, k, "rank")


def filter_to_top_groups(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """Keep rows in the `k` groups with the largest totals, adding each group's `rank`."""
    top_keys = top_groups(df, key, measure, k).select(key, "rank")
    return df.join(F.broadcast(top_keys), key)


def mark_best(
    candidates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    flag_col: str = "is_best",
) -> DataFrame:
    """Flag the first row per group. Groups must be small, such as grid search candidates."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates.withColumn(flag_col, row_number == 1)
