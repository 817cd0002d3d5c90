"""Exact quantiles and moments, computed without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import interpolate, sum_or_zero
from shelfcast.operators.ordered import running_sums

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MEDIAN = {"median": 0.5}


def describe(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute `n`, `total`, `mean`, sample `std`, `min`, `max` and exact `quantiles` per group.

    Nulls are ignored, and all-null groups are omitted. Quantile p is interpolated at 0-based
    position p*(n-1). Values are pre-aggregated into frequency counts before the first shuffle, and
    cumulative counts over the distinct values then locate the value at each position.
    """
    value, count = F.col("_value"), F.col("_count")
    value_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).cast("double").alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    cumulative = running_sums(
        value_counts, keys, ["_value"], {"n": count, "sum": value * count}
    )
    deviation = value - F.col("total_sum") / F.col("total_n")
    sum_squared_deviations = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(count * deviation * deviation)
    )
    return cumulative.groupBy(*keys).agg(
        sum_or_zero(count).alias("n"),
        sum_or_zero(value * count).alias("total"),
        (F.sum(value * count) / F.sum(count)).alias("mean"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.sum(count) - 1)).alias("std"),
        F.min(value).alias("min"),
        *[
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
        F.max(value).alias("max"),
    )


def _quantile(probability: float) -> Column:
    position = probability * (F.col("total_n") - 1)

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running_n") > index, F.col("_value")))

    return interpolate(
        get_value_at(F.floor(position)), get_value_at(F.ceil(position)), F.max(position)
    )
