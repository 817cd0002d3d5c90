"""Single-pass approximate profiling for tables too large to profile exactly.

Tasks summarise their rows in small mergeable sketches, and only the sketches are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import calendar
from shelfcast.operators.enrichment import join_stores_to_totals
from shelfcast.operators.quantiles import QUARTILES

# Quantile estimates have a relative rank error of at most 1/accuracy.
_QUANTILE_ACCURACY = 5_000
# A KLL sketch of this size has a rank error under 0.4%, regardless of the number of merges.
_KLL_SIZE = 800
# HyperLogLog with 2**14 registers has a standard error under 1%.
_HLL_BITS = 14


def approx_quantiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Estimate named quantiles from one shared sketch, so the estimates are monotonic."""
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [F.get(estimates, index).alias(name) for index, name in enumerate(quantiles)]


def approx_numeric_summary(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute exact count, mean, min and max, and approximate quartiles, per group and column."""

    def summarize_column(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.min(value).alias("min"),
            *approx_quantiles(value, QUARTILES),
            F.max(value).alias("max"),
        )

    summaries = df.groupBy(*keys).agg(
        F.array(*map(summarize_column, columns)).alias("summaries")
    )
    return summaries.select(*keys, F.inline("summaries"))


def approx_median_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute count, total, maximum and approximate median at chain, state, city and store level.

    Sketches are built once per store, then merged for the higher levels.
    """
    store_stats = (
        sales.filter(F.col("sales").isNotNull())
        .groupBy("store_nbr")
        .agg(
            F.count("*").alias("n"),
            F.sum("sales").alias("total_sales"),
            F.max("sales").alias("max_sales"),
            F.kll_sketch_agg_double("sales", _KLL_SIZE).alias("sketch"),
        )
    )
    metric_cols = ["n", "total_sales", "max_sales"]
    enriched_stats = join_stores_to_totals(store_stats, stores).withColumn(
        "chain", F.lit("ALL")
    )
    rollups = (
        enriched_stats.unpivot(
            [*metric_cols, "sketch"], ["chain", "state", "city"], "level", "name"
        )
        .filter(F.col("name").isNotNull())
        .groupBy("level", "name")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total_sales").alias("total_sales"),
            F.max("max_sales").alias("max_sales"),
            F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    store_name = F.col("store_nbr").cast("string")
    store_level = store_stats.withColumns({"level": F.lit("store"), "name": store_name})
    median = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias(
        "median_sales"
    )
    return rollups.unionByName(store_level.drop("store_nbr")).select(
        "level", "name", *metric_cols, median
    )


def approx_distinct_profile(sales: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids, stores, families and series per month and for 'ALL'."""
    columns_by_metric = {
        "n_ids": ["id"],
        "n_stores": ["store_nbr"],
        "n_families": ["family"],
        "n_series": ["store_nbr", "family"],
    }
    monthly_sketches = sales.groupBy(
        calendar.month_start("date").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS).alias(name)
            for name, columns in columns_by_metric.items()
        ],
    )
    periods = F.array(calendar.year_month_label("month_start"), F.lit("ALL"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in columns_by_metric
            ],
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. The self-union forces an estimate
    # from the registers alone, which is independent of row order, duplicates and partitioning.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
