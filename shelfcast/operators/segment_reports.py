"""Sales reports by store, location and product family.

The `store_totals` and `daily_store_totals` arguments are outputs of `aggregate_sales_totals`,
grouped by store and by store and date, respectively.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import calendar
from shelfcast.functions.values import prefixed_label, sum_or_zero
from shelfcast.operators.enrichment import join_stores, join_stores_to_totals
from shelfcast.operators.ordered import number_rows
from shelfcast.operators.quantiles import MEDIAN, describe
from shelfcast.operators.ranking import filter_to_top_groups, top_groups
from shelfcast.operators.regression import slope
from shelfcast.operators.totals import roll_up, aggregate_sales_totals
from shelfcast.sources.schemas import SERIES_KEYS


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Return exactly one row with the total, exact median, mean and maximum of row-level sales."""
    stats = describe(sales, "sales", quantiles=MEDIAN)
    return stats.select(
        *[
            F.col(name).alias(f"{name}_sales")
            for name in ("total", "median", "mean", "max")
        ]
    )


def top_stores_timeline(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return daily sales for the whole chain (rank 0) and its top `k` stores by sales."""
    chain_sales = sales.groupBy("date").agg(sum_or_zero("sales").alias("sales"))
    store_sales = _build_top_k_timelines(sales, "store_nbr", k)
    return chain_sales.select(
        F.lit("Global").alias("series"), F.lit(0).alias("rank"), "date", "sales"
    ).unionByName(
        store_sales.withColumn(
            "series", prefixed_label("Store", F.col("store_nbr"))
        ).drop("store_nbr")
    )


def top_families_timeline(sales: DataFrame, k: int = 12) -> DataFrame:
    """Return daily sales for the top `k` product families by sales."""
    return _build_top_k_timelines(sales, "family", k)


def top_state_sales(
    store_totals: DataFrame, stores: DataFrame, k: int = 15
) -> DataFrame:
    """Return the top `k` states by sales."""
    top_states = top_groups(
        join_stores_to_totals(store_totals, stores), "state", "sales", k
    )
    return top_states.select("state", "rank", "sales")


def city_sales_rollup(store_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank cities by sales and add an 'All Cities' total row with rank 0."""
    enriched_totals = join_stores_to_totals(store_totals, stores).filter(
        F.col("city").isNotNull()
    )
    city_totals = roll_up(enriched_totals, "city").select(
        "city", "sales", (-F.col("sales")).alias("_order")
    )
    ranked = number_rows(city_totals, [], ["_order", "city"], "rank")
    grand_total = city_totals.agg(
        F.lit(0).alias("rank"),
        F.lit("All Cities").alias("city"),
        sum_or_zero("sales").alias("sales"),
    )
    return grand_total.unionByName(
        ranked.select(F.col("rank").cast("int"), "city", "sales")
    )


def store_type_daily_sales(
    daily_store_totals: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return daily sales for each store type."""
    enriched_totals = join_stores_to_totals(daily_store_totals, stores).filter(
        F.col("store_type").isNotNull()
    )
    label = prefixed_label("Store Type", F.col("store_type")).alias("label")
    return roll_up(enriched_totals, "date", "store_type").select(
        "date", "store_type", label, "sales"
    )


def sales_by_state_and_type(store_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales by state and store type, with subtotals for each and a grand total."""
    enriched_totals = join_stores_to_totals(store_totals, stores).dropna(
        subset=["state", "store_type"]
    )
    levels = F.lit(["cell", "state", "type", "total"])
    cube = enriched_totals.cube("state", "store_type").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("sales").alias("total_sales"),
        F.try_divide(F.sum("sales"), F.sum("n_sales")).alias("avg_sales"),
    )
    return cube.fillna("ALL", ["state", "store_type"]).select(
        "level", "state", "store_type", "n_rows", "total_sales", "avg_sales"
    )


def city_monthly_kpis(
    sales: DataFrame, stores: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Compute monthly KPIs per city, with an exact median, optionally filtered to `cities`."""
    keys = ["city", "month_start"]
    city_filter = (
        F.col("city").isNotNull()
        if cities is None
        else F.col("city").isin(list(cities))
    )
    sales_with_month = sales.withColumn("month_start", calendar.month_start("date"))
    monthly_store_totals = join_stores_to_totals(
        aggregate_sales_totals(sales_with_month, "store_nbr", "month_start"), stores
    )
    counts = (
        monthly_store_totals.filter(city_filter)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_stores"))
    )
    stats = describe(
        join_stores(sales_with_month, stores).filter(city_filter), "sales", keys, MEDIAN
    )
    return counts.join(stats, keys, "left").select(
        *counts.columns,
        F.coalesce("total", F.lit(0.0)).alias("total_sales"),
        *[F.col(name).alias(f"{name}_sales") for name in ("mean", "max", "median")],
    )


def compute_promotion_effect(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute each group's mean sales with and without promotions, and uplift per promoted item."""
    is_promoted = F.col("onpromotion") > 0
    return (
        sales.dropna(subset=["sales", "onpromotion"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.when(is_promoted, F.col("sales"))).alias("promoted_avg"),
            F.avg(F.when(~is_promoted, F.col("sales"))).alias("regular_avg"),
            slope("sales", "onpromotion").alias("slope"),
        )
    )


def _build_top_k_timelines(sales: DataFrame, key: str, k: int) -> DataFrame:
    top_k_sales = filter_to_top_groups(sales, key, "sales", k)
    return top_k_sales.groupBy(key, "rank", "date").agg(
        sum_or_zero("sales").alias("sales")
    )
