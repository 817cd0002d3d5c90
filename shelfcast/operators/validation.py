"""Data quality checks for inputs that would silently distort joins, encoding or daily series."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import sum_or_zero
from shelfcast.operators.cleaning import HOLIDAY_PRIORITY, drop_transferred
from shelfcast.operators.enrichment import Dimensions
from shelfcast.operators.joins import join_calendar
from shelfcast.sources.scratch import materialize


def validate_sources(
    sales: DataFrame, requests: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return one row per check with `check_name`, `n_found` and `passed` (no violations found)."""
    daily_counts = materialize(_aggregate_by_series_day(sales))
    check_results = [
        _run_checks(
            daily_counts,
            repeated_history_rows=sum_or_zero(F.col("n_rows") - F.col("n_ids")),
            split_days=F.count_if(F.col("n_ids") > 1),
            **{name: sum_or_zero(name) for name in _invalid_row_conditions()},
        ),
        _check_date_coverage(daily_counts, dimensions.oil_prices),
        _run_checks(
            _find_unmatched_rows(daily_counts, dimensions.stores, "store_nbr"),
            unlisted_store_rows=sum_or_zero("n_rows"),
        ),
        _run_checks(
            requests, repeated_request_rows=F.count("*") - F.count_distinct("id")
        ),
        _run_checks(
            _find_unmatched_rows(
                requests.withColumn("n_rows", F.lit(1)), daily_counts, "family"
            ),
            unseen_family_requests=sum_or_zero("n_rows"),
        ),
        _check_holiday_events(dimensions.holiday_events),
    ]
    return reduce(DataFrame.unionByName, check_results).withColumn(
        "passed", F.col("n_found") == 0
    )


def _run_checks(df: DataFrame, **checks: Column) -> DataFrame:
    counts = df.agg(
        *[count.cast("bigint").alias(name) for name, count in checks.items()]
    )
    return counts.unpivot([], list(checks), "check_name", "n_found")


def _find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, join_key: str
) -> DataFrame:
    counts = df.groupBy(join_key).agg(F.sum("n_rows").alias("n_rows"))
    return counts.join(reference_df.select(join_key).distinct(), join_key, "left_anti")


def _invalid_row_conditions() -> dict[str, Column]:
    return {
        "missing_sales": F.col("sales").isNull(),
        "negative_sales": F.col("sales") < 0,
        "negative_promotions": F.col("onpromotion") < 0,
    }


def _aggregate_by_series_day(sales: DataFrame) -> DataFrame:
    """Count rows, distinct ids and violations per series and date, for all sales history checks."""
    daily_keys = ["date", "store_nbr", "family"]
    conditions = {"n_rows": F.lit(True), **_invalid_row_conditions()}
    posting_counts = sales.groupBy("id", *daily_keys).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return posting_counts.groupBy(*daily_keys).agg(
        F.count("*").alias("n_ids"), *[F.sum(name).alias(name) for name in conditions]
    )


def _check_date_coverage(daily_counts: DataFrame, oil_prices: DataFrame) -> DataFrame:
    observed_dates = daily_counts.select("date").distinct()
    n_expected_days = F.coalesce(
        F.date_diff(F.max("date"), F.min("date")) + 1, F.lit(0)
    )
    return _run_checks(
        join_calendar(
            observed_dates, oil_prices.select("date", F.lit(True).alias("has_oil_row"))
        ),
        absent_days=n_expected_days - F.count("*"),
        days_without_oil_row=F.count_if(F.col("has_oil_row").isNull()),
    )


def _check_holiday_events(holiday_events: DataFrame) -> DataFrame:
    event_counts = (
        drop_transferred(holiday_events)
        .groupBy("date")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(F.col("type").isin(list(HOLIDAY_PRIORITY))).alias("n_known"),
        )
    )
    return _run_checks(
        event_counts,
        competing_holiday_dates=F.count_if(F.col("n_entries") > 1),
        unknown_holiday_types=sum_or_zero(F.col("n_entries") - F.col("n_known")),
    )
