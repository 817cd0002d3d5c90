"""Exploratory report and profiling queries for the sales history. Rows are not deduplicated."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import (
    calendar_reports,
    enrichment,
    profiling,
    regression,
    segment_reports,
    sketches,
)
from shelfcast.operators.enrichment import Dimensions
from shelfcast.operators.regression import column_means
from shelfcast.operators.totals import roll_up, aggregate_sales_totals
from shelfcast.sources.scratch import materialize, create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables

CORRELATION_COLUMNS = (
    *profiling.SUMMARY_COLUMNS,
    "cluster",
    *enrichment.REPORT_CALENDAR_COLUMNS,
)


def build_report_sections(
    sales: DataFrame, dimensions: Dimensions
) -> dict[str, DataFrame]:
    """Build the report sections, keyed by name. Each has a `label` and one column per metric."""
    oil = dimensions.oil_prices
    daily_totals = materialize(aggregate_sales_totals(sales, "date"))
    store_totals = aggregate_sales_totals(sales, "store_nbr")
    counts = materialize(
        profiling.missing_counts(daily_totals, store_totals, dimensions.stores, oil)
    )
    summary = profiling.numeric_summary(enrichment.join_oil(sales, oil))
    day_type_sales = calendar_reports.sales_by_day_type(
        daily_totals, dimensions.holiday_events
    )
    promotion_fit = calendar_reports.promotion_sales_line(daily_totals)
    monthly_stats = promotion_fit.join(
        calendar_reports.monthly_oil_price(daily_totals, oil), "year_month"
    )
    overall_label = F.lit("all").alias("label")
    return {
        "shape": counts.select(
            overall_label, *_alias_columns(rows="n_rows", columns="n_columns")
        ),
        "missing": profiling.missing_profile(counts).select(
            *_alias_columns(
                label="column_name", count="missing_count", percent="missing_pct"
            )
        ),
        "summary": summary.withColumnsRenamed({"column_name": "label", "n": "count"}),
        "day_type": day_type_sales.select(
            *_alias_columns(label="day_type"), "total_sales", "avg_sales"
        ),
        "month": monthly_stats.select(
            *_alias_columns(label="year_month"),
            "sales",
            "onpromotion",
            *_alias_columns(oil_price="avg_price")
        ),
        "promotion_line": promotion_fit.agg(
            overall_label,
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
        ),
    }


def run_exploratory_report(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the report's sections, and return them as (section, label, metric, value) rows.

    Raises `InputError` before anything is written if an input cannot be loaded.
    """
    tables = SourceTables(spark, input_dir)
    sections = build_report_sections(tables["sales_history"], Dimensions.of(tables))
    with TableStore(spark, output_dir).commit() as commit:
        published = commit.replace_all(sections)
    unpivoted_sections = [
        profiling.unpivot_columns(section, section.columns[1:], ["label"]).select(
            F.lit(name).alias("section"),
            "label",
            *_alias_columns(metric="column_name"),
            "value"
        )
        for name, section in published.items()
    ]
    return reduce(DataFrame.unionByName, unpivoted_sections)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shape, missing values, statistics, day types, monthly trends and the promotion fit."""
    return run_exploratory_report(spark, data_dir, create_scratch_dir(spark))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values per column of the reporting table."""
    tables = SourceTables(spark, data_dir)
    store_day_totals = materialize(_load_sales_totals(tables, "store_nbr", "date"))
    daily_totals = roll_up(store_day_totals, "date")
    store_totals = roll_up(store_day_totals, "store_nbr")
    counts = profiling.missing_counts(
        daily_totals, store_totals, tables["stores"], tables["oil_prices"]
    )
    return profiling.missing_profile(counts)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for sales, promotions and oil price."""
    tables = SourceTables(spark, data_dir)
    with_oil = enrichment.join_oil(tables["sales_history"], tables["oil_prices"])
    return profiling.numeric_summary(with_oil)


def sales_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and average sales for each of the six day types."""
    tables = SourceTables(spark, data_dir)
    return calendar_reports.sales_by_day_type(
        _load_sales_totals(tables, "date"), tables["holiday_events"]
    )


def monthly_oil_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean oil price per month, weighted by sales row count."""
    tables = SourceTables(spark, data_dir)
    return calendar_reports.monthly_oil_price(
        _load_sales_totals(tables, "date"), tables["oil_prices"]
    )


def promotion_sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly promotion and sales totals with their fitted regression line."""
    return calendar_reports.promotion_sales_line(
        _load_sales_totals(SourceTables(spark, data_dir), "date")
    )


def promotion_effect_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of promotions on sales for each store and family."""
    return segment_reports.compute_promotion_effect(
        SourceTables(spark, data_dir)["sales_history"]
    )


def sales_by_state_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by state and store type, with subtotals and a grand total."""
    tables = SourceTables(spark, data_dir)
    return segment_reports.sales_by_state_and_type(
        _load_sales_totals(tables, "store_nbr"), tables["stores"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of sales, promotions, oil price, cluster and date parts."""
    tables = SourceTables(spark, data_dir)
    stores = tables["stores"]
    with_oil = enrichment.join_oil(tables["sales_history"], tables["oil_prices"])
    with_calendar = enrichment.add_report_columns(with_oil)
    # Compute the means used for centering before the store join, which may need a shuffle.
    fact_columns = [name for name in CORRELATION_COLUMNS if name != "cluster"]
    means = column_means(with_calendar, fact_columns) | column_means(
        stores, ["cluster"]
    )
    with_stores = enrichment.join_stores(with_calendar, stores)
    return regression.correlation_matrix(with_stores, CORRELATION_COLUMNS, means)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of sales and promotions per family."""
    sales = SourceTables(spark, data_dir)["sales_history"]
    return sketches.approx_numeric_summary(sales, ["sales", "onpromotion"], ["family"])


def approx_median_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up summary metrics, including an approximate median, from store to chain level."""
    tables = SourceTables(spark, data_dir)
    return sketches.approx_median_rollup(tables["sales_history"], tables["stores"])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of postings, stores, families and series per month."""
    return sketches.approx_distinct_profile(
        SourceTables(spark, data_dir)["sales_history"]
    )


def _load_sales_totals(tables: SourceTables, *keys: str) -> DataFrame:
    return aggregate_sales_totals(tables["sales_history"], *keys)


def _alias_columns(**source_columns: str) -> list[Column]:
    return [F.col(source).alias(name) for name, source in source_columns.items()]
