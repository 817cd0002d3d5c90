"""Jobs and queries for the sales dashboard tables. Input rows are not deduplicated."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.values import sum_or_zero
from shelfcast.operators import calendar_reports, segment_reports
from shelfcast.operators.totals import roll_up, aggregate_sales_totals
from shelfcast.sources.scratch import materialize, releases_scratch, create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables

# Column summed for each table's control total. Unlisted tables default to `sales`.
_CONTROL_COLUMNS = {
    "sales_kpis": "median_sales",
    "month_of_year_box": "median",
    "weekday_avg_sales": "avg_sales",
    "daily_metric_means": "avg_sales",
}


def build_dashboard_tables(
    sales: DataFrame, stores: DataFrame, oil_prices: DataFrame
) -> dict[str, DataFrame]:
    """Build the eleven dashboard tables, keyed by name.

    The sales history is aggregated once by store and date and once by family and date. All tables
    derive from these two aggregates except `sales_kpis`, which needs the row-level median.
    """
    daily_store_totals, daily_family_totals, kpis = run_concurrently(
        sales.sparkSession,
        lambda: materialize(aggregate_sales_totals(sales, "store_nbr", "date")),
        lambda: materialize(aggregate_sales_totals(sales, "family", "date")),
        lambda: segment_reports.sales_kpis(sales),
    )
    daily_totals = roll_up(daily_family_totals, "date")
    store_totals = roll_up(daily_store_totals, "store_nbr")
    return {
        "sales_kpis": kpis,
        "top_stores_timeline": segment_reports.top_stores_timeline(daily_store_totals),
        "top_families_timeline": segment_reports.top_families_timeline(
            daily_family_totals
        ),
        "month_of_year_box": calendar_reports.month_of_year_box(daily_totals),
        "weekday_avg_sales": calendar_reports.weekday_avg_sales(daily_totals),
        "oil_sales_regression": calendar_reports.oil_sales_line(
            daily_totals, oil_prices
        ),
        "city_sales_rollup": segment_reports.city_sales_rollup(store_totals, stores),
        "top_state_sales": segment_reports.top_state_sales(store_totals, stores),
        "store_type_daily_sales": segment_reports.store_type_daily_sales(
            daily_store_totals, stores
        ),
        "monthly_sales_trend": calendar_reports.monthly_sales(daily_totals),
        "daily_metric_means": calendar_reports.daily_metric_means(
            daily_totals, oil_prices
        ),
    }


@releases_scratch
def run_dashboard_refresh(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Replace all dashboard tables in one commit and return their row counts and control totals."""
    tables = SourceTables(spark, input_dir)
    dashboard_tables = build_dashboard_tables(
        tables["sales_history"], tables["stores"], tables["oil_prices"]
    )
    with TableStore(spark, output_dir).commit() as commit:
        published = commit.replace_all(dashboard_tables)
    control_totals = [
        table.agg(
            F.lit(name).alias("figure"),
            F.count("*").alias("row_count"),
            sum_or_zero(_CONTROL_COLUMNS.get(name, "sales")).alias("control_total"),
        )
        for name, table in published.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard to a scratch directory and return row counts and control totals."""
    return run_dashboard_refresh(spark, data_dir, create_scratch_dir(spark))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, exact median, mean and maximum of row-level sales."""
    return segment_reports.sales_kpis(SourceTables(spark, data_dir)["sales_history"])


def top_stores_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales for the whole chain and its top five stores by sales."""
    daily_store_totals = _load_sales_totals(
        SourceTables(spark, data_dir), "store_nbr", "date"
    )
    return segment_reports.top_stores_timeline(
        _materialize_daily_sales(daily_store_totals, "store_nbr")
    )


def top_families_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales for the top twelve product families by sales."""
    daily_family_totals = _load_sales_totals(
        SourceTables(spark, data_dir), "family", "date"
    )
    return segment_reports.top_families_timeline(
        _materialize_daily_sales(daily_family_totals, "family")
    )


def month_of_year_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of monthly sales for each month of the year."""
    return calendar_reports.month_of_year_box(
        _load_sales_totals(SourceTables(spark, data_dir), "date")
    )


def weekday_avg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average sales by weekday, per year and across all years."""
    return calendar_reports.weekday_avg_sales(
        _load_sales_totals(SourceTables(spark, data_dir), "date")
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per calendar month."""
    return calendar_reports.monthly_sales(
        _load_sales_totals(SourceTables(spark, data_dir), "date")
    )


def oil_sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales and oil prices with the regression line and its R-squared."""
    tables = SourceTables(spark, data_dir)
    return calendar_reports.oil_sales_line(
        _load_sales_totals(tables, "date"), tables["oil_prices"]
    )


def daily_metric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily means of sales, promotions and oil price."""
    tables = SourceTables(spark, data_dir)
    return calendar_reports.daily_metric_means(
        _load_sales_totals(tables, "date"), tables["oil_prices"]
    )


def city_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities ranked by sales, plus a grand total row."""
    tables = SourceTables(spark, data_dir)
    return segment_reports.city_sales_rollup(
        _load_sales_totals(tables, "store_nbr"), tables["stores"]
    )


def top_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen states by sales."""
    tables = SourceTables(spark, data_dir)
    return segment_reports.top_state_sales(
        _load_sales_totals(tables, "store_nbr"), tables["stores"]
    )


def store_type_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales for each store type."""
    tables = SourceTables(spark, data_dir)
    daily_store_totals = _load_sales_totals(tables, "store_nbr", "date")
    return segment_reports.store_type_daily_sales(daily_store_totals, tables["stores"])


def city_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales KPIs for each city and month."""
    tables = SourceTables(spark, data_dir)
    return segment_reports.city_monthly_kpis(tables["sales_history"], tables["stores"])


def _load_sales_totals(tables: SourceTables, *keys: str) -> DataFrame:
    return aggregate_sales_totals(tables["sales_history"], *keys)


def _materialize_daily_sales(daily_totals: DataFrame, key: str) -> DataFrame:
    """Materialize daily totals, which timelines read repeatedly, to scan the history only once."""
    return materialize(daily_totals.select(key, "date", "sales"))
