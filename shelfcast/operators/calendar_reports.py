"""Sales reports by calendar period.

Each report takes `daily_totals`, the sales history aggregated by date with `aggregate_sales_totals`.
That table has one row per day regardless of history size, which also bounds the windows used here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import calendar
from shelfcast.functions.values import (
    decimal_label,
    interpolate,
    sum_or_zero,
    whole_number_label,
)
from shelfcast.operators.enrichment import join_day_types, join_oil
from shelfcast.operators.joins import complete_domain
from shelfcast.operators.regression import with_trend_line
from shelfcast.operators.totals import mean_per_row, roll_up

# Day types in report display order.
DAY_TYPES = ("Holiday", "Transfer", "Additional", "Bridge", "Work Day", "Event")
ALL_YEARS = "All Years Average"
# Box-plot fences lie this many interquartile ranges outside the box.
_IQR_MULTIPLIER = 1.5


def sales_by_day_type(daily_totals: DataFrame, holiday_events: DataFrame) -> DataFrame:
    """Return labelled total and per-row mean sales for the six day types; missing types get 0."""
    by_type = roll_up(join_day_types(daily_totals, holiday_events), "day_type").select(
        "day_type",
        F.col("sales").alias("total_sales"),
        mean_per_row("sales").alias("avg_sales"),
    )
    report = complete_domain(
        by_type, "day_type", DAY_TYPES, {"total_sales": 0.0, "avg_sales": 0.0}
    )
    return report.withColumns(
        {
            "total_label": whole_number_label(F.col("total_sales")),
            "avg_label": decimal_label(F.col("avg_sales")),
        }
    )


def monthly_sales(daily_totals: DataFrame) -> DataFrame:
    """Return sales per calendar month, with labels for timeline and year-on-year charts."""
    return _roll_up_by_month(daily_totals).select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        calendar.year_month_label("month_start").alias("year_month"),
        calendar.month_name("month_start").alias("month_name"),
        "sales",
    )


def monthly_oil_price(daily_totals: DataFrame, oil_prices: DataFrame) -> DataFrame:
    """Return the mean oil price per month, weighting each day by its number of sales rows."""
    price = F.col("dcoilwtico")
    priced_rows = sum_or_zero(F.when(price.isNotNull(), F.col("n_rows")))
    return (
        join_oil(daily_totals, oil_prices)
        .groupBy(calendar.year_month_label("date").alias("year_month"))
        .agg(
            priced_rows.alias("priced_rows"),
            F.try_divide(F.sum(price * F.col("n_rows")), priced_rows).alias(
                "avg_price"
            ),
        )
    )


def promotion_sales_line(daily_totals: DataFrame) -> DataFrame:
    """Return monthly promotion and sales totals with a least-squares trend line."""
    monthly_totals = _roll_up_by_month(daily_totals).select(
        calendar.year_month_label("month_start").alias("year_month"),
        "onpromotion",
        "sales",
    )
    return with_trend_line(monthly_totals, "sales", "onpromotion").drop("r_squared")


def oil_sales_line(daily_totals: DataFrame, oil_prices: DataFrame) -> DataFrame:
    """Return daily sales and oil price with a least-squares line, dropping days missing either."""
    valid_days = join_oil(daily_totals, oil_prices).filter(
        F.col("dcoilwtico").isNotNull() & (F.col("n_sales") > 0)
    )
    return with_trend_line(
        valid_days.select("date", "dcoilwtico", "sales"), "sales", "dcoilwtico"
    )


def daily_metric_means(daily_totals: DataFrame, oil_prices: DataFrame) -> DataFrame:
    """Return per-row means of sales, promotions and oil price for each day."""
    return join_oil(daily_totals, oil_prices).select(
        "date",
        mean_per_row("sales").alias("avg_sales"),
        mean_per_row("onpromotion").alias("avg_onpromotion"),
        F.col("dcoilwtico").alias("avg_price"),
    )


def weekday_avg_sales(daily_totals: DataFrame) -> DataFrame:
    """Return per-row mean sales for all seven days of the week, per year and across all years."""

    def aggregate_weekday(weekday: int) -> Column:
        matches_day = calendar.weekday_index("date") == weekday
        sales, count = (
            F.sum(F.when(matches_day, F.col(name))) for name in ("sales", "n_sales")
        )
        return F.struct(
            F.lit(calendar.WEEKDAY_NAMES[weekday]).alias("week_day"),
            F.lit(weekday).alias("position"),
            F.try_divide(sales, count).alias("avg_sales"),
        )

    weekday_means = F.array(*map(aggregate_weekday, range(7))).alias("week")
    yearly = daily_totals.groupBy(F.year("date").cast("string").alias("period")).agg(
        weekday_means
    )
    overall = daily_totals.agg(F.lit(ALL_YEARS).alias("period"), weekday_means)
    return overall.unionByName(yearly).select("period", F.inline("week"))


def month_of_year_box(daily_totals: DataFrame) -> DataFrame:
    """Return monthly sales with box-plot statistics for the same month across all years."""
    month_window = Window.partitionBy("month")
    sales = F.col("sales")
    q1 = F.col("q1")
    q3 = F.col("q3")
    sorted_sales = F.array_sort(F.collect_list(sales).over(month_window))
    box_stats = (
        _roll_up_by_month(daily_totals)
        .select("month_start", F.month("month_start").alias("month"), "sales")
        .withColumn("_peers", sorted_sales)
        .withColumns(
            {
                "n_years": F.size("_peers"),
                "q1": _box_quantile(F.col("_peers"), 0.25),
                "median": _box_quantile(F.col("_peers"), 0.5),
                "q3": _box_quantile(F.col("_peers"), 0.75),
            }
        )
    )
    within_fences = sales.between(
        q1 - _IQR_MULTIPLIER * (q3 - q1), q3 + _IQR_MULTIPLIER * (q3 - q1)
    )
    return box_stats.drop("_peers").withColumns(
        {
            "whisker_low": F.least(
                q1, F.min(F.when(within_fences, sales)).over(month_window)
            ),
            "whisker_high": F.greatest(
                q3, F.max(F.when(within_fences, sales)).over(month_window)
            ),
            "is_outlier": ~within_fences,
        }
    )


def _roll_up_by_month(daily_totals: DataFrame) -> DataFrame:
    return roll_up(daily_totals, calendar.month_start("date").alias("month_start"))


def _box_quantile(sorted_values: Column, probability: float) -> Column:
    """Interpolate a box-plot quantile at position p*n - 0.5, unlike the summary statistics."""
    size = F.size(sorted_values)
    position = F.least(F.greatest(probability * size - 0.5, F.lit(0.0)), size - 1)
    low, high = (
        F.get(sorted_values, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return interpolate(low, high, position)
