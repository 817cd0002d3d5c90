"""DuckDB reference queries for the dashboard."""

from shelfcast.plans.common_sql import REPORTING_ROWS, SALES, nan_to_null_sql

_TOTAL_SALES = "coalesce(sum(sales), 0)"

SALES_KPIS = f"""
SELECT {_TOTAL_SALES} AS total_sales, median(sales) AS median_sales, avg(sales) AS mean_sales,
       max(sales) AS max_sales
FROM {SALES}
"""


def _sales_ranking_sql(key: str) -> str:
    return f"""(
SELECT {key}, (row_number() OVER (ORDER BY {_TOTAL_SALES} DESC, {key}))::INT AS rank, {_TOTAL_SALES} AS total
FROM {SALES} LEFT JOIN stores USING (store_nbr) WHERE {key} IS NOT NULL GROUP BY {key}
)"""


TOP_STORES_TIMELINE = f"""
SELECT 'Global' AS series, 0 AS rank, date, {_TOTAL_SALES} AS sales FROM {SALES} GROUP BY date
UNION ALL
SELECT 'Store ' || store_nbr, rank, date, {_TOTAL_SALES}
FROM {SALES} JOIN {_sales_ranking_sql("store_nbr")} USING (store_nbr) WHERE rank <= 5 GROUP BY ALL
"""

TOP_FAMILIES_TIMELINE = f"""
SELECT family, rank, date, {_TOTAL_SALES} AS sales
FROM {SALES} JOIN {_sales_ranking_sql("family")} USING (family) WHERE rank <= 12 GROUP BY ALL
"""


def _box_quantile_sql(quantile: float) -> str:
    position = f"least(greatest({quantile} * len(peers) + 0.5, 1), len(peers))"
    lower, upper = (
        f"peers[{round_fn}({position})::INT]" for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


MONTH_OF_YEAR_BOX = f"""
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, month(date)::INT AS month,
           {_TOTAL_SALES} AS sales
    FROM {SALES} GROUP BY ALL),
boxes AS (
    SELECT month, len(peers)::INT AS n_years, {_box_quantile_sql(0.25)} AS q1,
           {_box_quantile_sql(0.5)} AS median, {_box_quantile_sql(0.75)} AS q3
    FROM (SELECT month, list(sales ORDER BY sales) AS peers FROM months GROUP BY month)),
fenced AS (
    SELECT *, sales < q1 - 1.5 * (q3 - q1) OR sales > q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM months JOIN boxes USING (month))
SELECT * EXCLUDE (is_outlier),
       least(q1, min(sales) FILTER (NOT is_outlier) OVER (PARTITION BY month)) AS whisker_low,
       greatest(q3, max(sales) FILTER (NOT is_outlier) OVER (PARTITION BY month)) AS whisker_high,
       is_outlier
FROM fenced
"""

WEEKDAY_AVG_SALES = f"""
WITH dated AS (
    SELECT unnest([year(date)::VARCHAR, 'All Years Average']) AS period, dayname(date) AS week_day,
           sales
    FROM {SALES}),
grid AS (
    SELECT period, unnest(range(7))::INT AS position,
           unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
               AS week_day
    FROM (SELECT period FROM dated UNION SELECT 'All Years Average'))
SELECT period, week_day, position, avg(sales) AS avg_sales
FROM grid LEFT JOIN dated USING (period, week_day) GROUP BY ALL
"""

OIL_SALES_REGRESSION = f"""
WITH days AS (
    SELECT date, dcoilwtico, sum(sales) AS sales
    FROM {REPORTING_ROWS} WHERE dcoilwtico IS NOT NULL AND sales IS NOT NULL GROUP BY ALL)
SELECT *, {nan_to_null_sql("regr_slope(sales, dcoilwtico) OVER ()")} AS slope,
       avg(sales) OVER () - slope * avg(dcoilwtico) OVER () AS intercept,
       pow({nan_to_null_sql("corr(sales, dcoilwtico) OVER ()")}, 2) AS r_squared,
       intercept + slope * dcoilwtico AS fitted_sales
FROM days
"""

CITY_SALES_ROLLUP = f"""
SELECT rank, city, total AS sales FROM {_sales_ranking_sql("city")}
UNION ALL SELECT 0, 'All Cities', coalesce(sum(total), 0) FROM {_sales_ranking_sql("city")}
"""

TOP_STATE_SALES = f"SELECT state, rank, total AS sales FROM {_sales_ranking_sql('state')} WHERE rank <= 15"

STORE_TYPE_DAILY_SALES = f"""
SELECT date, store_type, 'Store Type ' || store_type AS label, {_TOTAL_SALES} AS sales
FROM {REPORTING_ROWS} WHERE store_type IS NOT NULL GROUP BY ALL
"""

MONTHLY_SALES_TREND = f"""
SELECT year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%Y-%m') AS year_month,
       strftime(date, '%b') AS month_name, {_TOTAL_SALES} AS sales
FROM {SALES} GROUP BY ALL
"""

DAILY_METRIC_MEANS = f"""
SELECT date, avg(sales) AS avg_sales, avg(onpromotion) AS avg_onpromotion,
       avg(dcoilwtico) AS avg_price
FROM {REPORTING_ROWS} GROUP BY date
"""

CITY_MONTHLY_KPIS = f"""
SELECT city, date_trunc('month', date)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT store_nbr) AS n_stores, {_TOTAL_SALES} AS total_sales, avg(sales) AS mean_sales,
       max(sales) AS max_sales, median(sales) AS median_sales
FROM {REPORTING_ROWS} WHERE city IS NOT NULL GROUP BY ALL
"""

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS figure, count(*) AS row_count,
               coalesce(sum({control_col}), 0) AS control_total
        FROM ({query})"""
    for table_name, query, control_col in [
        ("sales_kpis", SALES_KPIS, "median_sales"),
        ("top_stores_timeline", TOP_STORES_TIMELINE, "sales"),
        ("top_families_timeline", TOP_FAMILIES_TIMELINE, "sales"),
        ("month_of_year_box", MONTH_OF_YEAR_BOX, "median"),
        ("weekday_avg_sales", WEEKDAY_AVG_SALES, "avg_sales"),
        ("oil_sales_regression", OIL_SALES_REGRESSION, "sales"),
        ("city_sales_rollup", CITY_SALES_ROLLUP, "sales"),
        ("top_state_sales", TOP_STATE_SALES, "sales"),
        ("store_type_daily_sales", STORE_TYPE_DAILY_SALES, "sales"),
        ("monthly_sales_trend", MONTHLY_SALES_TREND, "sales"),
        ("daily_metric_means", DAILY_METRIC_MEANS, "avg_sales"),
    ]
)
