"""DuckDB SQL for the exact exploratory queries."""

from shelfcast.plans.common_sql import REPORTING_ROWS, SALES, nan_to_null_sql

_ENRICHED_CTE = f"enriched AS MATERIALIZED {REPORTING_ROWS}"
_CORRELATION_COLUMNS = [
    "sales",
    "onpromotion",
    "dcoilwtico",
    "cluster",
    "year",
    "month",
    "day_of_week",
]

MISSING_VALUE_PROFILE = f"""
WITH {_ENRICHED_CTE},
counts AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM enriched)
           ON COLUMNS(*) INTO NAME column_name VALUE missing_count),
shaped AS (SELECT *, (SELECT count(*) FROM enriched) AS n_rows,
                  (count(*) OVER ())::INT AS n_columns
           FROM counts)
SELECT column_name, missing_count,
       round_even(10000 * missing_count / n_rows, 0) / 100 AS missing_pct, n_rows, n_columns
FROM shaped WHERE missing_count > 0
"""

NUMERIC_SUMMARY = f"WITH {_ENRICHED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
               quantile_cont(v, 0.75) AS p75, max(v) AS max
        FROM (SELECT {name}::DOUBLE AS v FROM enriched)"""
    for name in _CORRELATION_COLUMNS[:3]
)

SALES_BY_DAY_TYPE = f"""
WITH listed(day_type, position) AS (VALUES ('Holiday', 1), ('Transfer', 2), ('Additional', 3),
                                           ('Bridge', 4), ('Work Day', 5), ('Event', 6))
SELECT day_type, position, coalesce(sum(sales), 0) AS total_sales,
       CASE WHEN count(id) = 0 THEN 0 ELSE avg(sales) END AS avg_sales,
       format('{{:,}}', trunc(total_sales)::BIGINT) AS total_label,
       format('{{:,.2f}}', avg_sales) AS avg_label
FROM listed LEFT JOIN {REPORTING_ROWS} USING (day_type)
GROUP BY day_type, position
"""

MONTHLY_OIL_PRICE = f"""
SELECT strftime(date, '%Y-%m') AS year_month, count(dcoilwtico) AS priced_rows,
       avg(dcoilwtico) AS avg_price
FROM {REPORTING_ROWS} GROUP BY ALL
"""

PROMOTION_SALES_REGRESSION = f"""
WITH months AS (
    SELECT strftime(date, '%Y-%m') AS year_month,
           coalesce(sum(onpromotion), 0)::BIGINT AS onpromotion, coalesce(sum(sales), 0) AS sales
    FROM {SALES} GROUP BY ALL)
SELECT *, {nan_to_null_sql("regr_slope(sales, onpromotion) OVER ()")} AS slope,
       avg(sales) OVER () - slope * avg(onpromotion) OVER () AS intercept,
       intercept + slope * onpromotion AS fitted_sales
FROM months
"""

PROMOTION_EFFECT_BY_SERIES = f"""
SELECT store_nbr, family, count(*) AS n_rows,
       avg(sales) FILTER (onpromotion > 0) AS promoted_avg,
       avg(sales) FILTER (onpromotion <= 0) AS regular_avg,
       CASE WHEN count(DISTINCT onpromotion) > 1 THEN regr_slope(sales, onpromotion) END AS slope
FROM {SALES} WHERE sales IS NOT NULL AND onpromotion IS NOT NULL
GROUP BY store_nbr, family
"""

SALES_BY_STATE_AND_TYPE = f"""
SELECT ['cell', 'state', 'type', 'total'][grouping(r.state, r.store_type) + 1] AS level,
       coalesce(r.state, 'ALL') AS state, coalesce(r.store_type, 'ALL') AS store_type,
       count(*) AS n_rows, coalesce(sum(sales), 0) AS total_sales, avg(sales) AS avg_sales
FROM {REPORTING_ROWS} r WHERE r.state IS NOT NULL AND r.store_type IS NOT NULL
GROUP BY CUBE (r.state, r.store_type) HAVING count(*) > 0
"""

CORRELATION_MATRIX = f"WITH {_ENRICHED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS n,
               {nan_to_null_sql(f"corr({a}, {b})")} AS correlation
        FROM enriched""" for a in _CORRELATION_COLUMNS for b in _CORRELATION_COLUMNS
)


def _section_sql(name: str, source: str, label: str, **metrics: str) -> str:
    values = ", ".join(f"({expr})::DOUBLE" for expr in metrics.values())
    return f"""SELECT '{name}' AS section, {label} AS label, unnest({list(metrics)}) AS metric,
                      unnest([{values}]) AS value
               FROM ({source})"""


EXPLORATORY_REPORT = " UNION ALL ".join(
    [
        _section_sql(
            "shape", "FROM sales_history", "'all'", rows="count(*)", columns="15"
        ),
        _section_sql(
            "missing",
            MISSING_VALUE_PROFILE,
            "column_name",
            count="missing_count",
            percent="missing_pct",
        ),
        _section_sql(
            "summary",
            NUMERIC_SUMMARY,
            "column_name",
            count="n",
            **{
                name: name
                for name in ("mean", "std", "min", "p25", "p50", "p75", "max")
            },
        ),
        _section_sql(
            "day_type",
            SALES_BY_DAY_TYPE,
            "day_type",
            total_sales="total_sales",
            avg_sales="avg_sales",
        ),
        _section_sql(
            "month",
            f"FROM ({PROMOTION_SALES_REGRESSION}) JOIN ({MONTHLY_OIL_PRICE}) USING (year_month)",
            "year_month",
            sales="sales",
            onpromotion="onpromotion",
            oil_price="avg_price",
        ),
        _section_sql(
            "promotion_line",
            f"SELECT max(slope) AS a, max(intercept) AS b FROM ({PROMOTION_SALES_REGRESSION})",
            "'all'",
            slope="a",
            intercept="b",
        ),
    ]
)
