"""Shared subqueries for the DuckDB reference queries."""


def nan_to_null_sql(column: str) -> str:
    """Build a SQL expression that replaces NaN with null in a double column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


SALES = f"(SELECT * REPLACE ({nan_to_null_sql('sales')} AS sales) FROM sales_history)"

DISTINCT_SALES = f"(SELECT DISTINCT * FROM {SALES})"

DISTINCT_REQUESTS = """(
SELECT DISTINCT id, date, store_nbr, family, NULL::DOUBLE AS sales, onpromotion
FROM forecast_requests
)"""

FILLED_OIL = """(
SELECT o.date, quoted.dcoilwtico, quoted.date AS price_date
FROM oil_prices o
ASOF LEFT JOIN (SELECT * FROM oil_prices WHERE NOT isnan(dcoilwtico)) quoted
    ON o.date >= quoted.date
)"""

RESOLVED_HOLIDAYS = """(
SELECT date, src_pos, type,
       list_position(['Work Day', 'Holiday', 'Event', 'Bridge', 'Transfer', 'Additional'], type)
           AS priority,
       description
FROM holiday_events
WHERE transferred = false
QUALIFY row_number() OVER (PARTITION BY date ORDER BY priority DESC NULLS LAST, src_pos) = 1
)"""


def enriched(relation: str) -> str:
    """Build a subquery joining sales or request rows to their store, oil price and day type."""
    return f"""(
SELECT r.*, s.city, s.state, s.type AS store_type, s.cluster, o.dcoilwtico,
       coalesce(h.type, 'Work Day') AS day_type
FROM {relation} r
LEFT JOIN stores s ON s.store_nbr = r.store_nbr
LEFT JOIN {FILLED_OIL} o ON o.date = r.date
LEFT JOIN {RESOLVED_HOLIDAYS} h ON h.date = r.date
)"""


def cleaned_rows_sql(relation: str) -> str:
    """Build a subquery that prepares deduplicated sales or request rows as model input."""
    return f"""(
SELECT * REPLACE (CASE WHEN onpromotion >= 0 THEN ln(1.0 + onpromotion) END AS onpromotion),
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       dayname(date) AS week_day,
       CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS weekend
FROM {enriched(relation)}
)"""


REPORTING_ROWS = f"""(
SELECT *, year(date)::INT AS year, month(date)::INT AS month, (isodow(date) - 1)::INT AS day_of_week
FROM {enriched(SALES)}
)"""

DAILY_ACTUALS = f"""(
SELECT store_nbr, family, date AS ds, sum(sales) AS y FROM {DISTINCT_SALES} GROUP BY ALL
)"""

DAILY_SERIES = f"""(
SELECT store_nbr, family, ds, coalesce(y, 0) AS y
FROM (SELECT store_nbr, family, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS ds
      FROM sales_history GROUP BY store_nbr, family)
LEFT JOIN {DAILY_ACTUALS} USING (store_nbr, family, ds)
)"""

PREDICTIONS_WITH_ACTUALS = f"""(
SELECT run_id, ds, split, store_nbr, family, y, yhat
FROM (SELECT DISTINCT * FROM run_predictions WHERE NOT isnan(yhat))
JOIN model_runs USING (run_id)
JOIN {DAILY_ACTUALS} USING (store_nbr, family, ds)
WHERE y IS NOT NULL
)"""

LOGGED_PREDICTIONS = (
    "(SELECT DISTINCT * FROM prediction_log WHERE NOT isnan(y) AND NOT isnan(yhat))"
)

MAE = "avg(abs(y - yhat))"
RMSE = "sqrt(avg((y - yhat) * (y - yhat)))"
PCT_ERROR = "100 * abs(y - yhat) / nullif(abs(y), 0)"
IS_BREACH = "abs(y - yhat) > 0.25 * abs(y)"
