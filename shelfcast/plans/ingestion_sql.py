"""DuckDB SQL for the ingestion queries that do not require archive extraction."""

from shelfcast.plans.common_sql import SALES

CSV_EXPORT_ROUND_TRIP = f"""
SELECT date, id, store_nbr, nullif(family, '') AS family, sales, onpromotion,
       nullif(city, '') AS city
FROM {SALES} LEFT JOIN stores USING (store_nbr)
"""

VALIDATE_SOURCES = f"""
WITH sales AS {SALES},
holidays AS (SELECT * FROM holiday_events WHERE transferred = false),
found(check_name, n) AS (
    SELECT 'repeated_history_rows',
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales)) FROM sales
    UNION ALL SELECT 'repeated_request_rows',
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM forecast_requests))
           FROM forecast_requests
    UNION ALL SELECT 'split_days', count(*) FROM (
           SELECT 1 FROM sales GROUP BY date, store_nbr, family HAVING count(DISTINCT id) > 1)
    UNION ALL SELECT 'unlisted_store_rows', count(*) FROM sales ANTI JOIN stores USING (store_nbr)
    UNION ALL SELECT 'missing_sales', count(*) FROM sales s WHERE s.sales IS NULL
    UNION ALL SELECT 'negative_sales', count(*) FROM sales s WHERE s.sales < 0
    UNION ALL SELECT 'negative_promotions', count(*) FROM sales WHERE onpromotion < 0
    UNION ALL SELECT 'absent_days', coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0)
           FROM sales
    UNION ALL SELECT 'days_without_oil_row', count(DISTINCT date)
           FROM sales ANTI JOIN oil_prices USING (date)
    UNION ALL SELECT 'unseen_family_requests', count(*)
           FROM forecast_requests ANTI JOIN sales USING (family)
    UNION ALL SELECT 'competing_holiday_dates', count(*) FROM (
           SELECT 1 FROM holidays GROUP BY date HAVING count(*) > 1)
    UNION ALL SELECT 'unknown_holiday_types', count(*) FROM holidays
           WHERE type IS NULL
              OR type NOT IN ('Holiday', 'Transfer', 'Additional', 'Bridge', 'Work Day', 'Event')
)
SELECT check_name, n::BIGINT AS n_found, n = 0 AS passed FROM found
"""
