"""DuckDB reference queries for the sales streams' final output tables."""

from shelfcast.plans.common_sql import DISTINCT_SALES, cleaned_rows_sql

STREAM_CLEAN_SALES = f"""
SELECT * EXCLUDE (year, month, day, week_day, weekend) FROM {cleaned_rows_sql(DISTINCT_SALES)}
"""

STREAM_DAILY_TOTALS = f"""
SELECT store_nbr, date, count(*) AS n_rows, coalesce(sum(sales), 0) AS y
FROM {DISTINCT_SALES} GROUP BY ALL
"""
