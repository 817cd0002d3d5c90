"""DuckDB SQL for the daily time series queries."""

from shelfcast.plans.common_sql import DAILY_SERIES

RESAMPLE_DAILY_SERIES = f"SELECT * FROM {DAILY_SERIES}"

CHRONOLOGICAL_SPLIT_SUMMARY = f"""
WITH days AS (
    SELECT *, CASE WHEN 5 * row_number() OVER (PARTITION BY store_nbr, family ORDER BY ds)
                        <= 4 * count(*) OVER (PARTITION BY store_nbr, family)
                   THEN 'train' ELSE 'test' END AS split
    FROM {DAILY_SERIES})
SELECT store_nbr, family, split, count(*) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds,
       sum(y) AS total_y, count(*) FILTER (y = 0) AS zero_days
FROM days GROUP BY ALL
"""

FUTURE_FRAME_WITH_HOLIDAYS = """
WITH spans AS (
    SELECT store_nbr, min(date) AS first_ds, (max(date) - min(date) + 1)::INT AS n,
           4 * n // 5 AS n_train
    FROM sales_history GROUP BY store_nbr),
days AS (
    SELECT *, first_ds + i AS ds,
           strftime(ds, '%m-%d') IN ('12-25', '12-26') AND year(ds) <= year(first_ds + n_train - 1)
               AS is_christmas
    FROM (SELECT *, unnest(range(n))::INT AS i FROM spans WHERE n_train >= 2))
SELECT store_nbr, ds, i >= n_train AS is_future, i / (n_train - 1) AS t,
       CASE WHEN is_christmas THEN 'christmas' END AS holiday,
       CASE WHEN is_christmas THEN (day(ds) - 25)::INT END AS holiday_offset
FROM days
"""
