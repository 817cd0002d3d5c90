"""DuckDB reference query for the closed-form ARIMA(1,1,0) forecast."""

from shelfcast.plans.common_sql import DAILY_SERIES

AUTOREGRESSIVE_FORECAST = f"""
WITH changes AS (
    SELECT *, y - lag(y) OVER days AS w, lag(y) OVER days - lag(y, 2) OVER days AS w_before
    FROM {DAILY_SERIES} WINDOW days AS (PARTITION BY store_nbr, family ORDER BY ds)),
models AS (
    SELECT store_nbr, family, max(ds) AS last_ds, arg_max(y, ds) AS last_y,
           coalesce(arg_max(w, ds), 0) AS last_w,
           coalesce(sum(w * w_before) / nullif(sum(w_before * w_before), 0), 0) AS phi
    FROM changes GROUP BY ALL)
SELECT store_nbr, family, step, last_ds + step AS ds, phi, abs(phi) < 1 AS stable,
       last_y + last_w * sum(pow(phi, step)) OVER (PARTITION BY store_nbr, family ORDER BY step)
           AS yhat
FROM (SELECT *, unnest(range(1, 17))::INT AS step FROM models)
"""
