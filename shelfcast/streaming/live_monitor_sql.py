"""DuckDB reference queries for the live monitor's final output tables."""

from shelfcast.plans.common_sql import MAE, PCT_ERROR, RMSE
from shelfcast.plans.monitoring_sql import HALT_AT_FIRST_BREACH

STREAM_LIVE_MONITOR = f"""
SELECT store_nbr, family, bool_or(is_breach) AS halted,
       max(point_id) FILTER (is_breach) AS halt_point_id, count(*) AS n_processed,
       {MAE} AS mae, {RMSE} AS rmse, avg({PCT_ERROR}) AS mape
FROM ({HALT_AT_FIRST_BREACH}) GROUP BY store_nbr, family
"""

STREAM_HALT = f"""
SELECT point_id, store_nbr, family, y, yhat, {PCT_ERROR} AS error_pct, is_breach
FROM ({HALT_AT_FIRST_BREACH})
"""
