"""DuckDB SQL for the exact monitoring queries."""

from shelfcast.plans.common_sql import (
    IS_BREACH,
    MAE,
    PCT_ERROR,
    LOGGED_PREDICTIONS,
    RMSE,
)
from shelfcast.plans.evaluation_sql import split_metrics_sql


def with_drift_sql(live_metrics_sql: str) -> str:
    """Build SQL adding baselines, drift status and a retrain flag to live `mae` and `rmse`."""
    return f"""(
SELECT live.*, base.mae AS baseline_mae, base.rmse AS baseline_rmse,
       CASE WHEN base.run_id IS NULL THEN 'No Baseline'
            WHEN live.mae > 1.25 * base.mae OR live.rmse > 1.25 * base.rmse THEN 'Drift Detected'
            ELSE 'Stable' END AS status,
       CASE WHEN live.mae > 1.5 * base.mae OR live.rmse > 1.5 * base.rmse THEN 'high'
            WHEN status = 'Drift Detected' THEN 'low' ELSE 'none' END AS severity,
       severity = 'high' AS retrain
FROM ({live_metrics_sql}) live LEFT JOIN {split_metrics_sql("train")} base ON base.run_id = live.run_id
)"""


_LIVE_ERRORS = f"""
SELECT run_id, count(*) AS n_points, count(*) FILTER ({IS_BREACH}) AS n_alerts, {MAE} AS mae,
       {RMSE} AS rmse
FROM {LOGGED_PREDICTIONS} WHERE run_id IS NOT NULL GROUP BY run_id
"""

MONITOR_MODEL_DRIFT = f"SELECT * FROM {with_drift_sql(_LIVE_ERRORS)}"

BASELINE_METRICS = f"""
SELECT run_id, mae AS baseline_mae, rmse AS baseline_rmse FROM {split_metrics_sql("train")}
"""

ERROR_ALERTS = f"""
SELECT point_id, ts::DATE AS day, run_id, store_nbr, family, y, yhat, abs(y - yhat) AS abs_error,
       {PCT_ERROR} AS error_pct
FROM {LOGGED_PREDICTIONS} WHERE {IS_BREACH}
"""

MONITORING_METRICS = f"""
SELECT store_nbr, family, count(*) AS n_points, count(*) FILTER (y = 0) AS zero_actuals,
       {MAE} AS mae, {RMSE} AS rmse, avg({PCT_ERROR}) AS mape,
       CASE WHEN mape IS NOT NULL THEN greatest(0, 100 - mape) END AS accuracy
FROM {LOGGED_PREDICTIONS} GROUP BY store_nbr, family
"""

ERROR_DISTRIBUTION = f"""
SELECT family, bucket, (10 * bucket)::DOUBLE AS lower_edge, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY family) AS share
FROM (SELECT family, floor((y - yhat) / 10)::BIGINT AS bucket FROM {LOGGED_PREDICTIONS})
GROUP BY family, bucket
"""

ERROR_TREND = f"""
SELECT DISTINCT store_nbr, family, day,
       count(*) OVER same_day AS n_points, {MAE} OVER same_day AS mae,
       count(*) OVER last_week AS trailing_points, {MAE} OVER last_week AS trailing_mae
FROM (SELECT *, ts::DATE AS day FROM {LOGGED_PREDICTIONS})
WINDOW same_day AS (PARTITION BY store_nbr, family, day),
       last_week AS (PARTITION BY store_nbr, family ORDER BY day
                     RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

HALT_AT_FIRST_BREACH = f"""
SELECT point_id, store_nbr, family, row_number() OVER earlier AS position, y, yhat,
       {IS_BREACH} AS is_breach
FROM {LOGGED_PREDICTIONS}
WINDOW earlier AS (PARTITION BY store_nbr, family ORDER BY ts, point_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) FILTER ({IS_BREACH}) OVER earlier = 0
"""
