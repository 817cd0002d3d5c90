"""DuckDB reference queries for the prediction streams' final output tables."""

from shelfcast.plans.common_sql import (
    IS_BREACH,
    MAE,
    PREDICTIONS_WITH_ACTUALS,
    PCT_ERROR,
    LOGGED_PREDICTIONS,
    RMSE,
)
from shelfcast.plans.monitoring_sql import with_drift_sql
from shelfcast.plans.releases_sql import CURRENT_VERSIONS
from shelfcast.plans.scoring_sql import USABLE_MODELS, with_prediction_sql

_REQUESTS_WITH_MODELS = f"""(
SELECT * FROM (SELECT DISTINCT * FROM forecast_requests)
LEFT JOIN {CURRENT_VERSIONS} USING (store_nbr, family)
LEFT JOIN (SELECT * EXCLUDE (store_nbr, family) FROM {USABLE_MODELS}) USING (run_id)
)"""

STREAM_SCORE_REQUESTS = f"""
SELECT id, date, store_nbr, family, version_nbr, run_id,
       CASE WHEN version_nbr IS NULL THEN 'no_production'
            WHEN train_start IS NULL THEN 'no_saved_model' ELSE 'scored' END AS status,
       yhat
FROM {with_prediction_sql(_REQUESTS_WITH_MODELS, "date")}
"""

STREAM_ERROR_ALERTS = f"SELECT *, {PCT_ERROR} AS error_pct FROM {PREDICTIONS_WITH_ACTUALS} WHERE {IS_BREACH}"

_WEEKLY_ERRORS = f"""
SELECT run_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS n_points, {MAE} AS mae,
       {RMSE} AS rmse
FROM {LOGGED_PREDICTIONS} WHERE run_id IS NOT NULL GROUP BY ALL
"""

STREAM_WEEKLY_DRIFT = f"""
SELECT run_id, week_start, n_points, mae, rmse, status FROM {with_drift_sql(_WEEKLY_ERRORS)}
"""
