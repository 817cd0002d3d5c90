"""DuckDB SQL for the run evaluation queries."""

from shelfcast.plans.common_sql import (
    DAILY_SERIES,
    MAE,
    PREDICTIONS_WITH_ACTUALS,
    PCT_ERROR,
    RMSE,
    nan_to_null_sql,
)


def split_metrics_sql(split: str) -> str:
    """Build a subquery for each run's row count, MAE, RMSE and mean actual on the given split."""
    return f"""(
SELECT run_id, count(*) AS n, {MAE} AS mae, {RMSE} AS rmse, avg(y) AS mean_y
FROM {PREDICTIONS_WITH_ACTUALS} WHERE split = '{split}' GROUP BY run_id
)"""


PAIR_PREDICTIONS_WITH_ACTUALS = f"""
SELECT *, y - yhat AS error, abs(y - yhat) AS abs_error, (y - yhat) ** 2 AS squared_error,
       {PCT_ERROR} AS abs_pct_error
FROM {PREDICTIONS_WITH_ACTUALS}
"""

HOLDOUT_METRICS = f"""
SELECT run_id, count(*) AS n_days, count(*) FILTER (y = 0) AS zero_actuals, {MAE} AS mae,
       {RMSE} AS rmse, 100 * rmse / nullif(avg(y), 0) AS rmse_pct,
       CASE WHEN zero_actuals = 0 THEN avg({PCT_ERROR}) END AS mape
FROM (SELECT DISTINCT * FROM run_predictions WHERE split = 'test' AND NOT isnan(yhat))
JOIN model_runs USING (run_id)
JOIN {DAILY_SERIES} USING (store_nbr, family, ds)
GROUP BY run_id
"""

RUN_METRICS = f"""
SELECT run_id, model, status, params,
       coalesce(train.n, 0) AS n_train, coalesce(test.n, 0) AS n_test,
       train.mae AS train_mae, train.rmse AS train_rmse,
       test.mae AS test_mae, test.rmse AS test_rmse
FROM model_runs
LEFT JOIN {split_metrics_sql("train")} train USING (run_id)
LEFT JOIN {split_metrics_sql("test")} test USING (run_id)
"""

SELECT_BEST_RUNS = f"""
SELECT store_nbr, family, model, run_id, rmse AS test_rmse, mae AS test_mae,
       row_number() OVER (PARTITION BY store_nbr, family ORDER BY round(rmse, 6), run_id) = 1
           AS is_winner
FROM model_runs JOIN {split_metrics_sql("test")} USING (run_id)
WHERE status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY store_nbr, family, model
                           ORDER BY round(rmse, 6), run_id) = 1
"""

PARAMETER_LEADERBOARD = f"""
SELECT model, params, count(*) AS n_runs, count(DISTINCT (store_nbr, family)) AS n_series,
       avg(100 * rmse / mean_y) AS mean_score, median(100 * rmse / mean_y) AS median_score,
       (row_number() OVER (PARTITION BY model ORDER BY round(median_score, 6), params))::INT AS rank
FROM model_runs JOIN {split_metrics_sql("test")} USING (run_id)
WHERE status = 'FINISHED' AND params IS NOT NULL AND mean_y > 0
GROUP BY model, params
"""

LATEST_FORECAST_DAYS = f"""
SELECT run_id, ds, (row_number() OVER (PARTITION BY run_id ORDER BY ds DESC))::INT AS position,
       split, {nan_to_null_sql("yhat")} AS yhat
FROM (SELECT DISTINCT * FROM run_predictions)
QUALIFY position <= 5
"""
