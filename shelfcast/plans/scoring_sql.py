"""DuckDB SQL for scoring with saved models."""

USABLE_MODELS = """(
SELECT * FROM saved_models
WHERE len(yearly) = 20 AND len(weekly) = 6 AND len(christmas) = 2 AND changepoints IS NOT NULL
  AND len([v FOR v IN [y_scale, intercept, slope, sigma] || yearly || weekly || christmas
                      || [c.t + c.delta FOR c IN changepoints]
           IF v IS NULL OR isnan(v)]) = 0
)"""


def _fourier_series_sql(
    weights_col: str, period: float, order: int, date_col: str
) -> str:
    angle = f"2 * pi() * k * ({date_col} - DATE '1970-01-01') / {period}"
    harmonic = (
        f"{weights_col}[2 * k - 1] * sin({angle}) + {weights_col}[2 * k] * cos({angle})"
    )
    return f"list_sum([{harmonic} FOR k IN range(1, {order + 1})])"


def with_prediction_sql(relation: str, date_col: str) -> str:
    """Build SQL adding scaled time `t`, components and `yhat` to rows with a date and a model."""
    return f"""(
SELECT * EXCLUDE (yearly, weekly, yearly_part, weekly_part),
       yearly_part AS yearly, weekly_part AS weekly,
       trend + yearly_part + weekly_part + holidays AS yhat
FROM (
    SELECT *,
           y_scale * (intercept + slope * t + coalesce(
               list_sum([c.delta * greatest(0, t - c.t) FOR c IN changepoints]), 0)) AS trend,
           y_scale * {_fourier_series_sql("yearly", 365.25, 10, date_col)} AS yearly_part,
           y_scale * {_fourier_series_sql("weekly", 7, 3, date_col)} AS weekly_part,
           CASE WHEN month({date_col}) = 12 AND day({date_col}) IN (25, 26)
                     AND year({date_col}) BETWEEN year(train_start) AND year(train_end)
                THEN y_scale * christmas[day({date_col}) - 24] ELSE 0 END AS holidays
    FROM (SELECT *, ({date_col} - train_start) / greatest(1, train_end - train_start) AS t FROM {relation}))
)"""


def _model_dates_sql(start_date: str) -> str:
    n_days = f"train_end - ({start_date}) + 1 + horizon_days"
    return f"(SELECT *, {start_date} + unnest(range({n_days}))::INT AS ds FROM {USABLE_MODELS})"


_REQUESTS_WITH_MODELS = f"""(
SELECT * FROM (SELECT DISTINCT * FROM forecast_requests)
LEFT JOIN (SELECT * FROM {USABLE_MODELS}
           QUALIFY run_id = max(run_id) OVER (PARTITION BY store_nbr, family))
    USING (store_nbr, family)
)"""

SCORE_FORECAST_REQUESTS = f"""
SELECT id, date, store_nbr, family, run_id, yhat
FROM {with_prediction_sql(_REQUESTS_WITH_MODELS, "date")}
"""

FORECAST_COMPONENTS = f"""
SELECT run_id, ds, trend, yearly, weekly, holidays, yhat
FROM {with_prediction_sql(_model_dates_sql("train_start"), "ds")}
"""

FORECAST_INTERVALS = f"""
SELECT run_id, ds, yhat, yhat - half_width AS yhat_lower, yhat + half_width AS yhat_upper
FROM (SELECT *, coalesce(list_avg([abs(c.delta) FOR c IN changepoints]), 0) AS mean_change,
             1.2815515655 * abs(y_scale) * sqrt(sigma ** 2
                 + 2 / 3 * len(changepoints) * mean_change ** 2 * greatest(0, t - 1) ** 3)
                 AS half_width
      FROM {with_prediction_sql(_model_dates_sql("train_end + 1"), "ds")})
"""

CITY_FORECAST_VIEW = f"""
SELECT city, date, count(*) AS n_requests, count(yhat) AS n_scored, sum(yhat) AS forecast_sales
FROM ({SCORE_FORECAST_REQUESTS}) JOIN stores USING (store_nbr)
WHERE city IS NOT NULL GROUP BY ALL
"""
