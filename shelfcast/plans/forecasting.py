"""Fit, tune and evaluate additive forecasting models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.additive import ADDITIVE, COEFFICIENT_COLUMNS, MULTIPLICATIVE
from shelfcast.models import additive, stationarity
from shelfcast.models.additive import PRIOR_COLUMNS
from shelfcast.operators import holidays as calendars
from shelfcast.operators.experiments import latest_days
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.metrics import forecast_metrics
from shelfcast.operators.series import (
    TRAIN_RATIO,
    summarize_splits,
    filter_trainable_series,
)
from shelfcast.plans.time_series import load_series
from shelfcast.plans.tracking import record_winners
from shelfcast.sources.schemas import FAMILY_KEYS, SERIES_KEYS, STORE_KEYS, InputError
from shelfcast.sources.scratch import materialize, releases_scratch, create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables

_INTERVAL_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
# Separating yearly seasonality from holiday effects requires a full year of training data.
_MIN_DAYS_FOR_EFFECTS = 365


@releases_scratch
def run_total_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tune: bool = False,
    train_share: float = TRAIN_RATIO,
) -> DataFrame:
    """Forecast chain-wide daily sales and return predictions for the training and holdout periods.

    Publishes `stationarity`, `splits`, `models`, `forecast`, holdout `metrics` and `last_days` (the
    last five forecast days). With `tune`, first publishes the default model's `default_metrics`,
    then all grid search results as `candidates`, and uses the best model instead of the default.
    """
    series = materialize(load_series(spark, input_dir, (), train_share))
    with TableStore(spark, output_dir).commit() as commit:
        diagnostics = {
            "stationarity": stationarity.adf_test(series, []),
            "splits": summarize_splits(series, []),
        }
        default_model = additive.fit(series, [])
        if tune:
            default_metrics = _compute_holdout_metrics(
                additive.forecast_series(series, default_model, []), ()
            )
            commit.replace_all({**diagnostics, "default_metrics": default_metrics})
            candidates = commit.replace("candidates", additive.tune(series, []))
            model = commit.replace(
                "models", candidates.filter("is_best").drop("is_best")
            )
        else:
            model = commit.replace_all({**diagnostics, "models": default_model})[
                "models"
            ]
        model_columns = [*PRIOR_COLUMNS, "test_rmse"]
        forecast = commit.replace(
            "forecast",
            additive.forecast_series(
                series, model, [], include_history=True, keep=model_columns
            ),
        )
        last_days = latest_days(forecast.select("ds", *_INTERVAL_COLUMNS), [])
        commit.replace_all(
            {"metrics": _compute_holdout_metrics(forecast, ()), "last_days": last_days}
        )
    return forecast


@releases_scratch
def run_model_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keys: Sequence[str] = SERIES_KEYS,
    train_share: float = TRAIN_RATIO,
    code_version: str | None = None,
) -> DataFrame:
    """Fit an additive model on each series' training split, then publish and return `models`.

    Given a `code_version`, the models are also recorded as runs, ready for scoring and promotion.
    """
    _validate_tracking_keys(keys, code_version)
    series = load_series(spark, input_dir, keys, train_share)
    store = TableStore(spark, output_dir)
    with store.commit() as commit:
        models = commit.replace("models", additive.fit(series, keys))
    if code_version:
        record_winners(
            store, SourceTables(spark, input_dir), models, code_version, 1, train_share
        )
    return models


@releases_scratch
def run_series_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keys: Sequence[str] = SERIES_KEYS,
    all_holidays: bool = False,
    train_share: float = TRAIN_RATIO,
) -> DataFrame:
    """Forecast the holdout period for each series.

    Christmas is the only holiday modeled unless `all_holidays` enables the full holiday calendar.
    Publishes `models`, holdout `metrics` and the returned `forecast`.
    """
    holidays = _load_holiday_calendar(spark, input_dir) if all_holidays else None
    series = materialize(load_series(spark, input_dir, keys, train_share))
    with TableStore(spark, output_dir).commit() as commit:
        models = commit.replace("models", additive.fit(series, keys, holidays=holidays))
        predictions = additive.forecast_series(series, models, keys, holidays=holidays)
        forecast = commit.replace(
            "forecast",
            predictions.select(*keys, "ds", "split", "status", "y", *_INTERVAL_COLUMNS),
        )
        commit.replace("metrics", _compute_holdout_metrics(forecast, keys))
    return forecast.drop("split")


@releases_scratch
def run_grid_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keys: Sequence[str] = STORE_KEYS,
    train_share: float = TRAIN_RATIO,
    code_version: str | None = None,
) -> DataFrame:
    """Run a grid search over prior scales for each series with non-constant training data.

    Publishes the best models, fitted on the training split only, as `models`, and returns
    `candidates`. Given a `code_version`, the best models are also recorded as runs, which requires
    `keys` to be store and family.
    """
    _validate_tracking_keys(keys, code_version)
    series = filter_trainable_series(
        load_series(spark, input_dir, keys, train_share), 2
    )
    grid = additive.parameter_grid()
    store = TableStore(spark, output_dir)
    candidates = materialize(additive.tune(series, keys, grid))
    scores = candidates.select(
        *keys,
        "candidate_id",
        *PRIOR_COLUMNS,
        F.col("horizon_days").alias("n_test"),
        F.col("test_rmse").alias("rmse"),
        "is_best",
    )
    best_models = candidates.filter("is_best").drop("is_best")
    with store.commit() as commit:
        published = commit.replace_all({"models": best_models, "candidates": scores})
    if code_version:
        tables = SourceTables(spark, input_dir)
        record_winners(store, tables, best_models, code_version, len(grid), train_share)
    return published["candidates"]


@releases_scratch
def run_holiday_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keys: Sequence[str] = FAMILY_KEYS,
    lower_window: int = -1,
    upper_window: int = 1,
    train_share: float = TRAIN_RATIO,
) -> DataFrame:
    """Fit an effect for each day in each named holiday's window, replacing the Christmas effect.

    Holidays come from `holiday_windows`, which defines a window per holiday, falling back to the
    descriptions in `holiday_events`. Publishes `models` and the `holidays` needed for scoring, and
    returns `effects`: one row for each effect that covers at least one training day.
    """
    tables = SourceTables(spark, input_dir)
    windows = tables.get("holiday_windows")
    if windows is None:
        windows = calendars.named_holidays(
            tables["holiday_events"], lower_window, upper_window
        )
    series = filter_trainable_series(
        load_series(spark, input_dir, keys, train_share), _MIN_DAYS_FOR_EFFECTS
    )
    with TableStore(spark, output_dir).commit() as commit:
        holidays = commit.replace("holidays", calendars.window_calendar(windows))
        models = additive.fit(series, keys, holidays=holidays, christmas=False)
        code_counts = F.posexplode("day_counts").alias("code", "_count")
        exploded = (
            commit.replace("models", models)
            .select("*", code_counts)
            .filter(F.col("_count") > 0)
        )
        effects = exploded.select(
            *keys, "code", *additive.holiday_effect(F.col("code"))
        )
        named_effects = lookup_join(effects, holidays.drop("ds").distinct(), ["code"])
        columns = [*keys, *calendars.WINDOW_KEYS, "n_days", "effect"]
        return commit.replace("effects", named_effects.select(*columns))


@releases_scratch
def run_seasonality_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keys: Sequence[str] = STORE_KEYS,
    train_share: float = TRAIN_RATIO,
) -> DataFrame:
    """Select each series' seasonality mode by holdout RMSE, preferring additive on ties.

    Publishes the best models as `models`, and returns the holdout `forecast` for both modes.
    `seasonal` is in sales units in additive mode and a fraction of trend in multiplicative mode.
    """
    series = materialize(
        filter_trainable_series(load_series(spark, input_dir, keys, train_share), 2)
    )
    modes = (ADDITIVE, MULTIPLICATIVE)
    candidates = materialize(additive.tune(series, keys, [additive.Priors()], modes))
    score_columns = ["train_rmse", "test_rmse", "is_best"]
    predictions = additive.forecast_series(
        series, candidates, keys, keep=["seasonality_mode", *score_columns]
    )
    scale = F.when(
        F.col("seasonality_mode") == MULTIPLICATIVE, F.col("trend")
    ).otherwise(1.0)
    seasonal_effect = F.try_divide(
        F.col("yearly") + F.col("weekly") + F.col("holidays"), scale
    )
    seasonal = F.coalesce(seasonal_effect, F.lit(0.0)).alias("seasonal")
    forecast = predictions.select(
        *keys, "seasonality_mode", "ds", "y", "trend", seasonal, "yhat", *score_columns
    )
    with TableStore(spark, output_dir).commit() as commit:
        best_models = candidates.filter("is_best").drop("is_best")
        return commit.replace_all({"models": best_models, "forecast": forecast})[
            "forecast"
        ]


def forecast_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide daily sales with the forecast, prediction interval and components."""
    forecast = run_total_forecast(spark, data_dir, create_scratch_dir(spark))
    return forecast.drop(*PRIOR_COLUMNS, "test_rmse")


def forecast_total_sales_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast chain-wide holdout sales using the best of the 36 prior scale combinations."""
    forecast = run_total_forecast(spark, data_dir, create_scratch_dir(spark), tune=True)
    scales = [
        F.when(F.col("yhat").isNotNull(), F.col(name)).alias(name)
        for name in PRIOR_COLUMNS
    ]
    return forecast.filter(F.col("split") == "test").select(
        "ds", "y", "yhat", *scales, F.col("test_rmse").alias("rmse")
    )


def fit_additive_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per store and family. Coefficients and RMSE are null for degenerate series."""
    models = run_model_fit(spark, data_dir, create_scratch_dir(spark))
    fit_columns = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in (*COEFFICIENT_COLUMNS, "train_rmse")
    ]
    return models.select(*SERIES_KEYS, "n_train", "status", *fit_columns)


def forecast_every_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout forecast and prediction interval for each store and family."""
    return run_series_forecasts(spark, data_dir, create_scratch_dir(spark))


def tune_additive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE of all 36 prior scale combinations for each store."""
    return run_grid_search(spark, data_dir, create_scratch_dir(spark))


def fit_holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each holiday or event type on daily sales per family."""
    series = filter_trainable_series(
        load_series(spark, data_dir, FAMILY_KEYS), _MIN_DAYS_FOR_EFFECTS
    )
    models = additive.fit(
        series, FAMILY_KEYS, holidays=_load_holiday_calendar(spark, data_dir)
    )
    day_types = F.posexplode(F.lit(list(calendars.EFFECT_DAY_TYPES))).alias(
        "code", "day_type"
    )
    effect_columns = additive.holiday_effect(F.col("code"))
    return models.select("*", day_types).select(
        *FAMILY_KEYS, "day_type", *effect_columns
    )


def fit_named_holiday_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each named holiday's effect on sales per family at day offsets -1, 0 and +1."""
    return run_holiday_windows(spark, data_dir, create_scratch_dir(spark))


def compare_seasonality_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's holdout forecast under additive and multiplicative seasonality."""
    return run_seasonality_search(spark, data_dir, create_scratch_dir(spark))


def forecast_with_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each family's holdout period with an effect for each holiday or event type."""
    output_dir = create_scratch_dir(spark)
    return run_series_forecasts(
        spark, data_dir, output_dir, FAMILY_KEYS, all_holidays=True
    )


def _validate_tracking_keys(keys: Sequence[str], code_version: str | None) -> None:
    if code_version and set(keys) != set(SERIES_KEYS):
        raise InputError(
            f"Runs can be recorded only with the keys {' and '.join(SERIES_KEYS)}."
        )


def _load_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.day_type_calendar(SourceTables(spark, data_dir)["holiday_events"])


def _compute_holdout_metrics(forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    return forecast_metrics(forecast.filter(F.col("split") == "test"), keys)
