"""Jobs and queries for ARIMA forecasting and order tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import arima
from shelfcast.operators.series import TRAIN_RATIO
from shelfcast.plans.time_series import load_series
from shelfcast.sources.schemas import SERIES_KEYS, STORE_KEYS
from shelfcast.sources.scratch import materialize, releases_scratch, create_scratch_dir
from shelfcast.sources.store import TableStore

# Minimum number of training days needed to estimate the coefficients reliably.
MIN_DAYS = 30


def run_arima_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keys: Sequence[str] = SERIES_KEYS,
    horizon: int = arima.HORIZON_DAYS,
) -> DataFrame:
    """Fit ARIMA(1,1,1) to the full history of each series and forecast `horizon` days ahead.

    Series that are too short or have constant first differences are skipped. Publishes the
    coefficients as `models`, then publishes and returns `forecast`.
    """
    diffs = arima.differences(F.col("values"))
    series = (
        load_series(spark, input_dir, keys)
        .withColumn("n_train", F.size("values"))
        .filter(
            (F.col("n_train") >= MIN_DAYS) & (F.array_min(diffs) < F.array_max(diffs))
        )
    )
    model_summary_cols = [
        F.element_at("recent_values", -1).alias("last_y"),
        F.get("ar", 0).alias("phi"),
        F.get("ma", 0).alias("theta"),
        F.col("train_rmse").alias("residual_rmse"),
    ]
    with TableStore(spark, output_dir).commit() as commit:
        models = commit.replace("models", arima.fit(series, keys, [(1, 1, 1)]))
        forecast = arima.forecast(models, [*keys, *model_summary_cols], horizon)
        output_cols = [*keys, "ds", "last_y", "phi", "theta", "residual_rmse", "yhat"]
        return commit.replace("forecast", forecast.select(*output_cols))


@releases_scratch
def run_order_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keys: Sequence[str] = STORE_KEYS,
    train_share: float = TRAIN_RATIO,
) -> DataFrame:
    """Search ARIMA orders per series, publish the best fits as `models` and return `candidates`."""
    series = load_series(spark, input_dir, keys, train_share).filter(
        F.col("n_train") >= MIN_DAYS
    )
    fitted_models = materialize(arima.tune(series, keys))
    scores = fitted_models.select(
        *keys,
        *arima.ORDER_COLUMNS,
        F.col("horizon_days").alias("n_test"),
        F.col("test_rmse").alias("rmse"),
        F.col("test_mae").alias("mae"),
        "is_best",
    )
    with TableStore(spark, output_dir).commit() as commit:
        best_models = fitted_models.filter("is_best").drop("is_best")
        return commit.replace_all({"models": best_models, "candidates": scores})[
            "candidates"
        ]


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 16-day ARIMA(1,1,0) forecast for each store and family."""
    return arima.autoregressive_forecast(
        load_series(spark, data_dir, SERIES_KEYS), SERIES_KEYS
    )


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 16-day ARIMA(1,1,1) forecast for each store and family."""
    return run_arima_forecast(spark, data_dir, create_scratch_dir(spark))


def tune_arima_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout errors of 18 ARIMA orders for each store."""
    return run_order_search(spark, data_dir, create_scratch_dir(spark))
