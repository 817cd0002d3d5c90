"""Training jobs that log tracked runs for downstream jobs and backtests for monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import shelfcast
from shelfcast.concurrency import repartition_for_compute
from shelfcast.models import additive
from shelfcast.models.run_log import RunLog, data_version
from shelfcast.operators import series as series_ops
from shelfcast.operators.cleaning import deduplicate_rows
from shelfcast.operators.experiments import run_metrics
from shelfcast.operators.metrics import forecast_metrics
from shelfcast.operators.monitoring import baselines_from_fits
from shelfcast.operators.series import TRAIN_RATIO
from shelfcast.sources.schemas import SERIES_KEYS
from shelfcast.sources.scratch import (
    materialize,
    releases_scratch,
    create_scratch_dir,
    scratch_scope,
)
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables

BACKTEST_SHARES = (0.6, 0.7, 0.8, 0.9)


def run_tracked_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    code_version: str = shelfcast.__version__,
    train_share: float = TRAIN_RATIO,
    tune: bool = False,
) -> DataFrame:
    """Train an additive model per series and log it as a run; `tune` grid-searches the priors.

    Publishes `model_runs`, `run_predictions` and `saved_models`, combining any existing input rows
    with the new ones. Logging is idempotent for the same data, code and settings. Returns the runs
    with their error metrics, read back from the published tables.
    """
    tables = SourceTables(spark, input_dir)
    store = TableStore(spark, output_dir)
    with scratch_scope(spark) as retain:
        sales = materialize(
            series_ops.build_daily_series(
                tables["sales_history"], SERIES_KEYS, gap=None
            )
        )
        series = series_ops.fill_gaps_with_zero(
            repartition_for_compute(sales, *SERIES_KEYS)
        )
        split_series = series_ops.chronological_split(series, train_share)
        candidates = additive.parameter_grid() if tune else [additive.Priors()]
        fits = additive.tune(split_series, SERIES_KEYS, candidates)
        best_fits = fits.filter("is_best")
        runs = record_winners(
            store, tables, best_fits, code_version, len(candidates), train_share
        )
        metrics = run_metrics(store.read("run_predictions"), runs, sales).drop("params")
        saved_models = store.read("saved_models").drop(*SERIES_KEYS)
        return retain(
            runs.join(saved_models, "run_id")
            .join(metrics, "run_id")
            .select(
                *(*SERIES_KEYS, "run_id", "params", "code_version", "data_version"),
                *("train_start", "train_end", "horizon_days"),
                *("n_train", "n_test", "train_rmse", "test_rmse"),
            )
        )


@releases_scratch
def run_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    train_shares: Sequence[float] = BACKTEST_SHARES,
) -> DataFrame:
    """Backtest each series: retrain at every `train_shares` cutoff and forecast up to the next.

    Publishes predictions and actuals as `prediction_log`, `baselines` for drift monitoring, and
    `metrics` per series and fold.
    """
    tables = SourceTables(spark, input_dir)
    store = TableStore(spark, output_dir)
    keys = [*SERIES_KEYS, "train_share"]
    series = series_ops.build_daily_series(tables["sales_history"], SERIES_KEYS)
    folds = materialize(series_ops.build_rolling_splits(series, train_shares))
    models = RunLog(store, tables).with_new_ids(
        materialize(additive.fit(folds, keys)), keys
    )
    models = models.withColumn("cutoff", F.col("train_end"))
    columns = [*SERIES_KEYS, "ds", "train_share", "cutoff", "y", "yhat"]
    predictions = additive.forecast_series(
        folds, models, keys, keep=["run_id", "cutoff"]
    ).select(
        F.monotonically_increasing_id().alias("point_id"),
        F.col("ds").cast("timestamp_ntz").alias("ts"),
        "run_id",
        *columns,
    )
    with store.commit("backtest") as commit:
        prediction_log = commit.replace("prediction_log", predictions)
        metrics = forecast_metrics(prediction_log, keys)
        commit.replace_all(
            {"baselines": baselines_from_fits(models), "metrics": metrics}
        )
    return prediction_log.select(*columns)


def record_winners(
    store: TableStore,
    tables: SourceTables,
    best_fits: DataFrame,
    code_version: str,
    n_candidates: int,
    train_share: float,
) -> DataFrame:
    """Idempotently log the best model for each store and family, and return the runs."""
    notes = f"Best of {n_candidates} on the first {train_share} of the series' days."
    version = data_version([deduplicate_rows(tables["sales_history"])])
    return RunLog(store, tables).record_additive_fits(
        best_fits, code_version, version, notes
    )


def publish_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return a training run for each store and family, with lineage and error metrics."""
    return run_tracked_training(spark, data_dir, create_scratch_dir(spark))


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last 40% of each series, expanding the training window in 10% steps."""
    return run_backtest(spark, data_dir, create_scratch_dir(spark))
