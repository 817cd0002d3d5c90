"""Evaluate tracked runs against actual sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import experiments, metrics
from shelfcast.sources.schemas import SERIES_KEYS
from shelfcast.sources.tables import SourceTables


def load_tracked_runs(tables: SourceTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the run predictions, model runs and sales history tables."""
    return tables["run_predictions"], tables["model_runs"], tables["sales_history"]


def pair_predictions_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tracked predictions to actuals and add error columns."""
    pairs = metrics.pair_with_actuals(*load_tracked_runs(SourceTables(spark, data_dir)))
    columns = ["run_id", "ds", "split", *SERIES_KEYS, "y", "yhat"]
    return metrics.with_error_terms(pairs.select(*columns))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout metrics against the gap-filled daily series."""
    predictions, runs, sales = load_tracked_runs(SourceTables(spark, data_dir))
    pairs = metrics.pair_with_series(
        predictions.filter(F.col("split") == "test"), runs, sales
    )
    return metrics.forecast_metrics(pairs, ["run_id"]).withColumnRenamed(
        "n_points", "n_days"
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's parameters with its training and test metrics."""
    return experiments.run_metrics(*load_tracked_runs(SourceTables(spark, data_dir)))


def select_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run per series and model type, and flag each series' overall best."""
    candidate_runs = experiments.competing_runs(
        *load_tracked_runs(SourceTables(spark, data_dir))
    )
    return experiments.best_runs(candidate_runs)


def parameter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hyperparameter sets across all series to guide the next search."""
    candidate_runs = experiments.competing_runs(
        *load_tracked_runs(SourceTables(spark, data_dir))
    )
    return experiments.parameter_leaderboard(candidate_runs)


def latest_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five forecast days for each run."""
    predictions = SourceTables(spark, data_dir)["run_predictions"].distinct()
    latest = experiments.latest_days(predictions, ["run_id"])
    return latest.select("run_id", "ds", "position", "split", "yhat")
