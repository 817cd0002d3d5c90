"""Monitor live predictions for errors and drift, and retrain drifted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import additive as scoring
from shelfcast.functions.errors import DRIFT_THRESHOLD
from shelfcast.models import additive
from shelfcast.models.run_log import RunLog, data_version
from shelfcast.operators import monitoring
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.series import build_daily_series, pack_series, explode_series
from shelfcast.plans.evaluation import load_tracked_runs
from shelfcast.sources.schemas import SERIES_KEYS
from shelfcast.sources.scratch import materialize, create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables


def find_drifting_runs(
    tables: SourceTables, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Return the `run_id` of each run flagged for retraining based on its live errors."""
    live_errors = monitoring.live_errors(_points(tables))
    drift = monitoring.detect_drift(live_errors, _load_baselines(tables), threshold)
    return drift.filter("retrain").select("run_id")


def save_baselines(tables: SourceTables, store: TableStore) -> DataFrame:
    """Append baselines for runs missing from `baselines`, and return the full table.

    Baselines that were already saved, or supplied as input by training, are never recomputed, so
    restated sales cannot change the reference for drift detection.
    """
    existing = store.read("baselines") if store.has_table("baselines") else None
    with store.commit("save-baselines") as commit:
        commit.append("baselines", _load_baselines(tables, skipped=existing))
    return store.read("baselines")


def run_drift_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare each live run with its training baseline and flag runs that need retraining.

    Publishes `baselines`, per-prediction error `alerts`, and the returned `drift_report`.
    """
    tables = SourceTables(spark, input_dir).over(output_dir)
    store = TableStore(spark, output_dir)
    points = _points(tables)
    baselines = save_baselines(tables, store)
    report = monitoring.detect_drift(
        monitoring.live_errors(points), baselines, threshold
    )
    with store.commit() as commit:
        outputs = {"drift_report": report, "alerts": monitoring.error_alerts(points)}
        return commit.replace_all(outputs)["drift_report"]


def run_retraining(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    threshold: float = DRIFT_THRESHOLD,
    code_version: str | None = None,
) -> DataFrame:
    """Refit series flagged for retraining on their history plus the actuals logged since.

    Publishes the new `models`, and their training errors as `retrained_baselines`. Given a
    `code_version`, also records them as runs, which take precedence in scoring as the latest runs.
    Returns the old and new predictions for each logged day.
    """
    tables = SourceTables(spark, input_dir)
    keys = SERIES_KEYS
    drifted_runs = tables["model_runs"].join(
        find_drifting_runs(tables, threshold), "run_id", "left_semi"
    )
    drifted_keys = materialize(drifted_runs.select(*keys).distinct())
    daily_log = materialize(
        lookup_join(_points(tables), drifted_keys, keys, "left_semi")
        .groupBy(*keys, F.to_date("ts").alias("ds"))
        .agg(F.avg("y").alias("y"), F.avg("yhat").alias("old_yhat"))
    )
    sales = lookup_join(tables["sales_history"], drifted_keys, keys, "left_semi")
    history = explode_series(build_daily_series(sales, keys)).withColumnRenamed(
        "y", "history_y"
    )
    actuals = history.join(daily_log, [*keys, "ds"], "full").withColumn(
        "y", F.coalesce("y", "history_y")
    )
    series = pack_series(actuals, keys, gap=None).withColumn(
        "n_train", F.size("values")
    )

    store = TableStore(spark, output_dir)
    with store.commit() as commit:
        models = commit.replace("models", additive.fit(series, keys, min_days=1))
        error_columns = [
            F.col(f"train_{name}").alias(f"baseline_{name}") for name in ("mae", "rmse")
        ]
        commit.replace("retrained_baselines", models.select(*keys, *error_columns))
    if code_version:
        notes = "Retrained after drift, on the history and the logged actuals."
        run_log = RunLog(store, tables)
        run_log.record_additive_fits(
            models, code_version, data_version([series]), notes
        )
    with_models = daily_log.join(models, list(keys))
    return with_models.select(
        *daily_log.columns, scoring.prediction(F.col("ds")).alias("yhat")
    )


def monitor_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live errors, drift status and the retraining flag for each run."""
    return run_drift_monitor(spark, data_dir, create_scratch_dir(spark))


def retrain_drifted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit series flagged for retraining and return old and new predictions per logged day."""
    return run_retraining(spark, data_dir, create_scratch_dir(spark))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved training MAE and RMSE of each run, including runs not yet live."""
    return save_baselines(
        SourceTables(spark, data_dir), TableStore(spark, create_scratch_dir(spark))
    )


def error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live predictions with an absolute percentage error above 25%."""
    return monitoring.error_alerts(_points(SourceTables(spark, data_dir)))


def monitoring_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live MAE, RMSE, MAPE and accuracy for each series."""
    return monitoring.monitoring_metrics(
        _points(SourceTables(spark, data_dir)), SERIES_KEYS
    )


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of signed live errors per family."""
    return monitoring.error_distribution(
        _points(SourceTables(spark, data_dir)), ["family"]
    )


def error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day MAE for each series."""
    return monitoring.error_trend(_points(SourceTables(spark, data_dir)), SERIES_KEYS)


def halt_at_first_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' logged predictions, truncated at its first critical error."""
    truncated = monitoring.truncate_at_first_breach(
        _points(SourceTables(spark, data_dir)), SERIES_KEYS
    )
    return truncated.select(
        "point_id", *SERIES_KEYS, "position", "y", "yhat", "is_breach"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of live percentage errors per family and week."""
    return monitoring.weekly_error_quantiles(
        _points(SourceTables(spark, data_dir)), ["family"]
    )


def accuracy_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 live points per family for the accuracy scatter plot."""
    return monitoring.scatter_sample(_points(SourceTables(spark, data_dir)), ["family"])


def _points(tables: SourceTables) -> DataFrame:
    """Load the deduplicated predictions logged since each series' last release."""
    points = monitoring.deduplicate_points(tables["prediction_log"])
    return monitoring.filter_after_cutoffs(points, tables.get("monitoring_cutoffs"))


def _load_baselines(
    tables: SourceTables, skipped: DataFrame | None = None
) -> DataFrame:
    """Load the input baselines and compute missing ones from logged training predictions."""

    def exclude_runs(df: DataFrame, runs: DataFrame | None) -> DataFrame:
        return df if runs is None else df.join(runs, "run_id", "left_anti")

    input_baselines = tables.get("baselines")
    if input_baselines is not None and "run_predictions" not in tables:
        return exclude_runs(input_baselines, skipped)
    predictions, runs, sales = load_tracked_runs(tables)
    predictions_without_baseline = exclude_runs(
        exclude_runs(predictions, input_baselines), skipped
    )
    computed = monitoring.training_baselines(predictions_without_baseline, runs, sales)
    return (
        computed
        if input_baselines is None
        else computed.unionByName(exclude_runs(input_baselines, skipped))
    )
