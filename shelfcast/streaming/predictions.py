"""Streaming jobs that score forecast requests and monitor predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import additive, calendar, errors
from shelfcast.functions.errors import ALERT_TOLERANCE, DRIFT_THRESHOLD
from shelfcast.operators import monitoring
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.metrics import pair_with_daily_sales
from shelfcast.operators.registry import get_production_versions
from shelfcast.operators.series import daily_sales
from shelfcast.plans.monitoring import save_baselines
from shelfcast.sources.schemas import SERIES_KEYS
from shelfcast.sources.scratch import materialize, releases_scratch, create_scratch_dir
from shelfcast.sources.store import Commit, TableStore
from shelfcast.sources.tables import SourceTables
from shelfcast.streaming import runner
from shelfcast.streaming.runner import EVENT_TIME, StreamOptions


@releases_scratch
def run_request_answers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score each request with its series' production model and append it to `predictions`.

    `status` is 'scored', 'no_production' or 'no_saved_model'. Models are read when the job starts.
    """
    tables = SourceTables(spark, input_dir)
    store = TableStore(spark, output_dir)
    production_versions = get_production_versions(tables["model_registry"])
    usable_models = tables["saved_models"].filter(additive.is_usable())
    models = materialize(
        lookup_join(
            production_versions.select(*SERIES_KEYS, "version_nbr", "run_id"),
            usable_models.select("run_id", *additive.MODEL_COLUMNS),
            ["run_id"],
        )
    )
    status = (
        F.when(F.col("version_nbr").isNull(), "no_production")
        .when(F.col("y_scale").isNull(), "no_saved_model")
        .otherwise("scored")
    )
    prediction_columns = [
        status.alias("status"),
        additive.prediction(F.col("date")).alias("yhat"),
    ]

    def publish(requests: DataFrame, commit: Commit) -> None:
        joined = lookup_join(requests, models, SERIES_KEYS)
        columns = [
            "id",
            "date",
            *SERIES_KEYS,
            "version_nbr",
            "run_id",
            *prediction_columns,
        ]
        commit.append("predictions", joined.select(*columns))

    input_stream = runner.read_input_stream(tables, "forecast_requests", options)
    stream = runner.deduplicate_stream(input_stream, ["id"], "date", options).drop(
        EVENT_TIME
    )
    runner.publish_batches(stream, store, "answer-requests", publish, options)
    return store.read("predictions")


@releases_scratch
def run_error_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tolerance: float = ALERT_TOLERANCE,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append logged predictions whose error exceeds `tolerance` to `prediction_alerts`.

    Actual sales are aggregated by day once, at job start, and each batch reads only its own dates.
    """
    tables = SourceTables(spark, input_dir)
    store = TableStore(spark, output_dir)
    runs = tables["model_runs"]
    daily_totals = daily_sales(tables["sales_history"], SERIES_KEYS, by_date=True)
    with_month = daily_totals.withColumn("month", calendar.month_start("ds"))
    actuals = materialize(
        with_month.sortWithinPartitions("month", "ds"), partition_by=["month"]
    )

    def publish(predictions: DataFrame, commit: Commit) -> None:
        dates = [ds for (ds,) in predictions.select("ds").distinct().collect()]
        months = {ds.replace(day=1) for ds in dates}
        batch_actuals = actuals.filter(
            F.col("month").isin(months) & F.col("ds").isin(dates)
        ).drop("month")
        breaches = pair_with_daily_sales(predictions, runs, batch_actuals).filter(
            errors.is_breach(tolerance)
        )
        error_pct = errors.pct_error().alias("error_pct")
        alerts = breaches.select(
            "run_id", "ds", "split", *SERIES_KEYS, "y", "yhat", error_pct
        )
        commit.append("prediction_alerts", alerts)

    input_stream = runner.read_input_stream(tables, "run_predictions", options).dropna(
        subset=["yhat"]
    )
    stream = runner.deduplicate_stream(
        input_stream, ["run_id", "ds"], "ds", options
    ).drop(EVENT_TIME)
    runner.publish_batches(stream, store, "error-alerts", publish, options)
    return store.read("prediction_alerts")


def run_weekly_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    threshold: float = DRIFT_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert `weekly_drift` by run and week. Late points update the week they belong to."""
    tables = SourceTables(spark, input_dir)
    store = TableStore(spark, output_dir)
    baselines = save_baselines(tables, store)
    key = ["run_id", "week_start"]
    input_stream = runner.read_input_stream(tables, "prediction_log", options)
    points = monitoring.filter_complete_points(input_stream).dropna(subset=["run_id"])
    # Windows align to Thursday 1970-01-01; a four-day offset starts them on Monday.
    weekly_window = F.window(EVENT_TIME, "7 days", startTime="4 days")
    weekly_errors = (
        runner.deduplicate_stream(
            points.drop(*SERIES_KEYS), ["point_id"], F.to_date("ts"), options
        )
        .groupBy("run_id", weekly_window)
        .agg(
            F.count("*").alias("n_points"),
            errors.mae().alias("mae"),
            errors.rmse().alias("rmse"),
        )
        .withColumn("week_start", runner.event_day("window.start"))
        .drop("window")
    )

    def publish(updates: DataFrame, commit: Commit) -> None:
        drift = monitoring.detect_drift(updates, baselines, threshold)
        commit.upsert(
            "weekly_drift", drift.select(*key, "n_points", "mae", "rmse", "status"), key
        )

    runner.publish_batches(weekly_errors, store, "weekly-drift", publish, options)
    return store.read("weekly_drift")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecast requests and return the predictions."""
    return run_request_answers(spark, data_dir, create_scratch_dir(spark))


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all run predictions and return the alerts."""
    return run_error_alerts(spark, data_dir, create_scratch_dir(spark))


def stream_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return weekly errors and drift status."""
    return run_weekly_drift(spark, data_dir, create_scratch_dir(spark))
