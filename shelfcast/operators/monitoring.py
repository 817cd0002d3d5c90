"""Live prediction monitoring: alerts, error metrics, drift detection and stopping on a breach.

A *point* is a logged prediction whose actual `y` and predicted `yhat` are both present.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import calendar, errors
from shelfcast.functions.errors import ALERT_TOLERANCE, DRIFT_THRESHOLD
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.metrics import forecast_metrics, pair_with_actuals
from shelfcast.operators.ordered import number_rows
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.operators.sketches import approx_quantiles
from shelfcast.sources.schemas import SERIES_KEYS

# Points within a series are processed in this order.
POINT_ORDER = ("ts", "point_id")


def filter_complete_points(prediction_log: DataFrame) -> DataFrame:
    """Return log rows that have both `y` and `yhat`, keeping duplicates."""
    return prediction_log.dropna(subset=["y", "yhat"])


def deduplicate_points(prediction_log: DataFrame) -> DataFrame:
    """Return distinct log rows that have both `y` and `yhat`."""
    return filter_complete_points(prediction_log).distinct()


def filter_after_cutoffs(points: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
    """Drop points at or before their series' `cutoff`, as they came from a superseded model."""
    if cutoffs is None:
        return points
    is_after_cutoff = F.col("cutoff").isNull() | (F.col("ts") > F.col("cutoff"))
    return (
        lookup_join(points, cutoffs, SERIES_KEYS).filter(is_after_cutoff).drop("cutoff")
    )


def point_sort_key() -> Column:
    """Return a struct that sorts points in processing order."""
    return F.struct(*POINT_ORDER)


def error_alerts(points: DataFrame, tolerance: float = ALERT_TOLERANCE) -> DataFrame:
    """Return the points whose prediction error exceeds `tolerance`."""
    return points.filter(errors.is_breach(tolerance)).select(
        "point_id",
        F.to_date("ts").alias("day"),
        "run_id",
        "store_nbr",
        "family",
        "y",
        "yhat",
        errors.abs_error().alias("abs_error"),
        errors.pct_error().alias("error_pct"),
    )


def monitoring_metrics(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE, MAPE over non-zero actuals, and `accuracy` (100 - MAPE, floored at 0)."""
    accuracy = F.when(F.col("mape") > 100, 0.0).otherwise(100 - F.col("mape"))
    metrics = forecast_metrics(points, keys, skip_zero=True).drop("rmse_pct")
    return metrics.withColumn("accuracy", accuracy)


def error_distribution(
    points: DataFrame, keys: Sequence[str], width: float = 10.0
) -> DataFrame:
    """Compute a histogram of signed errors per group. Buckets include their lower edge."""
    buckets = points.groupBy(
        *keys, F.floor(errors.error() / width).alias("bucket")
    ).agg(F.count("*").alias("n_points"))
    group_sizes = buckets.groupBy(*keys).agg(F.sum("n_points").alias("_size"))
    return lookup_join(buckets, group_sizes, keys).select(
        *keys,
        "bucket",
        (F.col("bucket") * float(width)).alias("lower_edge"),
        "n_points",
        (F.col("n_points") / F.col("_size")).alias("share"),
    )


def error_trend(points: DataFrame, keys: Sequence[str], days: int = 7) -> DataFrame:
    """Compute daily MAE and rolling MAE over all points in the last `days` calendar days."""
    daily = points.groupBy(*keys, F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_points"), F.sum(errors.abs_error()).alias("_error")
    )
    window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    )
    trailing_points = F.sum("n_points").over(window)
    return daily.withColumns(
        {
            "mae": F.col("_error") / F.col("n_points"),
            "trailing_points": trailing_points,
            "trailing_mae": F.sum("_error").over(window) / trailing_points,
        }
    ).drop("_error")


def weekly_error_quantiles(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute approximate percentage error quantiles per group and week, excluding zero actuals."""
    week = calendar.week_start(F.to_date("ts")).alias("week_start")
    return (
        points.filter(F.col("y") != 0)
        .groupBy(*keys, week)
        .agg(
            F.count("*").alias("n"),
            *approx_quantiles(
                errors.pct_error(), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
            ),
            F.max(errors.pct_error()).alias("max_pct"),
        )
    )


def scatter_sample(
    points: DataFrame, keys: Sequence[str], sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a uniform sample per group for plotting, numbered by `draw`.

    Points are sampled by id hash, so the result doesn't depend on row order or retries.
    """
    order_by = [F.xxhash64("point_id", F.lit(seed)), "point_id"]
    sampled = top_n_per_group(points, keys, order_by, sample_size, "draw")
    group_sizes = points.groupBy(*keys).agg(F.count("*").alias("n_points"))
    return sampled.join(group_sizes, list(keys)).select(
        *keys, "draw", "n_points", "point_id", "y", "yhat"
    )


def truncate_at_first_breach(
    points: DataFrame, keys: Sequence[str], tolerance: float = ALERT_TOLERANCE
) -> DataFrame:
    """Return each series' points up to and including its first breach, numbered by `position`."""
    flagged = points.withColumn("is_breach", errors.is_breach(tolerance))
    first_breaches = (
        flagged.filter("is_breach")
        .groupBy(*keys)
        .agg(F.min(point_sort_key()).alias("_halt"))
    )
    truncated = lookup_join(flagged, first_breaches, keys).filter(
        F.col("_halt").isNull() | (point_sort_key() <= F.col("_halt"))
    )
    return number_rows(truncated.drop("_halt"), keys, POINT_ORDER, "position")


def training_baselines(
    predictions: DataFrame, runs: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute each run's `baseline_mae` and `baseline_rmse` on its training split."""
    pairs = pair_with_actuals(
        predictions.filter(F.col("split") == "train"), runs, sales
    )
    return pairs.groupBy("run_id").agg(
        errors.mae().alias("baseline_mae"), errors.rmse().alias("baseline_rmse")
    )


def baselines_from_fits(fits: DataFrame) -> DataFrame:
    """Return each run's precomputed `train_mae` and `train_rmse` as its baseline metrics."""
    metric_cols = [
        F.col(f"train_{name}").alias(f"baseline_{name}") for name in ("mae", "rmse")
    ]
    return fits.select("run_id", *metric_cols)


def live_errors(points: DataFrame, tolerance: float = ALERT_TOLERANCE) -> DataFrame:
    """Compute `n_points`, `n_alerts`, `mae` and `rmse` for each run that has points."""
    return (
        points.filter(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(errors.is_breach(tolerance)).alias("n_alerts"),
            errors.mae().alias("mae"),
            errors.rmse().alias("rmse"),
        )
    )


def detect_drift(
    live_metrics: DataFrame, baselines: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compare live metrics with baselines per run, adding `status`, `severity` and `retrain`."""
    severity = errors.drift_severity(threshold)
    return live_metrics.join(baselines, "run_id", "left").withColumns(
        {
            "status": errors.drift_status(threshold),
            "severity": severity,
            "retrain": severity == "high",
        }
    )
