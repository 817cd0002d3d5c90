"""Forecast error expressions over an actual `y` and a prediction `yhat`.

Shared by batch and streaming jobs to keep their alert and drift definitions consistent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An alert is raised when the absolute error exceeds this fraction of the actual.
ALERT_TOLERANCE = 0.25
# Drift is detected when a live metric exceeds its training baseline by more than this fraction.
DRIFT_THRESHOLD = 0.25


def error() -> Column:
    """Return the residual, which is positive when actual sales exceed the prediction."""
    return F.col("y") - F.col("yhat")


def abs_error() -> Column:
    return F.abs(error())


def squared_error() -> Column:
    return error() * error()


def pct_error() -> Column:
    """Return the absolute percentage error, or null when the actual is 0."""
    return F.try_divide(100 * abs_error(), F.abs("y"))


def is_breach(tolerance: float = ALERT_TOLERANCE) -> Column:
    """Check whether the absolute error strictly exceeds `tolerance` times the absolute actual."""
    return abs_error() > tolerance * F.abs("y")


def mae() -> Column:
    return F.avg(abs_error())


def rmse() -> Column:
    return F.sqrt(F.avg(squared_error()))


def _exceeds_baseline(threshold: float) -> Column:
    max_ratio = 1 + threshold
    return (F.col("mae") > max_ratio * F.col("baseline_mae")) | (
        F.col("rmse") > max_ratio * F.col("baseline_rmse")
    )


def drift_status(threshold: float = DRIFT_THRESHOLD) -> Column:
    """Classify drift by comparing `mae` and `rmse` with `baseline_mae` and `baseline_rmse`."""
    return (
        F.when(F.col("baseline_mae").isNull(), "No Baseline")
        .when(_exceeds_baseline(threshold), "Drift Detected")
        .otherwise("Stable")
    )


def drift_severity(threshold: float = DRIFT_THRESHOLD) -> Column:
    """Return 'high' above twice the threshold, 'low' for other drift, otherwise 'none'."""
    return (
        F.when(_exceeds_baseline(2 * threshold), "high")
        .when(_exceeds_baseline(threshold), "low")
        .otherwise("none")
    )
