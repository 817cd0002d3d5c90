"""The augmented Dickey-Fuller (ADF) test, applied to every series in a table."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.per_series import map_series

SIGNIFICANCE = 0.05

# MacKinnon (1994), regression with a constant: the p-value is the normal CDF of a polynomial in
# the test statistic. Coefficients are listed lowest power first, followed by their range bounds.
_SMALL_P = (2.1659, 1.4412, 0.038269)
_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
_MIN_STAT = -18.83
_SWITCH_STAT = -1.61
_MAX_STAT = 2.74
# A column is collinear with earlier ones if its relative residual norm is within this tolerance.
_COLLINEARITY_TOLERANCE = 1e-10


def adf_test(
    series: DataFrame, keys: Sequence[str], alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Return `n_days`, AIC-selected `lags`, `adf_stat`, `p_value` and `stationary` per series.

    The last four are null if a series is too short or its regression columns are collinear.
    """
    results = map_series(
        series,
        [*keys, F.size("values").cast("bigint").alias("n_days")],
        {"values": F.col("values")},
        lambda values: [_dickey_fuller(values)],
        "lags int, adf_stat double, p_value double",
    )
    return results.withColumn("stationary", F.col("p_value") <= alpha)


def differencing_order(
    series: DataFrame, keys: Sequence[str], max_d: int = 2, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Difference each series until it tests as stationary, at most `max_d` times.

    `status` is 'stationary', 'not_stationary' or 'untestable', based on the last test.
    """

    def find_order(values: np.ndarray) -> Iterator[dict]:
        for d in range(max_d + 1):
            result = _dickey_fuller(np.diff(values, d))
            if not result or result["p_value"] <= alpha:
                break
        yield {"d": d, **result}

    schema = "d int, lags int, adf_stat double, p_value double"
    results = map_series(series, keys, {"values": F.col("values")}, find_order, schema)
    status = (
        F.when(F.col("p_value").isNull(), "untestable")
        .when(F.col("p_value") <= alpha, "stationary")
        .otherwise("not_stationary")
    )
    return results.withColumn("status", status).drop("p_value")


def mackinnon_p_value(statistic: float) -> float:
    """Return the left-tail p-value of an ADF statistic under the unit root null hypothesis."""
    if not _MIN_STAT <= statistic <= _MAX_STAT:
        return float(statistic > _MAX_STAT)
    coefficients = _SMALL_P if statistic <= _SWITCH_STAT else _LARGE_P
    z = sum(c * statistic**power for power, c in enumerate(coefficients))
    return math.erfc(-z / math.sqrt(2)) / 2


def _dickey_fuller(y: np.ndarray) -> dict:
    n = len(y)
    if n < 4 or not np.isfinite(y).all():
        return {}
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    # The regressions are nested, so one QR factorisation gives every residual sum of squares.
    r = _qr_r_factor(y, max_lags)
    if (
        np.abs(np.diag(r)) <= _COLLINEARITY_TOLERANCE * np.linalg.norm(r, axis=0)
    ).any():
        return {}
    rss = np.cumsum(r[::-1, -1] ** 2)[::-1][2:]
    aic = (n - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1)
    lags = int(aic.argmin())

    r = _qr_r_factor(y, lags)
    level_row = np.linalg.inv(r[:-1, :-1])[1]
    residual_std = abs(r[-1, -1]) / math.sqrt((n - 1 - lags) - (lags + 2))
    statistic = float(
        level_row @ r[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    return {
        "lags": lags,
        "adf_stat": statistic,
        "p_value": mackinnon_p_value(statistic),
    }


def _qr_r_factor(y: np.ndarray, lags: int) -> np.ndarray:
    """Return the R factor of [constant, lagged level, `lags` lagged differences, difference]."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(y), lags + 1)[:, ::-1]
    level = y[lags:-1] - y[lags]
    matrix = np.column_stack([np.ones(len(level)), level, diffs[:, 1:], diffs[:, 0]])
    return np.linalg.qr(matrix, mode="r")
