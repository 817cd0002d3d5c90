"""Scoring of additive models: trend + yearly + weekly + holidays.

Each expression takes a date and reads the model parameters from the other columns of the same row,
which follow the `saved_models` schema.
"""

import math
import operator
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period in days and Fourier order of each seasonality.
SEASONALITIES = {"yearly": (365.25, 10), "weekly": (7.0, 3)}
# Christmas has one effect for each of these days of December.
CHRISTMAS_DAYS = (25, 26)
INTERVAL_WIDTH = 0.8
# Seasonality modes: seasonal and holiday terms are added to the trend or are fractions of it.
ADDITIVE = "additive"
MULTIPLICATIVE = "multiplicative"

_SCALARS = ("y_scale", "intercept", "slope", "sigma")
_WEIGHT_COUNTS = {
    **{name: 2 * order for name, (_, order) in SEASONALITIES.items()},
    "christmas": len(CHRISTMAS_DAYS),
}
COEFFICIENT_COLUMNS = (*_SCALARS, "changepoints", *_WEIGHT_COUNTS)
MODEL_COLUMNS = ("train_start", "train_end", "horizon_days", *COEFFICIENT_COLUMNS)


def is_usable() -> Column:
    """Check that no coefficient is null or NaN and that weight arrays have the expected sizes."""

    def is_valid(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value)

    checks = [is_valid(F.col(name)) for name in _SCALARS]
    checks += [
        (F.size(name) == n) & F.forall(name, is_valid)
        for name, n in _WEIGHT_COUNTS.items()
    ]
    checks.append(
        F.forall("changepoints", lambda cp: is_valid(cp.t) & is_valid(cp.delta))
    )
    return reduce(operator.and_, checks)


def model_time(date: Column) -> Column:
    """Scale a date so that the first training day is 0 and the last is 1."""
    span = F.greatest(F.date_diff("train_end", "train_start"), F.lit(1))
    return F.date_diff(date, "train_start") / span


def christmas_offset(date: Column) -> Column:
    """Return the date's zero-based offset in a training year's Christmas window, otherwise null."""
    in_window = (F.month(date) == 12) & F.dayofmonth(date).isin(list(CHRISTMAS_DAYS))
    in_training_year = F.year(date).between(F.year("train_start"), F.year("train_end"))
    return F.when(in_window & in_training_year, F.dayofmonth(date) - CHRISTMAS_DAYS[0])


def components(date: Column) -> dict[str, Column]:
    """Split the prediction into `trend`, `yearly`, `weekly` and `holidays` terms in sales units."""
    terms = {
        "trend": _trend(model_time(date)),
        **{name: _seasonality(date, name) for name in SEASONALITIES},
        "holidays": F.coalesce(F.get("christmas", christmas_offset(date)), F.lit(0.0)),
    }
    return {name: term * F.col("y_scale") for name, term in terms.items()}


def prediction(date: Column) -> Column:
    return reduce(operator.add, components(date).values())


def trend_volatility() -> Column:
    """Return the growth rate of the trend variance after training, per unit of model time cubed.

    Assumes that slope changes keep the frequency and magnitude seen in training.
    """
    n_changes = F.size("changepoints")
    total_abs_delta = F.aggregate(
        "changepoints", F.lit(0.0), lambda acc, cp: acc + F.abs(cp.delta)
    )
    return (
        (2 / 3)
        * n_changes
        * F.pow(total_abs_delta / F.greatest(n_changes, F.lit(1)), 2)
    )


def interval_half_width(
    date: Column, volatility: Column, width: float = INTERVAL_WIDTH
) -> Column:
    """Return the half-width of the prediction interval, given the `trend_volatility`."""
    horizon = F.greatest(model_time(date) - 1, F.lit(0.0))
    variance = F.col("sigma") * F.col("sigma") + volatility * F.pow(horizon, 3)
    return NormalDist().inv_cdf((1 + width) / 2) * F.abs("y_scale") * F.sqrt(variance)


def restrict_trend_to_range(start: Column, end: Column) -> dict[str, Column]:
    """Return trend columns that are equivalent between two model times but have fewer changepoints.

    Iterating over changepoints is the most expensive part of scoring a day. Earlier ones are merged
    into the intercept and slope once, and later ones are dropped.
    """
    earlier = F.filter("changepoints", lambda cp: cp.t <= start)
    return {
        "intercept": F.aggregate(
            earlier, "intercept", lambda acc, cp: acc - cp.delta * cp.t
        ),
        "slope": F.aggregate(earlier, "slope", lambda acc, cp: acc + cp.delta),
        "changepoints": F.filter(
            "changepoints", lambda cp: (cp.t > start) & (cp.t < end)
        ),
    }


def _trend(t: Column) -> Column:
    def add_hinge(acc: Column, cp: Column) -> Column:
        return acc + cp.delta * F.greatest(t - cp.t, F.lit(0.0))

    return (
        F.col("intercept")
        + F.col("slope") * t
        + F.aggregate("changepoints", F.lit(0.0), add_hinge)
    )


def _seasonality(date: Column, name: str) -> Column:
    period, order = SEASONALITIES[name]
    day, weights = F.unix_date(date), F.col(name)
    fourier_terms = []
    for k in range(order):
        angle = day * (2 * math.pi * (k + 1) / period)
        fourier_terms += [
            weights[2 * k] * F.sin(angle),
            weights[2 * k + 1] * F.cos(angle),
        ]
    return reduce(operator.add, fourier_terms)
