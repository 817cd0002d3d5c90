"""The additive forecasting model of Taylor and Letham, "Forecasting at Scale" (2018).

Sales are modelled as a piecewise-linear trend plus yearly and weekly seasonality plus holiday
effects. A fitted model is one table row, so it is saved with a Parquet write and scored with a join
and a column expression.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import repartition_for_compute
from shelfcast.functions import additive as scoring
from shelfcast.functions.additive import ADDITIVE, MULTIPLICATIVE
from shelfcast.functions.calendar import date_range
from shelfcast.models.per_series import ERROR_SCHEMA, error_scores, map_series
from shelfcast.models.posterior import (
    Mode,
    posterior_mode,
    product_mode,
    product_values,
)
from shelfcast.operators.joins import join_calendar, lookup_join
from shelfcast.operators.ranking import first_per_group
from shelfcast.operators.series import explode_holdout_days, explode_series


@dataclass(frozen=True)
class Priors:
    """Prior scales controlling trend flexibility and the size of holiday and seasonal effects."""

    changepoint_prior_scale: float = 0.05
    holidays_prior_scale: float = 10.0
    seasonality_prior_scale: float = 10.0


def parameter_grid(
    changepoint: Sequence[float] = (0.001, 0.01, 0.1, 0.5),
    holidays: Sequence[float] = (0.1, 1.0, 10.0),
    seasonality: Sequence[float] = (0.1, 1.0, 10.0),
) -> tuple[Priors, ...]:
    """Return every combination of the given prior scales, with the last varying fastest."""
    return tuple(
        itertools.starmap(Priors, itertools.product(changepoint, holidays, seasonality))
    )


PRIOR_COLUMNS = tuple(field.name for field in fields(Priors))

# Trend changepoints are evenly spaced over the first 80% of the training days.
_MAX_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
# Scale of the normal prior on the trend's intercept and initial slope.
_LINE_PRIOR_SCALE = 5.0
# Score long date ranges in blocks, so each block iterates over only one or two changepoints.
_DAYS_PER_BLOCK = 64

_FIT_SCHEMA = f"""
    candidate_id int, {", ".join(f"{name} double" for name in PRIOR_COLUMNS)},
    seasonality_mode string, status string, converged boolean,
    y_scale double, intercept double, slope double, sigma double,
    changepoints array<struct<t: double, delta: double>>, yearly array<double>,
    weekly array<double>, christmas array<double>,
    day_effects array<double>, day_counts array<bigint>, {ERROR_SCHEMA}, is_best boolean
"""


def fit(
    series: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[Priors] = (Priors(),),
    **options: object,
) -> DataFrame:
    """Fit models like `tune`, with the same options, but with default priors and no `is_best`."""
    return tune(series, keys, candidates, **options).drop("is_best")


def tune(
    series: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[Priors] = parameter_grid(),
    modes: Sequence[str] = (ADDITIVE,),
    min_days: int = 2,
    holidays: DataFrame | None = None,
    christmas: bool = True,
) -> DataFrame:
    """Fit each series on its training split, returning one row per series, mode and candidate.

    Null days are excluded from the fit. `status` is 'ok', 'constant' (the model predicts the
    series' constant value), 'too_short' or 'not_finite' (both with null coefficients). `converged`
    is false if the solver hit its iteration limit. Candidates are numbered from 1 and include their
    training and holdout errors. `is_best` flags each series' lowest holdout RMSE, with ties going
    to the first candidate.

    If `holidays` (an effect calendar) is given, `day_effects` holds the effect of each code and
    `day_counts` its number of training days. These add to the two optional `christmas` effects.
    """
    if unknown_modes := set(modes) - {ADDITIVE, MULTIPLICATIVE}:
        raise ValueError(
            f"There is no seasonality mode {', '.join(sorted(unknown_modes))}."
        )
    configs = list(itertools.product(modes, candidates))

    def fit_candidates(
        first_day, values, n_train, marked_days=(), marked_codes=()
    ) -> Iterator[dict]:
        (observed,) = np.nonzero(~np.isnan(values))
        n_obs = int(np.count_nonzero(observed < n_train))
        if n_obs < min_days:
            models = [{"status": "too_short"}] * len(configs)
        elif np.isinf(values[:n_train]).any():
            models = [{"status": "not_finite"}] * len(configs)
        else:
            holiday_flags = np.zeros(
                (len(values), max(marked_codes, default=-1) + 1), dtype=bool
            )
            holiday_flags[marked_days, marked_codes] = True
            days, y = first_day + observed, values[observed]
            models = list(
                _fit_single_series(
                    days, y, holiday_flags[observed], n_obs, configs, christmas
                )
            )
        best_index = np.argmin([model.get("test_rmse", np.inf) for model in models])
        for index, ((mode, priors), model) in enumerate(zip(configs, models)):
            metadata = {
                "candidate_id": index + 1,
                "seasonality_mode": mode,
                **asdict(priors),
            }
            yield {**metadata, **model, "is_best": index == best_index}

    n_train = F.col("n_train")
    passthrough = [
        *keys,
        n_train.cast("bigint").alias("n_train"),
        F.col("first_ds").alias("train_start"),
        F.date_add("first_ds", n_train - 1).alias("train_end"),
        (F.size("values") - n_train).cast("bigint").alias("horizon_days"),
    ]
    inputs = {
        "first_day": F.unix_date("first_ds"),
        "values": F.col("values"),
        "n_train": n_train,
    }
    if holidays is not None:
        series = _add_holiday_indicators(series, keys, holidays)
        inputs |= {
            "marked_days": F.col("marks.day"),
            "marked_codes": F.col("marks.code"),
        }
    return map_series(series, passthrough, inputs, fit_candidates, _FIT_SCHEMA)


def holiday_effect(code: Column) -> list[Column]:
    """Return a code's training day count and effect in sales units, for models with `holidays`."""
    effect = F.coalesce(F.get("day_effects", code), F.lit(0.0)) * F.col("y_scale")
    return [
        F.coalesce(F.get("day_counts", code), F.lit(0)).alias("n_days"),
        effect.alias("effect"),
    ]


def forecast_series(
    series: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    include_history: bool = False,
    keep: Sequence[str] = ("status",),
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Score the holdout days, or all days, of each series with its model, alongside the actual `y`.

    `keep` lists model columns to include in every row. Pass `holidays` for models fitted with them.
    """
    # The start date is part of the join key, so this is still an equi-join when `keys` is empty.
    model_columns = [
        *keys,
        *keep,
        *scoring.MODEL_COLUMNS,
        "seasonality_mode",
        "day_effects",
    ]
    joined = series.withColumn("train_start", F.col("first_ds")).join(
        models.select(*dict.fromkeys(model_columns)), [*keys, "train_start"]
    )
    joined = _prepare_for_scoring(joined, *_scored_range(include_history))
    if include_history:
        days = explode_series(joined)
    else:
        days = explode_holdout_days(joined).withColumn("split", F.lit("test"))
    return _score_days(days, [*keys, "ds", "split", *keep, "y"], holidays)


def forecast(
    models: DataFrame,
    keep: Sequence[str],
    include_history: bool = False,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Score every usable model on each day `ds` of its horizon and, optionally, training period.

    Returns the `keep` columns, `ds`, `yhat`, its prediction interval and its components. Pass
    `holidays` for models fitted with them.
    """
    start, end = _scored_range(include_history)
    # Each model explodes into hundreds of rows, so input size is a poor estimate of compute cost.
    usable_models = repartition_for_compute(
        models.filter(scoring.is_usable() & (start <= end))
    )
    block_offset = F.explode(
        F.sequence(F.lit(0), F.date_diff(end, start), F.lit(_DAYS_PER_BLOCK))
    )
    block_start = F.date_add(start, F.col("_block"))
    block_end = F.least(F.date_add(block_start, _DAYS_PER_BLOCK - 1), end)
    blocks = usable_models.withColumn("_block", block_offset).withColumns(
        {"_first": block_start, "_last": block_end}
    )
    bounds = F.col("_first"), F.col("_last")
    days = _prepare_for_scoring(blocks, *bounds).withColumn(
        "ds", F.explode(date_range(*bounds))
    )
    return _score_days(days, [*keep, "ds"], holidays)


def score_requests(
    requests: DataFrame, saved_models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `run_id` and `yhat` from each series' latest usable model, or null if it has none."""
    latest = first_per_group(
        saved_models.filter(scoring.is_usable()), keys, [F.desc("run_id")]
    )
    joined = lookup_join(
        requests, latest.select(*keys, "run_id", *scoring.MODEL_COLUMNS), keys
    )
    yhat = scoring.prediction(F.col("date")).alias("yhat")
    return joined.select(*requests.columns, "run_id", yhat)


def _scored_range(include_history: bool) -> tuple[Column, Column]:
    start = F.col("train_start") if include_history else F.date_add("train_end", 1)
    return start, F.date_add("train_end", F.col("horizon_days").cast("int"))


def _prepare_for_scoring(models: DataFrame, start: Column, end: Column) -> DataFrame:
    """Precompute the per-model values shared by all days from `start` through `end`."""
    time_bounds = {"_from": scoring.model_time(start), "_to": scoring.model_time(end)}
    with_bounds = models.withColumns(
        {**time_bounds, "_volatility": scoring.trend_volatility()}
    )
    return with_bounds.withColumns(
        scoring.restrict_trend_to_range(*map(F.col, time_bounds))
    )


def _score_days(
    days: DataFrame, keep: Sequence[str], holidays: DataFrame | None
) -> DataFrame:
    components = scoring.components(F.col("ds"))
    if holidays is not None:
        days = _join_day_codes(days, holidays)
        effects = F.array_compact(
            F.transform("day_codes", lambda code: F.get("day_effects", code))
        )
        total_effect = F.aggregate(
            effects, F.lit(0.0), lambda acc, effect: acc + effect
        )
        components["holidays"] += total_effect * F.col("y_scale")
    # The `saved_models` schema has no mode column, because it stores only additive models.
    mode = (
        F.col("seasonality_mode")
        if "seasonality_mode" in days.columns
        else F.lit(ADDITIVE)
    )
    with_components = days.select(
        *keep,
        *[component.alias(name) for name, component in components.items()],
        scoring.interval_half_width(F.col("ds"), F.col("_volatility")).alias(
            "_half_width"
        ),
        F.when(mode == MULTIPLICATIVE, F.col("y_scale")).alias("_full_level"),
    )
    multiplier = F.coalesce(F.col("trend") / F.col("_full_level"), F.lit(1.0))
    scored = with_components.withColumns(
        {name: F.col(name) * multiplier for name in components if name != "trend"}
    )
    yhat = sum(map(F.col, components))
    return scored.select(
        *keep,
        yhat.alias("yhat"),
        (yhat - F.col("_half_width")).alias("yhat_lower"),
        (yhat + F.col("_half_width")).alias("yhat_upper"),
        *components,
    )


def _join_day_codes(days: DataFrame, holidays: DataFrame) -> DataFrame:
    calendar = holidays.groupBy("ds").agg(
        F.sort_array(F.collect_set("code")).alias("day_codes")
    )
    joined = join_calendar(days, calendar, "ds")
    return joined.withColumn("day_codes", F.coalesce("day_codes", F.array()))


def _add_holiday_indicators(
    series: DataFrame, keys: Sequence[str], holidays: DataFrame
) -> DataFrame:
    """Add `marks`, an array of each holiday's `day` offset from the series start and its `code`."""
    day = F.date_diff("ds", "first_ds").alias("day")
    indicators = F.transform(
        "day_codes", lambda code: F.struct(day, code.alias("code"))
    ).alias("marks")
    sorted_days = F.sort_array(F.collect_list(F.struct("ds", "y", indicators))).alias(
        "days"
    )
    days = _join_day_codes(explode_series(series), holidays)
    grouped = days.groupBy(*keys, "first_ds", "n_train").agg(sorted_days)
    return grouped.withColumns(
        {"values": F.col("days.y"), "marks": F.flatten("days.marks")}
    )


def _fit_single_series(
    days: np.ndarray,
    y: np.ndarray,
    holiday_flags: np.ndarray,
    n: int,
    configs: Sequence[tuple[str, Priors]],
    christmas: bool,
) -> Iterator[dict]:
    """Fit one model per config on the first `n` days, reusing the design and Gram matrices."""
    day_counts = holiday_flags[:n].sum(axis=0)
    t = (days - days[0]) / max(1, days[n - 1] - days[0])
    last_changepoint = max(0, int(_CHANGEPOINT_RANGE * n) - 1)
    changepoint_rows = np.linspace(
        0, last_changepoint, min(_MAX_CHANGEPOINTS, last_changepoint) + 1
    )[1:]
    changepoints = t[np.rint(changepoint_rows).astype(int)]
    features = {
        "line": np.column_stack([np.ones(len(t)), t]),
        "deltas": np.maximum(t[:, None] - changepoints, 0.0),
        **{
            name: _fourier_features(days, *spec)
            for name, spec in scoring.SEASONALITIES.items()
        },
        "christmas": _christmas_indicators(days, days[n - 1]) & christmas,
        "day_effects": holiday_flags[:, day_counts > 0],
    }
    column_groups = np.repeat(
        list(features), [block.shape[1] for block in features.values()]
    )
    masks = {name: column_groups == name for name in features}
    design = np.hstack(list(features.values()))
    gram = design[:n].T @ design[:n]
    y_scale = np.abs(y[:n]).max() or 1.0
    is_constant = np.ptp(y[:n]) == 0
    trend_mask = masks["line"] | masks["deltas"]

    for mode, priors in configs:
        precision = (
            masks["line"] / _LINE_PRIOR_SCALE**2
            + (masks["yearly"] | masks["weekly"]) / priors.seasonality_prior_scale**2
            + (masks["christmas"] | masks["day_effects"])
            / priors.holidays_prior_scale**2
        )
        rate = masks["deltas"] / priors.changepoint_prior_scale
        if is_constant:
            estimate = Mode(np.eye(len(gram))[0] * y[0] / y_scale, 0.0, True)
        elif mode == ADDITIVE:
            estimate = posterior_mode(
                design[:n], y[:n] / y_scale, gram, precision, rate
            )
        else:
            estimate = product_mode(
                design[:n], y[:n] / y_scale, trend_mask, precision, rate
            )
        weights = estimate.coefficients
        fitted = (
            design @ weights
            if mode == ADDITIVE
            else product_values(design, trend_mask, weights)
        )
        errors = y - fitted * y_scale
        model = {name: weights[masks[name]].tolist() for name in features}
        intercept, slope = model.pop("line")
        day_effects = np.zeros(len(day_counts))
        day_effects[day_counts > 0] = model.pop("day_effects")
        yield {
            "status": "constant" if is_constant else "ok",
            "converged": estimate.converged,
            "y_scale": y_scale,
            "intercept": intercept,
            "slope": slope,
            "sigma": estimate.sigma,
            "changepoints": list(zip(changepoints.tolist(), model.pop("deltas"))),
            **model,
            "day_effects": day_effects,
            "day_counts": day_counts,
            **error_scores("train", errors[:n]),
            **error_scores("test", errors[n:]),
        }


def _fourier_features(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Return Fourier terms (columns sin 1, cos 1, sin 2, cos 2, ...) for days since 1970-01-01."""
    angles = np.outer(days, 2 * np.pi * np.arange(1, order + 1) / period)
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(len(days), -1)


def _christmas_indicators(days: np.ndarray, last_training_day: int) -> np.ndarray:
    dates = days.astype("datetime64[D]")
    years = dates.astype("datetime64[Y]")
    day_of_december = 32 - ((years + 1) - dates).astype(int)
    is_training_year = years <= np.datetime64(int(last_training_day), "D").astype(
        "datetime64[Y]"
    )
    return (day_of_december[:, None] == scoring.CHRISTMAS_DAYS) & is_training_year[
        :, None
    ]
