"""Forecast evaluation: joining predictions to actual sales by date and computing error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import errors
from shelfcast.operators.joins import lookup_join, split_by_candidate_keys
from shelfcast.operators.series import daily_sales, pack_series
from shelfcast.sources.schemas import SERIES_KEYS
from shelfcast.sources.scratch import materialize


def pair_with_actuals(
    predictions: DataFrame, runs: DataFrame, sales: DataFrame
) -> DataFrame:
    """Add series keys and the actual `y` to distinct predictions, dropping null `y` or `yhat`.

    `sales` is either raw postings or precomputed `build_daily_series` output with null gaps.
    """
    if "values" in sales.columns:
        return _join_predictions_to_series(predictions, runs, sales).filter(
            F.col("y").isNotNull()
        )
    actuals = _actuals_in_predicted_weeks(predictions, runs, sales)
    return pair_with_daily_sales(predictions, runs, actuals)


def pair_with_daily_sales(
    predictions: DataFrame, runs: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Apply `pair_with_actuals` to sales already aggregated by `daily_sales`."""
    return pair_with_actuals(predictions, runs, _known_series(actuals))


def pair_with_series(
    predictions: DataFrame, runs: DataFrame, sales: DataFrame
) -> DataFrame:
    """Like `pair_with_actuals`, but fill missing `y` with 0 within each series' date range."""
    date_ranges = sales.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    runs_with_ranges = lookup_join(
        runs.select("run_id", *SERIES_KEYS),
        materialize(date_ranges),
        SERIES_KEYS,
        "inner",
    )
    series = _known_series(_actuals_in_predicted_weeks(predictions, runs, sales))
    return (
        _join_predictions_to_series(
            predictions, runs_with_ranges, series, keep=["_first", "_last"]
        )
        .filter(F.col("ds").between(F.col("_first"), F.col("_last")))
        .drop("_first", "_last")
        .fillna({"y": 0.0})
    )


def with_error_terms(pairs: DataFrame) -> DataFrame:
    """Append each pair's signed, absolute, squared and percentage error."""
    return pairs.withColumns(
        {
            "error": errors.error(),
            "abs_error": errors.abs_error(),
            "squared_error": errors.squared_error(),
            "abs_pct_error": errors.pct_error(),
        }
    )


def forecast_metrics(
    pairs: DataFrame, keys: Sequence[str], skip_zero: bool = False
) -> DataFrame:
    """Compute `n_points`, `zero_actuals`, `mae`, `rmse`, `rmse_pct` and `mape` per group.

    `rmse_pct` is RMSE as a percentage of the mean actual. Percentage error is undefined for a zero
    actual, so any such row makes MAPE null unless `skip_zero` excludes it from MAPE.
    """
    zero_actuals = F.count_if(F.col("y") == 0)
    mape = F.avg(errors.pct_error())
    return pairs.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        zero_actuals.alias("zero_actuals"),
        errors.mae().alias("mae"),
        errors.rmse().alias("rmse"),
        F.try_divide(100 * errors.rmse(), F.avg("y")).alias("rmse_pct"),
        (mape if skip_zero else F.when(zero_actuals == 0, mape)).alias("mape"),
    )


def split_errors(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, MAE and RMSE per group, with separate columns for 'train' and 'test'."""
    count_cols, metric_cols = [], []
    for split in ("train", "test"):
        in_split = F.col("split") == split
        abs_error = F.when(in_split, errors.abs_error())
        count_cols.append(F.count_if(in_split).alias(f"n_{split}"))
        metric_cols.append(F.avg(abs_error).alias(f"{split}_mae"))
        metric_cols.append(F.sqrt(F.avg(abs_error * abs_error)).alias(f"{split}_rmse"))
    return pairs.groupBy(*keys).agg(*count_cols, *metric_cols)


def _known_series(actuals: DataFrame) -> DataFrame:
    valid_actuals = actuals.filter(F.col("ds").isNotNull() & F.col("y").isNotNull())
    return pack_series(valid_actuals, SERIES_KEYS, gap=None)


def _join_predictions_to_series(
    predictions: DataFrame, runs: DataFrame, series: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Add series keys, the `keep` columns and a nullable `y` to distinct non-null predictions.

    A run predicts each date once, so its collected set is bounded by the number of dates.
    Predictions are shuffled only once, to join them to their series' array of actuals.
    """
    point_cols = [name for name in predictions.columns if name != "run_id"]
    non_null = predictions.filter(F.col("yhat").isNotNull())
    by_run = non_null.groupBy("run_id").agg(
        F.collect_set(F.struct(*point_cols)).alias("_points")
    )
    actuals = series.select(*SERIES_KEYS, "first_ds", "values")
    run_actuals = lookup_join(
        runs.select("run_id", *SERIES_KEYS, *keep), actuals, SERIES_KEYS
    )
    y = F.get("values", F.date_diff("ds", "first_ds")).alias("y")
    points = by_run.join(run_actuals, "run_id").select("*", F.inline("_points"))
    return points.select("run_id", *point_cols, *SERIES_KEYS, *keep, y)


def _actuals_in_predicted_weeks(
    predictions: DataFrame, runs: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute `daily_sales` for at least the weeks in which each series has predictions.

    Runs cover a few weeks of a multi-year history, and those weeks vary by series. Other weeks are
    pruned before any shuffle, although the filter may let false positives through.
    """
    week = F.floor(F.unix_date("date") / 7)
    by_run_week = predictions.select("run_id", F.col("ds").alias("date")).groupBy(
        "run_id", week
    )
    predicted_weeks = by_run_week.agg(F.min("date").alias("date")).join(runs, "run_id")
    series_hash = F.xxhash64(F.col("store_nbr").cast("bigint"), "family")
    candidates, _ = split_by_candidate_keys(
        sales, series_hash.bitwiseXOR(week), predicted_weeks
    )
    return daily_sales(candidates, SERIES_KEYS)
