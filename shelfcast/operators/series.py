"""Operators for building, splitting and exploding daily time series.

A *series table* has one row per series: its keys, `first_ds`, and `values`, an array with one entry
per calendar day. Rows are summed per day before being collected, so array size is bounded by the
date range, regardless of the number of postings. With no keys, the table holds the chain total.
"""

import datetime
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.concurrency import repartition_for_compute
from shelfcast.functions import additive
from shelfcast.functions.calendar import date_range
from shelfcast.operators.cleaning import deduplicate_postings

# Fraction of each series' days used for training; the rest form the holdout set.
TRAIN_RATIO = 0.8

_BATCHES_PER_CHUNK = 25


@dataclass(frozen=True)
class HistorySpan:
    """The date range of a whole table, for models that train on all series at once."""

    first: datetime.date
    n_days: int
    ratio: float = TRAIN_RATIO

    @classmethod
    def of(cls, sales: DataFrame, ratio: float = TRAIN_RATIO) -> "HistorySpan":
        start_date, end_date = sales.agg(F.min("date"), F.max("date")).first()
        if start_date is None:
            return cls(datetime.date(1970, 1, 1), 0, ratio)
        return cls(start_date, (end_date - start_date).days + 1, ratio)

    def is_training(self, date_col: str = "date") -> Column:
        return F.col(date_col) < self.first + datetime.timedelta(
            math.floor(self.ratio * self.n_days)
        )


def daily_sales(
    sales: DataFrame, keys: Sequence[str], by_date: bool = False
) -> DataFrame:
    """Sum deduplicated sales into `y` per series and observed date `ds`; null if all are missing.

    With `by_date`, the aggregation shuffle also range-partitions the result by date.
    """
    postings = deduplicate_postings(sales, *keys, "date", "sales").drop("id")
    if by_date:
        postings = postings.repartitionByRange("date", *keys)
    return postings.groupBy(*keys, F.col("date").alias("ds")).agg(
        F.sum("sales").alias("y")
    )


def daily_promotions() -> Column:
    """Aggregate a series' daily `onpromotion`, using the mean to avoid leaking the row count."""
    return F.avg("onpromotion").alias("onpromotion")


def resample_postings_daily(
    postings: DataFrame, keys: Sequence[str], span: HistorySpan
) -> DataFrame:
    """Sum deduplicated postings to one row per series and day in `span`, zero-filling sales."""
    daily_keys = [*keys, "date"]
    start_date = F.lit(span.first)
    end_date = F.date_add(F.lit(span.first), span.n_days - 1)
    posting_date = F.when(
        F.col("date").between(start_date, end_date), F.col("date")
    ).alias("_posted")
    daily_totals = postings.groupBy(*keys, posting_date).agg(
        F.sum("sales").alias("sales"), daily_promotions()
    )
    # Expand each observed date to cover the preceding gap; the last also covers the trailing gap.
    date_window = Window.partitionBy(*keys).orderBy("_posted")
    fill_start = F.coalesce(
        F.date_add(F.lag("_posted").over(date_window), 1), start_date
    )
    fill_end = F.when(F.lead("_posted").over(date_window).isNull(), end_date).otherwise(
        F.col("_posted")
    )
    exploded = daily_totals.withColumns(
        {"_since": fill_start, "_until": fill_end}
    ).withColumn("date", F.explode(date_range(F.col("_since"), F.col("_until"))))
    is_observed = F.col("date") == F.col("_posted")
    for key in keys:
        is_observed &= F.col(key).isNotNull()
    measures = [
        F.when(is_observed, F.col(name)).alias(name)
        for name in ("sales", "onpromotion")
    ]
    return (
        exploded.select(*daily_keys, *measures)
        .fillna({"sales": 0.0})
        .withColumn("id", F.xxhash64(*daily_keys))
    )


def pack_series(
    points: DataFrame, keys: Sequence[str], gap: float | None = 0.0
) -> DataFrame:
    """Collect rows unique by (`keys`, `ds`) into a series table; fill missing days with `gap`."""
    if keys:
        points = repartition_for_compute(points, *keys)

    def fill_gaps(observations: Column) -> Column:
        def fill_preceding_gap(point: Column, index: Column) -> Column:
            n_missing = F.date_diff(point.ds, F.get(observations, index - 1).ds) - 1
            padding = F.array_repeat(F.lit(gap).cast("double"), n_missing)
            return F.when(n_missing > 0, F.array_append(padding, point.y)).otherwise(
                F.array(point.y)
            )

        return F.flatten(F.transform(observations, fill_preceding_gap))

    # Bind the sorted points to a lambda variable inside the aggregate. In a separate projection,
    # gap filling would be re-evaluated for every reference to `values` in a downstream filter.
    sorted_points = F.sort_array(F.collect_list(F.struct("ds", "y")))
    values = F.transform(F.array(sorted_points), fill_gaps)[0]
    packed = points.groupBy(*keys).agg(
        F.min("ds").alias("first_ds"), values.alias("values")
    )
    return packed.filter(F.col("first_ds").isNotNull())


def build_daily_series(
    sales: DataFrame, keys: Sequence[str], gap: float | None = 0.0
) -> DataFrame:
    """Build a series table of sales over each series' own date range; fill gaps with `gap`."""
    daily_totals = daily_sales(sales, keys)
    return pack_series(
        daily_totals if gap is None else daily_totals.fillna({"y": gap}), keys, gap
    )


def fill_gaps_with_zero(series: DataFrame) -> DataFrame:
    """Replace null and NaN entries in `values` with 0."""
    zero = F.lit(0.0)
    filled = F.transform("values", lambda y: F.nanvl(F.coalesce(y, zero), zero))
    return series.withColumn("values", filled)


def sum_into_series(
    df: DataFrame, keys: Sequence[str], measure: str, span: HistorySpan
) -> DataFrame:
    """Build a series table of daily `measure` sums over all of `span`, zero-filling missing days.

    Each task pre-aggregates its rows by day and shuffles arrays rather than one row per day.
    """
    # The constant `first_ds` provides a grouping key for the chain total, where `keys` is empty.
    group_keys = ["first_ds", *keys]
    points = df.select(
        F.lit(span.first).alias("first_ds"),
        *keys,
        F.date_diff("date", F.lit(span.first)).alias("_day"),
        F.coalesce(F.col(measure).cast("double"), F.lit(0.0)).alias("_y"),
    ).filter(F.col("_day").between(0, span.n_days - 1))

    def build_schema(value_ddl: str) -> StructType:
        return StructType(
            [*points.schema.fields[: len(group_keys)], *StructType.fromDDL(value_ddl)]
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            by_day = pa.Table.from_batches(chunk).group_by(
                [*group_keys, "_day"], use_threads=False
            )
            by_series = by_day.aggregate([("_y", "sum")]).group_by(
                group_keys, use_threads=False
            )
            chunk_sums = by_series.aggregate([("_day", "list"), ("_y_sum", "list")])
            yield from chunk_sums.select(
                [*group_keys, "_day_list", "_y_sum_list"]
            ).to_batches()

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.zeros(span.n_days)
        for batch in batches:
            day_offsets, sums = (
                batch[name].flatten().to_numpy()
                for name in ("_day_list", "_y_sum_list")
            )
            values += np.bincount(day_offsets, sums, span.n_days)
        yield batch.select(group_keys).slice(0, 1).append_column(
            "values", pa.array([values])
        )

    partial_sums = points.mapInArrow(
        compute_partial_sums,
        build_schema("_day_list array<int>, _y_sum_list array<double>"),
    )
    by_series = repartition_for_compute(partial_sums, *group_keys).groupBy(*group_keys)
    return by_series.applyInArrow(
        merge_partial_sums, build_schema("values array<double>")
    )


def chronological_split(series: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Add `n_train`: the first floor(ratio * n) of n days are for training, the rest held out."""
    return series.withColumn("n_train", F.floor(F.size("values") * ratio).cast("int"))


def build_rolling_splits(series: DataFrame, train_ratios: Sequence[float]) -> DataFrame:
    """Split each series at every `train_share`, holding out only the days up to the next split.

    Splits with fewer than two training days or no holdout days are dropped.
    """
    cutoffs = sorted({*map(float, train_ratios), 1.0})
    if len(cutoffs) < 2 or cutoffs[0] <= 0 or cutoffs[-1] > 1:
        raise ValueError("Training shares must lie between 0 and 1.")
    n_days = {ratio: F.floor(F.size("values") * ratio).cast("int") for ratio in cutoffs}
    splits = [
        F.struct(F.lit(ratio), n_days[ratio], n_days[next_ratio])
        for ratio, next_ratio in pairwise(cutoffs)
    ]
    split_series = series.select(
        "*", F.inline(F.array(*splits)).alias("train_share", "n_train", "_end")
    )
    valid_splits = split_series.filter(F.col("n_train").between(2, F.col("_end") - 1))
    return valid_splits.withColumn("values", F.slice("values", 1, F.col("_end"))).drop(
        "_end"
    )


def training_values() -> Column:
    return F.slice("values", 1, F.col("n_train"))


def holdout_values() -> Column:
    return F.slice("values", F.col("n_train") + 1, F.size("values") - F.col("n_train"))


def filter_trainable_series(series: DataFrame, min_days: int) -> DataFrame:
    """Keep split series with at least `min_days` training days and non-constant training values."""
    train = training_values()
    return series.filter(
        (F.col("n_train") >= min_days) & (F.array_min(train) < F.array_max(train))
    )


def explode_series(series: DataFrame) -> DataFrame:
    """Explode to one row per day with `ds` and `y`, plus `split` if `n_train` is present."""
    exploded = _explode_values(series, F.col("values"), F.col("first_ds"))
    if "n_train" not in series.columns:
        return exploded
    is_training = F.date_diff("ds", "first_ds") < F.col("n_train")
    return exploded.withColumn("split", F.when(is_training, "train").otherwise("test"))


def explode_holdout_days(series: DataFrame) -> DataFrame:
    """Explode only the holdout days of split series."""
    return _explode_values(series, holdout_values(), F.date_add("first_ds", "n_train"))


def summarize_splits(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the size, date range, total and zero count of each non-empty train and test split."""

    def summarize_split(name: str, values: Column, first_ds: Column) -> Column:
        return F.struct(
            F.lit(name).alias("split"),
            F.size(values).cast("bigint").alias("n_days"),
            first_ds.alias("first_ds"),
            F.date_add(first_ds, F.size(values) - 1).alias("last_ds"),
            F.aggregate(values, F.lit(0.0), lambda acc, y: acc + y).alias("total_y"),
            F.size(F.filter(values, lambda y: y == 0))
            .cast("bigint")
            .alias("zero_days"),
        )

    summaries = F.array(
        summarize_split("train", training_values(), F.col("first_ds")),
        summarize_split("test", holdout_values(), F.date_add("first_ds", "n_train")),
    )
    return series.select(*keys, F.inline(summaries)).filter(F.col("n_days") > 0)


def build_future_frame(
    sales: DataFrame, keys: Sequence[str], ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Build the prediction dates for each series, covering its training and holdout periods.

    `t` is model time, and `holiday` marks the Christmas window of the training years. Series with
    fewer than two training days are dropped.
    """
    n_train = F.floor((F.date_diff(F.max("date"), F.min("date")) + 1) * ratio).cast(
        "int"
    )
    date_bounds = sales.groupBy(*keys).agg(
        F.min("date").alias("train_start"),
        F.date_add(F.min("date"), n_train - 1).alias("train_end"),
        F.max("date").alias("last_ds"),
    )
    date_spine = date_bounds.filter(
        F.col("train_start") < F.col("train_end")
    ).withColumn("ds", F.explode(date_range(F.col("train_start"), F.col("last_ds"))))
    holiday_offset = additive.christmas_offset(F.col("ds"))
    return date_spine.select(
        *keys,
        "ds",
        (F.col("ds") > F.col("train_end")).alias("is_future"),
        additive.model_time(F.col("ds")).alias("t"),
        F.when(holiday_offset.isNotNull(), "christmas").alias("holiday"),
        holiday_offset.alias("holiday_offset"),
    )


def _explode_values(series: DataFrame, values: Column, first_ds: Column) -> DataFrame:
    passthrough_cols = [name for name in series.columns if name != "values"]
    exploded = series.select(
        *passthrough_cols, F.posexplode(values).alias("_offset", "y")
    )
    return exploded.select(
        *passthrough_cols, F.date_add(first_ds, "_offset").alias("ds"), "y"
    )
