"""Join helpers for large lookup tables and skewed keys."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.concurrency import partition_count
from shelfcast.functions.values import single_bit_mask

# Keys outside these limits have few rows, or under 0.5% of all rows, and are left to AQE.
_MIN_HOT_ROWS = 1_000
_MAX_HOT_KEYS = 200
_SALTS_PER_PARTITION = 4
# Maximum number of 64-bit words in the bitmap filter, regardless of table size.
_SIEVE_WORDS = 2**20


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file size for a stored table."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(table: DataFrame, small_bytes: int = 0) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`.

    A table of up to `small_bytes` fits a lower threshold too, unless broadcasts are turned off.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimated_bytes(table) <= max(threshold, small_bytes)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    small_bytes: int = 0,
    hashed: bool = False,
) -> DataFrame:
    """Join `rows` to a potentially large lookup table that has one row per join key.

    `how` is 'left', 'inner' or 'left_semi'. The table is broadcast only if it is small enough.
    Otherwise hot keys are salted: their rows are spread across tasks, and the matching lookup row
    is replicated for each salt. Adaptive query execution (AQE) alone isn't enough, because it
    detects skew by compressed size, and identical rows compress to almost nothing. Rows with a null
    key never match, so they are spread across all tasks without replication. `hashed` requests a
    shuffle hash join, which avoids sorting `rows` but holds each lookup partition in memory.
    """
    keys = list(keys)
    lookup_cols = [
        name for name in table.columns if name not in keys and how != "left_semi"
    ]
    if fits_broadcast(table, small_bytes):
        return rows.join(F.broadcast(table), keys, how).select(
            *rows.columns, *lookup_cols
        )
    has_key = reduce(operator.and_, [F.col(key).isNotNull() for key in keys])
    if how != "left":
        # Filter up front so both passes have the same subplan and reuse upstream shuffles.
        rows = rows.filter(has_key)
    hot_keys = F.broadcast(_find_hot_keys(rows, keys))
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salt = F.when(has_key, F.spark_partition_id() % n_salts).otherwise(
        F.spark_partition_id()
    )
    salted = rows.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = table.join(hot_keys, keys, "left").select(
        *keys, *lookup_cols, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    if hashed:
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [*keys, "_salt"], how).select(
        *rows.columns, *lookup_cols
    )


def split_by_candidate_keys(
    rows: DataFrame, key: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into those whose bigint `key` may be in `wanted` and the rest.

    `key` is evaluated on both tables, and matching is null-safe. The keys in `wanted` are broadcast
    as a bitmap filter of bounded size. False positives increase as the bitmap fills, so callers
    must apply an exact check to the first result.
    """
    # Adjacent keys share a word, which keeps the bitmap small for contiguous key ranges.
    key_value = F.coalesce(key.cast("bigint"), F.lit(0))
    block_hash = F.xxhash64(F.shiftright(key_value, 6))
    word_index = F.shiftright(block_hash, 6).bitwiseAND(_SIEVE_WORDS - 1)
    mask = single_bit_mask(key_value.bitwiseXOR(block_hash).bitwiseAND(63))
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        F.coalesce(F.bit_or(mask), F.lit(0)).alias("_bits")
    )
    is_candidate = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) != 0
    )
    return (
        rows.join(F.broadcast(bitmap), is_candidate, "left_semi"),
        rows.join(F.broadcast(bitmap), is_candidate, "left_anti"),
    )


def join_calendar(
    rows: DataFrame, calendar: DataFrame, on: str = "date", how: str = "left"
) -> DataFrame:
    """Join rows to a table with at most one row per date.

    Such a table has at most 366 rows per year regardless of sales volume, so it is broadcast to
    avoid shuffling `rows`.
    """
    return rows.join(F.broadcast(calendar), on, how)


def complete_domain(
    groups: DataFrame,
    column: str,
    domain: Sequence[str],
    fill_values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return exactly one row per `domain` value of `column`, with its 1-based `position`.

    Groups outside the domain are dropped. Missing groups are added with `fill_values`, and with
    nulls in the remaining columns.
    """
    domain_df = groups.sparkSession.range(1, len(domain) + 1, numPartitions=1).select(
        F.element_at(F.lit(list(domain)), F.col("id").cast("int")).alias(column),
        F.col("id").cast("int").alias("position"),
    )
    joined = domain_df.join(groups.withColumn("_found", F.lit(True)), column, "left")
    filled_cols = {
        name: F.when(F.col("_found"), F.col(name)).otherwise(value)
        for name, value in (fill_values or {}).items()
    }
    return joined.withColumns(filled_cols).drop("_found")


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys, with salt counts proportional to their exact row counts."""
    frequent_keys = rows.groupBy(*keys).count().filter(F.col("count") >= _MIN_HOT_ROWS)
    hot_keys = frequent_keys.orderBy(F.desc("count"), *keys).limit(_MAX_HOT_KEYS)
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    n_salts = F.ceil(
        row_fraction * _SALTS_PER_PARTITION * partition_count(rows.sparkSession)
    )
    return hot_keys.select(*keys, n_salts.cast("int").alias("_n_salts"))
