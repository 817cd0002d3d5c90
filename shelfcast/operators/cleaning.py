"""Raw input cleaning: deduplication, holiday conflict resolution and oil price filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import map_value, single_bit_mask, sum_or_zero
from shelfcast.operators.joins import split_by_candidate_keys
from shelfcast.operators.ranking import first_per_group

# Day type priorities. When entries share a date, the highest value takes precedence.
HOLIDAY_PRIORITY = {
    "Work Day": 1,
    "Holiday": 2,
    "Event": 3,
    "Bridge": 4,
    "Transfer": 5,
    "Additional": 6,
}
DEFAULT_DAY_TYPE = "Work Day"

# Ids are grouped into ranges of this size, each stored as a bitmap with one bit per id.
_IDS_PER_RANGE = 32


def deduplicate_rows(postings: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop duplicates on `subset` (default: all columns) without shuffling every row.

    `subset` must include `id`. Only candidate duplicates are shuffled, so the other rows keep their
    input order, which compresses best on write. `postings` is scanned three times.
    """
    candidates, unique = split_by_candidate_keys(
        postings, F.col("id"), _candidate_duplicate_ids(postings)
    )
    return unique.union(candidates.dropDuplicates(subset))


def deduplicate_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per posting, with `id` and the given columns.

    Rows with the same id are exact duplicates, so only the selected columns need to be compared.
    """
    return deduplicate_rows(postings.select("id", *columns))


def drop_transferred(holidays: DataFrame) -> DataFrame:
    """Drop holidays transferred to another date, treating a null flag as transferred."""
    return holidays.filter(~F.col("transferred")).drop("transferred")


def resolve_holidays(
    holidays: DataFrame, order_by: Sequence[str] = ("src_pos",)
) -> DataFrame:
    """Keep the highest-priority entry per date. Unknown types rank last; `order_by` breaks ties."""
    prioritized = drop_transferred(holidays).withColumn(
        "priority", map_value(F.col("type"), HOLIDAY_PRIORITY)
    )
    return first_per_group(
        prioritized, ["date"], [F.desc_nulls_last("priority"), *order_by]
    )


def fill_oil_prices(oil_prices: DataFrame) -> DataFrame:
    """Forward-fill null oil prices, recording each price's source date in `price_date`.

    Missing dates are not added. The unpartitioned window is safe because the table has only one
    row per date.
    """
    price = F.col("dcoilwtico")
    window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    price_date = F.when(price.isNotNull(), F.col("date"))
    return oil_prices.select(
        "date",
        F.last(price, ignorenulls=True).over(window).alias("dcoilwtico"),
        F.max(price_date).over(window).alias("price_date"),
    )


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Drop exact duplicates and sum transactions, including late arrivals, per date and store."""
    return (
        transactions.distinct()
        .groupBy("date", "store_nbr")
        .agg(sum_or_zero("transactions").alias("transactions"))
    )


def _candidate_duplicate_ids(postings: DataFrame) -> DataFrame:
    """Return all duplicate ids, plus ids in the same range as one occurring three or more times."""
    row_id = F.coalesce(F.col("id").cast("bigint"), F.lit(0))
    mask = single_bit_mask(row_id.bitwiseAND(_IDS_PER_RANGE - 1))
    bitmap = F.bit_or(mask)
    # Sum minus bitwise OR gives the bitmap of duplicate ids, unless an id occurs more than twice.
    dup_bits = F.try_sum(mask) - bitmap
    n_dups = F.count("*") - F.bit_count(bitmap)
    id_ranges = postings.groupBy(row_id.bitwiseAND(-_IDS_PER_RANGE).alias("first")).agg(
        F.when(F.bit_count(dup_bits) == n_dups, dup_bits)
        .otherwise(bitmap)
        .alias("suspects")
    )
    offsets = F.explode(F.sequence(F.lit(0), F.lit(_IDS_PER_RANGE - 1)))
    return (
        id_ranges.filter(F.col("suspects") != 0)
        .withColumn("offset", offsets)
        .filter(F.bit_get("suspects", "offset") == 1)
        .select((F.col("first") + F.col("offset")).alias("id"))
    )
