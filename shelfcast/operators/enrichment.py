"""Enrichment of sales rows and forecast requests with store, oil, holiday and calendar columns.

Every join in this module preserves each input row exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import calendar
from shelfcast.functions.values import log_promotions
from shelfcast.operators import cleaning
from shelfcast.operators.joins import join_calendar, lookup_join
from shelfcast.sources.tables import SourceTables

STORE_COLUMNS = ("city", "state", "store_type", "cluster")
CONTEXT_COLUMNS = (*STORE_COLUMNS, "dcoilwtico", "day_type")
REPORT_CALENDAR_COLUMNS = ("year", "month", "day_of_week")

# Broadcasting a stores table of this size is always cheaper than shuffling years of its sales.
_SMALL_STORE_LIST_BYTES = 4 * 2**20
# Transaction counts are joined in blocks of 2**_STORE_BLOCK_BITS store numbers.
_STORE_BLOCK_BITS = 6


@dataclass(frozen=True)
class Dimensions:
    """Raw dimension tables that provide store and date attributes for sales rows."""

    stores: DataFrame
    oil_prices: DataFrame
    holiday_events: DataFrame

    @classmethod
    def of(cls, tables: SourceTables) -> "Dimensions":
        return cls(tables["stores"], tables["oil_prices"], tables["holiday_events"])


def join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add city, state, store_type and cluster; all are null for unmatched stores."""
    return lookup_join(
        df, _store_columns(stores), ["store_nbr"], small_bytes=_SMALL_STORE_LIST_BYTES
    )


def join_stores_to_totals(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store columns to totals by store, or by store and date, which need no skew handling."""
    return totals.join(_store_columns(stores), "store_nbr", "left")


def join_oil(df: DataFrame, oil_prices: DataFrame) -> DataFrame:
    """Add the forward-filled oil price; null for dates missing from the price table."""
    return join_calendar(
        df, cleaning.fill_oil_prices(oil_prices).select("date", "dcoilwtico")
    )


def join_day_types(df: DataFrame, holiday_events: DataFrame) -> DataFrame:
    """Add `day_type`. Holidays apply to all stores, and other dates default to a work day."""
    day_types = cleaning.resolve_holidays(holiday_events).select(
        "date", F.col("type").alias("day_type")
    )
    return join_calendar(df, day_types).fillna({"day_type": cleaning.DEFAULT_DAY_TYPE})


def join_transactions(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the transaction count for each row's store and date, or 0 if none was reported.

    Counts are packed into one map per date and block of stores. This leaves fewer join keys to
    count and salt, and keeps adjacent rows together so they compress well.
    """
    block = F.shiftright("store_nbr", _STORE_BLOCK_BITS).alias("_block")
    counts = cleaning.clean_transactions(transactions).dropna(subset=["store_nbr"])
    counts_by_store = F.map_from_entries(
        F.collect_list(F.struct("store_nbr", "transactions"))
    )
    blocks = counts.groupBy("date", block).agg(counts_by_store.alias("_by_store"))
    joined = lookup_join(df.select("*", block), blocks, ["date", "_block"], hashed=True)
    transaction_count = F.coalesce(F.try_element_at("_by_store", "store_nbr"), F.lit(0))
    return joined.select(*df.columns, transaction_count.alias("transactions"))


def enrich(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Append the store, oil and day-type columns."""
    joined = join_stores(df, dimensions.stores)
    joined = join_oil(joined, dimensions.oil_prices)
    joined = join_day_types(joined, dimensions.holiday_events)
    return joined.select(*df.columns, *CONTEXT_COLUMNS)


def add_report_columns(df: DataFrame) -> DataFrame:
    """Append the calendar columns used for grouping and correlation in reports."""
    date_parts = (F.year("date"), F.month("date"), calendar.weekday_index("date"))
    return df.withColumns(dict(zip(REPORT_CALENDAR_COLUMNS, date_parts)))


def build_reporting_table(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich raw sales with dimension and calendar columns for reporting, keeping duplicates."""
    return add_report_columns(enrich(sales, dimensions))


def add_model_columns(enriched: DataFrame) -> DataFrame:
    """Log-transform the promotion count and append the calendar features."""
    return enriched.withColumns(
        {
            "onpromotion": log_promotions(F.col("onpromotion")),
            **calendar.date_parts("date"),
            "week_day": calendar.weekday_name("date"),
            "weekend": calendar.weekend_label("date"),
        }
    )


def build_feature_table(postings: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Deduplicate and enrich postings, then add the features for training or scoring."""
    return add_model_columns(enrich(cleaning.deduplicate_rows(postings), dimensions))


def _store_columns(stores: DataFrame) -> DataFrame:
    return stores.withColumnRenamed("type", "store_type").select(
        "store_nbr", *STORE_COLUMNS
    )
