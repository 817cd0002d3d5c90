"""Additive sales aggregates from which most reports are derived.

Reports aggregate the sales history before joining stores, prices and holidays, so the joins
process one row per store or day instead of one row per sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import sum_or_zero

_MEASURES = ("n_rows", "n_sales", "sales", "n_onpromotion", "onpromotion")


def aggregate_sales_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute each group's row count, and the non-null count and sum of sales and promotions."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count("sales").alias("n_sales"),
        sum_or_zero("sales").alias("sales"),
        F.count("onpromotion").alias("n_onpromotion"),
        sum_or_zero("onpromotion").alias("onpromotion"),
    )


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate totals to the coarser grain defined by `keys`."""
    return totals.groupBy(*keys).agg(
        *[sum_or_zero(name).alias(name) for name in _MEASURES]
    )


def mean_per_row(measure: str) -> Column:
    """Derive the row-level mean of 'sales' or 'onpromotion' from totals; null if no values."""
    return F.try_divide(F.col(measure), F.col(f"n_{measure}"))
