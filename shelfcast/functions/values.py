"""Numeric and formatting expressions shared by reports and features."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def map_value(value: Column, mapping: Mapping) -> Column:
    """Look up a value in a small literal mapping, returning null if the key is missing."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), value)


def log_promotions(count: Column) -> Column:
    """Return ln(1 + count). Negative counts are invalid and return null."""
    return F.when(count >= 0, F.log1p(count))


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Linearly interpolate between adjacent sorted values at a fractional `position`."""
    return F.when(low == high, low).otherwise(
        low + (high - low) * (position - F.floor(position))
    )


def prefixed_label(prefix: str, value: Column) -> Column:
    """Build a legend label such as 'Store 3'."""
    return F.concat(F.lit(f"{prefix} "), value.cast("string"))


def whole_number_label(value: Column) -> Column:
    """Truncate toward zero and format with thousands separators: 1,234."""
    return F.format_number(value - value % 1, 0)


def decimal_label(value: Column) -> Column:
    """Round half-even to two decimals and format with thousands separators: 1,234.50."""
    return F.format_number(value, 2)


def single_bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
