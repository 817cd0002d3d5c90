"""Calendar expressions over date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names in calendar order.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return year, month and day-of-month expressions for `withColumns`."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def weekday_index(date: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(date)


def weekday_name(date: Column | str) -> Column:
    """Return the full English day name."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), weekday_index(date))


def weekend_label(date: Column | str) -> Column:
    """Return 'Weekend' for Saturday and Sunday, otherwise 'Weekday'."""
    return F.when(weekday_index(date) >= 5, "Weekend").otherwise("Weekday")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def month_name(date: Column | str) -> Column:
    """Return the three-letter English month name."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(date))


def year_month_label(date: Column | str) -> Column:
    """Format the date as zero-padded YYYY-MM."""
    return F.format_string("%04d-%02d", F.year(date), F.month(date))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if the range is empty."""
    # Without the guard, `sequence` would return descending dates when start > end.
    return F.when(start <= end, F.sequence(start, end))
