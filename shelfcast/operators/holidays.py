"""Effect calendars, which list the dates on which the additive model's holiday effects apply.

An effect calendar has one row per effect and date `ds`. `code` is the zero-based effect index, and
any other columns label the effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import map_value
from shelfcast.operators.cleaning import drop_transferred, resolve_holidays
from shelfcast.operators.ordered import number_rows

# Day types that each get a separate effect when the full holiday calendar is modelled.
EFFECT_DAY_TYPES = ("Holiday", "Event", "Bridge", "Transfer", "Additional")
WINDOW_KEYS = ("holiday", "day_offset")


def day_type_calendar(holiday_events: DataFrame) -> DataFrame:
    """Build a calendar with one effect per type in `EFFECT_DAY_TYPES` from resolved holidays."""
    code = map_value(
        F.col("type"), {name: code for code, name in enumerate(EFFECT_DAY_TYPES)}
    )
    effect_dates = resolve_holidays(holiday_events).select(
        code.alias("code"), F.col("date").alias("ds")
    )
    return effect_dates.dropna()


def named_holidays(
    holiday_events: DataFrame, lower_window: int, upper_window: int
) -> DataFrame:
    """Build a `holiday_windows` table with one holiday per description and a shared window."""
    return drop_transferred(holiday_events).select(
        F.col("description").alias("holiday"),
        F.col("date").alias("ds"),
        F.lit(lower_window).alias("lower_window"),
        F.lit(upper_window).alias("upper_window"),
    )


def window_calendar(holiday_windows: DataFrame) -> DataFrame:
    """Expand holiday windows into a calendar with one effect per `holiday` and `day_offset`.

    Null window bounds default to 0. Duplicates and rows with a null name or date are ignored.
    """
    holidays = holiday_windows.dropna(subset=["holiday", "ds"]).fillna(0)
    offsets = F.explode(F.sequence("lower_window", "upper_window"))
    effect_dates = (
        holidays.filter(F.col("lower_window") <= F.col("upper_window"))
        .withColumn("day_offset", offsets)
        .select(*WINDOW_KEYS, F.date_add("ds", "day_offset").alias("ds"))
        .distinct()
    )
    effects = number_rows(
        effect_dates.select(*WINDOW_KEYS).distinct(), [], WINDOW_KEYS, "code"
    )
    code = (F.col("code") - 1).cast("int")
    return effect_dates.join(effects, list(WINDOW_KEYS)).withColumn("code", code)
