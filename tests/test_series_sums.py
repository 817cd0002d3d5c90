from shelfcast.operators import series
from shelfcast.operators.series import HistorySpan
from tests.tables import day, collect_sorted_rows

START_DATE = "2024-01-01"
HISTORY_SPAN = HistorySpan(day(START_DATE), 4)


def make_sales_df(spark):
    rows = [("A", 1, 2.0, 1), ("A", 1, 3.0, 2), ("A", 3, 4.0, None), ("B", 2, None, 5)]
    dated_rows = [
        (family, day(START_DATE, offset), *values) for family, offset, *values in rows
    ]
    return spark.createDataFrame(
        dated_rows, "family string, date date, sales double, onpromotion long"
    )


def test_sums_rows_across_partitions_into_one_array_per_series(spark):
    by_family_df = series.sum_into_series(
        make_sales_df(spark), ["family"], "sales", HISTORY_SPAN
    )
    assert collect_sorted_rows(by_family_df, "family", "first_ds", "values") == [
        ("A", day(START_DATE), [0, 5, 0, 4]),
        ("B", day(START_DATE), [0, 0, 0, 0]),
    ]
    total_df = series.sum_into_series(make_sales_df(spark), [], "sales", HISTORY_SPAN)
    assert collect_sorted_rows(total_df, "values") == [([0, 5, 0, 4],)]


def test_fills_missing_dates_without_calendar_join(spark, capsys):
    daily_df = series.resample_postings_daily(
        make_sales_df(spark), ["family"], HISTORY_SPAN
    )
    daily_df.explain()
    assert "Join" not in capsys.readouterr().out
    fill_values = 0, None
    expected = {
        "A": [fill_values, (5, 1.5), fill_values, (4, None)],
        "B": [fill_values, fill_values, (0, 5), fill_values],
    }
    assert collect_sorted_rows(daily_df.drop("id")) == [
        (family, day(START_DATE, offset), *values)
        for family, daily_values in expected.items()
        for offset, values in enumerate(daily_values)
    ]
