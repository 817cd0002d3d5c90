from shelfcast.operators import metrics
from shelfcast.operators.series import build_daily_series
from shelfcast.session import session_settings
from shelfcast.sources.schemas import SERIES_KEYS, table_schema
from tests.tables import day, collect_sorted_rows, make_sales_history_rows

START_DATE = "2024-01-04"


def tracked_runs(spark):
    """Build predictions, runs and sales for two 100-day series.

    The first series is missing day 2. Each run also predicts one date outside its sales history.
    """
    history = make_sales_history_rows(
        START_DATE, {(1, "A"): range(100), (2, "A"): range(100, 200)}
    )
    sales_df = spark.createDataFrame(
        history[:2] * 2 + history[3:], table_schema("sales_history")
    )
    prediction_keys = [(1, -1), (1, 1), (1, 1), (1, 2), (1, 3), (2, 90), (2, 100)]
    predictions_df = spark.createDataFrame(
        [
            (run_id, day(START_DATE, offset), "test", 7.0)
            for run_id, offset in prediction_keys
        ],
        "run_id long, ds date, split string, yhat double",
    )
    runs_df = spark.createDataFrame(
        [(1, 1, "A"), (2, 2, "A")], ["run_id", *SERIES_KEYS]
    )
    return predictions_df, runs_df, sales_df


def test_aggregated_and_raw_sales_produce_same_pairs(spark):
    predictions_df, runs_df, sales_df = tracked_runs(spark)
    for actuals_df in (sales_df, build_daily_series(sales_df, SERIES_KEYS, gap=None)):
        pairs_df = metrics.pair_with_actuals(predictions_df, runs_df, actuals_df)
        assert collect_sorted_rows(pairs_df, "run_id", "y") == [
            (1, 1),
            (1, 3),
            (2, 190),
        ]


def test_each_series_is_aggregated_only_for_its_predicted_weeks(spark, monkeypatch):
    captured_rows = []
    original_daily_sales = metrics.daily_sales

    def daily_sales_spy(postings, keys):
        captured_rows.extend(collect_sorted_rows(postings.distinct(), "sales"))
        return original_daily_sales(postings, keys)

    monkeypatch.setattr(metrics, "daily_sales", daily_sales_spy)
    pairs_df = metrics.pair_with_series(*tracked_runs(spark))
    assert collect_sorted_rows(pairs_df, "run_id", "y") == [
        (1, 0),
        (1, 1),
        (1, 3),
        (2, 190),
    ]
    assert [y for (y,) in captured_rows] == [
        0,
        1,
        3,
        4,
        5,
        6,
        *range(184, 191),
        198,
        199,
    ]


def test_daily_sales_by_date_is_range_partitioned(spark):
    *_, sales_df = tracked_runs(spark)
    daily_df = metrics.daily_sales(sales_df, SERIES_KEYS, by_date=True)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        dates = [row.ds for row in daily_df.sortWithinPartitions("ds").collect()]
    assert dates == sorted(dates)
    assert collect_sorted_rows(daily_df) == collect_sorted_rows(
        metrics.daily_sales(sales_df, SERIES_KEYS)
    )
