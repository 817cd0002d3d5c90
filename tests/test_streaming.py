"""Test that streaming matches batch output regardless of batching, arrival order and restarts."""

import json

import pytest

from shelfcast.session import session_settings
from shelfcast.sources import store as store_module
from shelfcast.sources.store import TableStore
from shelfcast.streaming import (
    predictions,
    sales,
)
from shelfcast.streaming.runner import StreamOptions
from tests.tables import (
    day,
    parse_timestamp,
    collect_sorted_rows,
    write_tables,
    make_zip_archive,
)

ONE_FILE_PER_BATCH = StreamOptions(max_files_per_batch=1)


@pytest.fixture(scope="module", autouse=True)
def distant_time_zone(spark):
    settings = {
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        yield


def test_micro_batches_share_one_history_scan_and_compact_output(
    spark, inputs, output, monkeypatch
):
    dates = [day("2024-01-15", 31 * month) for month in range(7)]
    run = (
        1,
        "additive",
        1,
        "A",
        parse_timestamp("2024-01-01 08:00"),
        "FINISHED",
        *[None] * 4,
    )
    history_rows = [
        (row_id, date, 1, "A", 10.0, 0) for row_id, date in enumerate(dates)
    ]
    input_dir = write_tables(inputs, sales_history=history_rows, model_runs=[run])
    for date in dates:
        write_tables(inputs, run_predictions=[(1, date, "test", 20.0)])
    original_join = predictions.pair_with_daily_sales
    dates_per_batch = []

    def spy_on_join(batch, runs, actuals):
        assert not any("sales_history" in file for file in actuals.inputFiles())
        dates_per_batch.append(collect_sorted_rows(actuals, "ds"))
        return original_join(batch, runs, actuals)

    monkeypatch.setattr(predictions, "pair_with_daily_sales", spy_on_join)
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    alerts_df = predictions.run_error_alerts(
        spark, input_dir, output, options=ONE_FILE_PER_BATCH
    )

    assert (
        sorted(dates_per_batch) == [[(date,)] for date in dates]
        and alerts_df.count() == 7
    )
    assert len(TableStore(spark, output).folders("prediction_alerts")) == 3


def test_late_arriving_archive_does_not_overwrite_newer_records(spark, inputs, output):
    def make_archive_row(archive_id, hour, records):
        content = make_zip_archive(
            {"train.csv": f"id,date,store_nbr,family,sales,onpromotion\n{records}"}
        )
        return (
            archive_id,
            "delivery.zip",
            parse_timestamp(f"2024-06-01 {hour:02d}:00"),
            content,
        )

    newer_archive = make_archive_row(
        1, 9, "1,2024-05-01,1,A,5,0\n1,2024-05-01,1,A,,0\n"
    )
    # Synthetic test data: the last record and the last archive are deliberately malformed.
    older_archive = make_archive_row(
        2, 8, "1,2024-05-01,1,A,7,0\n2,2024-05-01,1,A,8,0\n3,someday,1,A,9,0\n"
    )
    for archive in (
        newer_archive,
        older_archive,
        (3, "delivery.zip", parse_timestamp("2024-06-01 10:00"), b"PK"),
    ):
        input_dir = write_tables(inputs, source_archives=[archive])

    ingested_df = sales.run_archive_ingest(spark, input_dir, output, ONE_FILE_PER_BATCH)

    columns = ("id", "sales", "archive_id", "n_archives")
    assert collect_sorted_rows(ingested_df, *columns) == [
        (1, None, 1, 2),
        (2, 8.0, 2, 1),
    ]
    quarantine_df = TableStore(spark, output).read("quarantine")
    assert collect_sorted_rows(quarantine_df, "archive_id", "reason") == [
        (2, "invalid_date"),
        (3, "unreadable"),
    ]


def test_drops_only_rows_older_than_watermark(spark, inputs, output):
    batches = [
        ["2024-03-01"],
        ["2024-03-20"],
        ["2024-03-21"],
        ["2024-03-01", "2024-03-20"],
    ]
    for batch_id, dates in enumerate(batches):
        rows = [
            (10 * batch_id + i, day(date), 1, "A", 1.0, 0)
            for i, date in enumerate(dates)
        ]
        input_dir = write_tables(inputs, sales_history=rows)
    options = StreamOptions(max_files_per_batch=1, lateness="7 days")
    totals_df = sales.run_daily_totals(spark, input_dir, output, options)
    assert [y for _, y in collect_sorted_rows(totals_df, "date", "y")] == [
        1.0,
        2.0,
        1.0,
    ]


def test_stream_starts_with_empty_source_dir(spark, inputs, output):
    (inputs / "sales_history.parquet").mkdir()
    assert sales.run_daily_totals(spark, str(inputs), output).isEmpty()
    input_dir = write_tables(
        inputs, sales_history=[(1, day("2024-03-01"), 1, "A", 2.0, 0)]
    )
    totals_df = sales.run_daily_totals(spark, input_dir, output)
    assert collect_sorted_rows(totals_df) == [(1, day("2024-03-01"), 1, 2.0)]


@pytest.mark.parametrize("begun_with_state", [False, True])
def test_deduplication_does_not_require_per_row_state(
    spark, inputs, output, monkeypatch, begun_with_state
):
    def ingest_and_collect_ids(*ids):
        write_tables(
            inputs,
            sales_history=[
                (row_id, day("2024-01-01"), 1, "A", 1.0, 0) for row_id in ids
            ],
        )
        return [
            row_id
            for (row_id,) in collect_sorted_rows(
                sales.run_sales_cleaning(spark, str(inputs), output), "id"
            )
        ]

    write_tables(inputs, stores=[], oil_prices=[], holiday_events=[])
    with monkeypatch.context() as patch:
        patch.setattr(sales.runner, "has_state", lambda *_: begun_with_state)
        assert ingest_and_collect_ids(5, 9, 5) == [5, 9]
    assert ingest_and_collect_ids(20, 20) == [5, 9, 20]
    assert ingest_and_collect_ids(2, 7, 7, 9, 12, 12) == [2, 5, 7, 9, 12, 20]
    assert (
        sales.runner.has_state(TableStore(spark, output), "clean-sales")
        == begun_with_state
    )
