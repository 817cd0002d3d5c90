import gzip
import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.plans.exploration import run_exploratory_report
from shelfcast.session import session_settings
from shelfcast.sources.schemas import InputError
from shelfcast.sources.tables import SourceTables
from tests.tables import NAN, day, collect_sorted_rows, write_tables


def test_nan_is_read_as_null(spark, inputs):
    input_dir = write_tables(
        inputs, oil_prices=[(day("2024-01-01"), NAN), (day("2024-01-02"), 5.0)]
    )
    assert collect_sorted_rows(
        SourceTables(spark, input_dir)["oil_prices"], "dcoilwtico"
    ) == [(None,), (5.0,)]


def test_reads_table_from_csv(spark, inputs):
    (inputs / "oil_prices.csv").write_bytes(
        b"date,dcoilwtico\r\n2024-01-01,\r\n2024-01-02,5.5\r\n"
    )
    tables = SourceTables(spark, str(inputs))
    assert collect_sorted_rows(tables["oil_prices"]) == [
        (day("2024-01-01"), None),
        (day("2024-01-02"), 5.5),
    ]
    assert "oil_prices" in tables and "stores" not in tables


def test_large_csv_is_split_into_multiple_partitions(spark, inputs):
    (inputs / "oil_prices.csv").write_text(
        "dcoilwtico,date\n" + "1.5,2024-01-01\n" * 20_000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        prices_df = SourceTables(spark, str(inputs))["oil_prices"]
        partition_totals = collect_sorted_rows(
            prices_df.groupBy(F.spark_partition_id()).sum("dcoilwtico")
        )
    assert (
        len(partition_totals) == 5
        and sum(total for _, total in partition_totals) == 30_000
    )


def test_first_input_dir_containing_table_takes_precedence(spark, tmp_path):
    primary_dir = write_tables(
        tmp_path / "upper", oil_prices=[(day("2024-01-01"), 1.0)]
    )
    fallback_dir = write_tables(
        tmp_path / "lower", oil_prices=[(day("2024-01-01"), 2.0)], stores=[]
    )
    tables = SourceTables(spark, [primary_dir, fallback_dir])
    assert collect_sorted_rows(tables["oil_prices"], "dcoilwtico") == [(1.0,)]
    assert "stores" in tables and tables.get("model_runs") is None


def test_report_fails_before_writing_on_missing_or_corrupt_input(spark, inputs, output):
    input_dir = write_tables(inputs, sales_history=[], oil_prices=[], holiday_events=[])
    with pytest.raises(InputError, match="'stores': it is not in"):
        run_exploratory_report(spark, input_dir, output)

    # Synthetic test data, deliberately corrupted.
    (inputs / "stores.parquet").write_bytes(b"this is no Parquet file")
    with pytest.raises(InputError, match="'stores': its files are unreadable"):
        run_exploratory_report(spark, input_dir, output)
    assert not Path(output).exists()


def test_missing_column_error_includes_column_name(spark, inputs):
    spark.sql("SELECT current_date() AS date").write.parquet(
        f"{inputs}/oil_prices.parquet"
    )
    with pytest.raises(InputError, match="no column dcoilwtico"):
        SourceTables(spark, str(inputs))["oil_prices"]
