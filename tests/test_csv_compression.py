import gzip
from pathlib import Path

from shelfcast.plans import features, preparation
from shelfcast.sources import csv_files
from shelfcast.sources.store import TableStore
from tests import planted
from tests.tables import write_tables


def assert_compressed_when_large(spark, inputs, output, monkeypatch, job, tables):
    def read_sorted_lines(table, pattern, decode):
        files = Path(TableStore(spark, output).location(table)).glob(pattern)
        return sorted(
            line for file in files for line in decode(file.read_bytes()).splitlines()
        )

    input_dir = write_tables(inputs, **planted.make_promotion_tables())
    monkeypatch.setattr(csv_files, "MAX_PLAIN_ROWS", 100)
    job(spark, input_dir, output, compression="none")
    expected = [read_sorted_lines(table, "*.csv", bytes) for table in tables]
    job(spark, input_dir, output)
    assert (
        all(expected)
        and [read_sorted_lines(table, "*.csv.gz", gzip.decompress) for table in tables]
        == expected
    )


def test_large_feature_matrices_are_compressed_losslessly(
    spark, inputs, output, monkeypatch
):
    job = features.run_preprocessing
    tables = ["train_cleaned", "train_encoded", "test_encoded"]
    assert_compressed_when_large(spark, inputs, output, monkeypatch, job, tables)


def test_large_cleaned_table_is_compressed(spark, inputs, output, monkeypatch):
    job = preparation.run_cleaning
    tables = ["train_cleaned"]
    assert_compressed_when_large(spark, inputs, output, monkeypatch, job, tables)
