"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `input_dir`."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(input_dir: str, statement: str) -> pa.Table:
    with connect(input_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, input_dir: str, statement: str) -> None:
    assert_same_rows(actual_df.toArrow(), run_sql(input_dir, statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats to nine digits."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def assert_quantile_within_tolerance(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    """Assert that the estimate's relative rank in `values` is within `rank_error` of `quantile`."""
    n = len(values)
    assert (values < estimate).sum() <= (quantile + rank_error) * n + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * n - 1
    assert values.min() <= estimate <= values.max()
