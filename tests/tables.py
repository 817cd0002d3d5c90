"""Helpers for building small input tables and archives."""

import datetime
import io
import zipfile
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.schemas import table_schema

NAN = float("nan")


def day(iso_date: str, offset: int = 0) -> datetime.date:
    return datetime.date.fromisoformat(iso_date) + datetime.timedelta(offset)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Append the given rows to each named table in `folder` as a new Parquet part file."""
    for name, rows in tables.items():
        schema = to_arrow_schema(table_schema(name))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(folder)


def make_sales_history_rows(
    start_date: str, series: dict[tuple[int, str], Sequence[float]]
) -> list[tuple]:
    """Build one `sales_history` row per day from `start_date` for each (store, family)."""
    rows = [
        (day(start_date, offset), store, family, float(value), 0)
        for (store, family), values in series.items()
        for offset, value in enumerate(values)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
