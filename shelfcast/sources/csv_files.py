"""CSV readers and writers that preserve whitespace, commas, quotes and line breaks."""

import csv
from collections import defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.concurrency import run_concurrently
from shelfcast.sources import filesystem
from shelfcast.sources.schemas import InputError, nan_to_null

_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to NUL, which strips NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task per file), so cap their size.
_MAX_RECORDS_PER_FILE = 2_000_000
# Number of low bits that `monotonically_increasing_id` uses for the row index in a partition.
_ROW_BITS = 33
# Tables small enough to open in a spreadsheet stay uncompressed.
MAX_PLAIN_ROWS = 1_000_000
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def choose_compression(df: DataFrame, compression: str) -> str:
    """Return the codec, resolving 'auto' to 'gzip' above `MAX_PLAIN_ROWS` rows, else 'none'."""
    if compression != "auto":
        return compression
    return "gzip" if df.count() > MAX_PLAIN_ROWS else "none"


def write_csv(
    df: DataFrame,
    path: str,
    mode: Literal["error", "append"] = "error",
    compression: str = "none",
) -> None:
    """Write a CSV directory with headers. Nulls and empty strings both become empty fields."""
    writer = df.write.options(
        **_DIALECT, emptyValue="", maxRecordsPerFile=_MAX_RECORDS_PER_FILE
    )
    writer.options(**_FAST_GZIP).csv(path, mode, compression)


def write_records(
    df: DataFrame,
    record: Column,
    header: Iterable[str],
    path: str,
    compression: str = "none",
) -> None:
    """Write pre-serialized records to a new CSV directory, with a header in every file.

    Use this for tables too wide for Spark to plan with one column per field.
    """
    spark = df.sparkSession
    header_line = ",".join('"{}"'.format(name.replace('"', '""')) for name in header)
    # A placeholder row creates the first file, so even an empty table gets a header.
    placeholder = spark.range(1, numPartitions=1).select(F.lit(None).cast("string"))
    records = placeholder.union(df.select(record)).toDF("record")
    is_first_in_partition = F.monotonically_increasing_id() % (1 << _ROW_BITS) == 0
    lines = records.select(
        F.concat_ws("\n", F.when(is_first_in_partition, header_line), "record")
    )
    lines.write.options(
        **_FAST_GZIP, maxRecordsPerFile=0, compression=compression
    ).text(path)

    # The CSV writer would quote each record as one field, and the text writer's suffix is fixed.
    part_files = [name for name in filesystem.list_names(spark, path) if ".txt" in name]
    renames = [
        (f"{path}/{name}", f"{path}/{name.replace('.txt', '.csv')}")
        for name in part_files
    ]
    run_concurrently(
        spark, *[partial(filesystem.rename, spark, *paths) for paths in renames]
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_breaks: bool = False,
    header_column: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory recursively, matching each file's columns by exact name.

    Extra columns are ignored. A missing column or a malformed value fails the job. Large files are
    split across tasks unless `line_breaks` enables multiline quoted fields.
    If set, `header_column` names an extra column containing the header of each row's source file.
    """
    file_uris = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    files = sorted(map(unquote, file_uris))
    headers = run_concurrently(
        spark, *[partial(_read_header, spark, file) for file in files]
    )
    files_by_header = defaultdict(list)
    for file, header in zip(files, headers):
        if missing_columns := [
            name for name in schema.names if header and name not in header
        ]:
            raise InputError(
                f"Cannot load {file}: it has no column {', '.join(missing_columns)}"
            )
        files_by_header[header or tuple(schema.names)].append(
            filesystem.escape_glob(file)
        )

    def scan(header: tuple[str, ...], file_paths: list[str]) -> DataFrame:
        reader = spark.read.options(**_DIALECT, multiLine=line_breaks, mode="FAILFAST")
        df = (
            reader.schema(_align_schema_to_header(schema, header))
            .csv(file_paths)
            .select(*schema.names)
        )
        return (
            df.withColumn(header_column, F.lit(",".join(header)))
            if header_column
            else df
        )

    scans = [scan(*group) for group in files_by_header.items()] or [
        scan(tuple(schema.names), [])
    ]
    return nan_to_null(reduce(DataFrame.union, scans))


def _read_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Return the file's column names, or an empty tuple if the file is empty."""
    with filesystem.open_lines(spark, file) as lines:
        records = csv.reader(line.removeprefix("\N{BYTE ORDER MARK}") for line in lines)
        return tuple(next(filter(None, records), ()))


def _align_schema_to_header(schema: StructType, header: tuple[str, ...]) -> StructType:
    fields = [
        StructField(f"_unused_{index}", StringType()) for index in range(len(header))
    ]
    for field in schema:
        fields[header.index(field.name)] = field
    return StructType(fields)
