"""Small test corpora. All texts, pages and URLs in this folder are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "document row count position lines dropped hash fingerprint node keys salt rank found host "
    "site term segment weight"
).split()

# Null, empty, blank, wordless and very long texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "?! 12 -- ..."),
    (9005, "ÉCOLE İstanbul ΟΔΟΣ é   nul\x00byte 😀 <|endoftext|>"),
    (9006, " ".join(f"long{n % 977}x{n % 313}" for n in range(40_000))),
    (9007, "this row is there twice"),
    (9007, "this row is there twice"),
    (9008, "one id with two"),
    (9008, "quite different texts under it"),
    (None, "a text that has no id"),
    (None, "another one without"),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str, n_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(n_partitions)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus columns that conflict with internal names."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {tuple(row) for row in df.select(*CONFLICTING_COLUMNS).collect()} == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def generate_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to its connected component by naively merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
