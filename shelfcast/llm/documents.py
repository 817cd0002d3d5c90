"""Helpers for reading corpus tables and joining per-document decisions back to their rows."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import estimated_bytes, fits_broadcast

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

_SMALL_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning small tables with few files to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if (
        estimated_bytes(df) < cores * _SMALL_BYTES_PER_CORE
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores, df[0])
    return df


def document_key() -> Column:
    """Build the `document` join key from the id and text hash. The struct lets null ids match."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("digest")).alias("document")


def utf8(col_name: str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so results don't depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow table keyed by `document`.

    Document columns are nested in the `row` struct to avoid name collisions. If `decisions` is small
    enough to broadcast, texts are not shuffled; otherwise a shuffle hash join shuffles them once
    without sorting.
    """
    hinted = (
        F.broadcast(decisions)
        if fits_broadcast(decisions)
        else decisions.hint("shuffle_hash")
    )
    return docs.select(document_key(), F.struct("*").alias("row")).join(
        hinted, "document", how
    )
