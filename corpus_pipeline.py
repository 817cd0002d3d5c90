"""Convert raw documents into packed training sequences.

    python corpus_pipeline.py INPUT OUTPUT

INPUT contains `documents.parquet` and `benchmark.parquet`. Each stage is checkpointed to Parquet
and read back by the next, so losing an executor recomputes at most part of one stage. Rerunning
with the same OUTPUT resumes after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    decontamination,
    language_id,
    line_dedup,
    packing,
    queries,
    simhash,
)
from shelfcast.llm.documents import read_table
from shelfcast.session import build_session
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import create_scratch_dir, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled rows and keep texts mostly in one known language.

    Applies to labelled and unlabelled rows. Null texts and texts with no letters are dropped.
    """
    return language_id.filter_by_language(docs, language_id.train_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute `n_chars`. No rows are dropped."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. Return the pieces with their token ids and packed positions."""
    return packing.pack_pieces(queries.checksummed_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the packed pieces.

    Each stage writes `<name>.parquet` to `output_dir`, which defaults to a new scratch directory.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = f"{output_dir}/{name}.parquet"
        if not filesystem.exists(spark, stage_path):
            with scratch_scope(spark):
                filesystem.write_parquet_atomically(
                    stage(spark, docs, sf_dir), stage_path
                )
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's table")
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.input, arguments.output)
    pieces.agg(
        F.count_if(F.col("piece") == 0).alias("documents"),
        F.sum("length").alias("tokens"),
        (F.max("sequence_id") + 1).alias("sequences"),
    ).show()


if __name__ == "__main__":
    main()
