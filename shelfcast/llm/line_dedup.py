"""Remove lines duplicated across many documents, such as menus and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import ascii_lower, document_key, join_decisions
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize, scratch_scope

MIN_DOCUMENTS = 10

_WHITE_SPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    counts: bool = False,
) -> DataFrame:
    """Remove from `text` every line whose dedup key occurs in at least `min_documents` documents.

    The key is the line trimmed of ASCII whitespace, with A to Z lower-cased. Lines whose key is
    shorter than `min_length` characters are never dropped. Remaining lines keep their content and
    order. Every row is kept, even if all its lines are dropped, and a null text stays null.
    Duplicate rows count as one document. Other columns are unchanged; empty input returns no rows.

    If `counts` is set, add the columns `n_lines` (before dropping; 1 for null) and `n_dropped`.
    """
    with scratch_scope(docs.sparkSession) as materialize_result:
        hashed = materialize(_hashed_lines(docs, min_length))
        doc_counts = hashed.groupBy("hash").agg(
            F.count_distinct("document").alias("n_documents")
        )
        frequent_hashes = doc_counts.filter(
            F.col("n_documents") >= min_documents
        ).select("hash")
        duplicates = lookup_join(
            hashed, materialize(frequent_hashes), ["hash"], "left_semi"
        )
        drop_positions = materialize_result(
            duplicates.groupBy("document").agg(
                F.collect_set("position").alias("dropped")
            )
        )

    joined = join_decisions(docs, drop_positions, "left").withColumn(
        "lines", _lines(F.col("row.text"))
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.get("lines", position)), "\n"
    )
    text = F.when(
        F.col("dropped").isNotNull() & F.col("row.text").isNotNull(), cleaned_text
    )
    row = F.col("row").withField("text", text.otherwise(F.col("row.text")))
    if counts:
        n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
        row = row.withField("n_lines", F.size("lines").cast("long"))
        row = row.withField("n_dropped", n_dropped.cast("long"))
    return joined.select(row.alias("row")).select("row.*")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each line's `document`, `position` and `hash`.

    The hash is 128 bits wide to avoid collisions across trillions of lines.
    """
    lines = docs.select(document_key(), "text").select(
        "document", F.posexplode(_lines(F.col("text"))).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    line_hash = F.unhex(F.md5(ascii_lower(stripped))).alias("hash")
    return lines.filter(F.length(stripped) >= min_length).select(
        "document", "position", line_hash
    )
