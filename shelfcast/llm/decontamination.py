"""Detection and removal of training documents that have n-gram overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import phrase_index
from shelfcast.llm.documents import join_decisions
from shelfcast.sources.scratch import materialize, scratch_scope

WINDOW_WORDS = 10


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return sliding windows of `window_words` words. A shorter, non-empty item is one window."""
    items = benchmark.select(
        "item_id", phrase_index.words(F.col("text")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.filter(F.size("words") > 0).withColumn("first", F.explode(starts))
    return windows.select(
        "item_id", F.slice("words", "first", window_words).alias("words")
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report each row's overlap with the benchmark (`item_id`, `text`).

    The output columns are `doc_id`, `n_words`, `n_hit` (words covered by any window match),
    `item_ids` (sorted and distinct) and `passages` (`start` and `end` word offsets). A match may
    contain up to `slop` inserted words. Benchmark rows with the same id count as one item; items
    with a null id can match but are omitted from `item_ids`. Null text has no words. Duplicate rows
    are each reported, other columns are ignored, and an empty benchmark produces no matches.
    """
    with scratch_scope(docs.sparkSession) as materialize_result:
        index = materialize(phrase_index.build_index(docs))
        matches = phrase_index.find_phrases(
            index, benchmark_windows(benchmark, window_words), slop
        )
        matches_by_doc = matches.groupBy("document").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("passages"),
        )
        report = phrase_index.indexed_documents(index).join(
            matches_by_doc, "document", "left"
        )
        return materialize_result(
            report.select(
                "document.doc_id",
                "n_words",
                F.coalesce(_count_covered_words(F.col("passages")), F.lit(0)).alias(
                    "n_hit"
                ),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.coalesce("passages", F.array()).alias("passages"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match any benchmark window; see `contamination_report`."""
    with scratch_scope(docs.sparkSession) as materialize_result:
        index = materialize(phrase_index.build_index(docs))
        matches = phrase_index.find_phrases(
            index, benchmark_windows(benchmark, window_words), slop
        )
        contaminated = materialize_result(matches.select("document").distinct())
    return join_decisions(docs, contaminated, "left_anti").select("row.*")


def _count_covered_words(passages: Column) -> Column:
    """Count the words in the union of `passages`, which must be sorted by start offset."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reach"], passage["end"])
        newly_covered = max_end - F.greatest(acc["reach"], passage["start"])
        return make_state(acc["covered"] + newly_covered, max_end)

    zero = F.lit(0).cast("long")
    return F.aggregate(passages, make_state(zero, zero), merge_passage)["covered"]
