"""Exact top-k search by inner product, with term-at-a-time accumulation.

Vectors are sparse rows with an `id`, `terms` and integer `weights`. Queries and corpus are both
partitioned into blocks, so either can be any size, and each task processes one pair of blocks. It
builds an inverted index of the corpus block, accumulates the posting lists into dense score arrays
and selects the top k rows per query. The per-block results are then merged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.concurrency import repartition_for_compute
from shelfcast.llm.arrays import run_starts
from shelfcast.sources.scratch import materialize

_SCORES_PER_STEP = 1 << 17
_BLOCK_KEYS = ("query_block", "corpus_block")


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Convert (`vec_id`, `embedding`) to sparse rows of the non-zero values of floor(scale * x).

    Vectors that are null or contain a null, NaN or infinite value are dropped. Lengths may differ.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = embeddings.filter(F.forall(vector, lambda x: F.abs(x) < math.inf))
    entries = F.transform(
        vector,
        lambda x, i: F.struct(
            i.cast("long").alias("term"), F.floor(x * scale).alias("weight")
        ),
    )
    sparse = finite.select(
        "vec_id", F.filter(entries, lambda e: e["weight"] != 0).alias("entries")
    )
    return sparse.select("vec_id", "entries.term", "entries.weight").toDF(
        "id", "terms", "weights"
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring matches per query as `query_id`, `rank`, `vec_id`, `score`.

    Every corpus row is a candidate, even with a zero or negative score, and ties go to the smaller
    id. Rows with a null id, terms or weights are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Scores are exact as long as they fit in 64 bits. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    queries = _deduplicate_by_id(queries)
    corpus = _deduplicate_by_id(corpus)
    n_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_corpus_blocks = max(1, math.ceil(corpus.count() / block_rows))
    query_blocks = _replicate_across_blocks(
        queries, "query_block", n_query_blocks, "corpus_block", n_corpus_blocks
    )
    corpus_blocks = _replicate_across_blocks(
        corpus, "corpus_block", n_corpus_blocks, "query_block", n_query_blocks
    )

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(query_block, corpus_block, k + skip_own_id)

    block_pairs = query_blocks.groupBy(*_BLOCK_KEYS).cogroup(
        corpus_blocks.groupBy(*_BLOCK_KEYS)
    )
    candidates = block_pairs.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    if skip_own_id:
        candidates = candidates.filter(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class _Postings(NamedTuple):
    """An inverted index of sparse vector entries, sorted by term."""

    terms: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    vector = F.struct("terms", "weights").cast(
        "struct<terms: array<long>, weights: array<long>>"
    )
    by_id = vectors.dropna(subset=["id", "terms", "weights"]).groupBy(
        F.col("id").cast("long")
    )
    return materialize(
        by_id.agg(F.min(vector)).toDF("id", "vector").select("id", "vector.*")
    )


def _replicate_across_blocks(
    vectors: DataFrame,
    block_column: str,
    n_blocks: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each row to a block and replicate it once per block on the other side of the cogroup."""
    blocks = {
        block_column: F.pmod(F.hash("id"), F.lit(n_blocks)),
        replica_column: F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))),
    }
    return repartition_for_compute(vectors.withColumns(blocks), *_BLOCK_KEYS)


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus = corpus.sort_by("id")
    postings = _build_inverted_index(corpus)
    query_ids = queries["id"].to_numpy()
    vec_ids = corpus["id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    if len(corpus):
        step = max(1, _SCORES_PER_STEP // len(corpus))
        for start in range(0, len(queries), step):
            scores = _accumulate_scores(
                queries.slice(start, step), postings, len(corpus)
            )
            query, row = _top_k_indices(scores, min(k, len(corpus)))
            results.append(
                np.stack([query_ids[start + query], vec_ids[row], scores[query, row]])
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _build_inverted_index(vectors: pa.Table) -> _Postings:
    term_lists = vectors["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(term_lists)), term_lists.value_lengths().to_numpy())
    weights = vectors["weights"].combine_chunks().flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    return _Postings(terms[order], rows[order], weights[order])


def _accumulate_scores(
    queries: pa.Table, postings: _Postings, n_rows: int
) -> np.ndarray:
    """Compute all query-corpus inner products by accumulating posting lists term by term."""
    scores = np.zeros(len(queries) * n_rows, np.int64)
    query_postings = _build_inverted_index(queries)
    starts = run_starts(query_postings.terms)
    query_slices = map(slice, starts, [*starts[1:], None])
    bounds = [
        postings.terms.searchsorted(query_postings.terms[starts], side)
        for side in ("left", "right")
    ]
    for query_slice, corpus_slice in zip(query_slices, map(slice, *bounds)):
        flat_idx = np.add.outer(
            query_postings.rows[query_slice] * n_rows, postings.rows[corpus_slice]
        )
        products = np.outer(
            query_postings.weights[query_slice], postings.weights[corpus_slice]
        )
        np.add.at(scores, flat_idx.ravel(), products.ravel())
    return scores.reshape(-1, n_rows)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores without sorting. Ties go to lower indices."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (tied & (tied.cumsum(axis=1) <= n_remaining)))
