import math
import random

import pytest

from shelfcast.llm import search
from tests.llm.corpora import (
    sort_rows,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def reference_top_k(queries, corpus, k):
    rows = []
    for query_id, query in queries.items():
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in corpus.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            rows.append((query_id, rank, vec_id, -negated_score))
    return sort_rows(rows)


def make_sparse_vectors_df(spark, vectors):
    return table(
        spark,
        [(n, list(v), list(v.values())) for n, v in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_top_k_matches_brute_force_regardless_of_block_size(spark, block_rows):
    rng = random.Random(6)
    terms = [rng.getrandbits(62) for _ in range(12)]
    corpus = {
        n: {term: rng.randint(-2, 2) for term in rng.sample(terms, rng.randint(0, 4))}
        for n in rng.sample(range(-50, 500), 80)
    }
    corpus |= dict.fromkeys(range(600, 640), {terms[0]: 2**20})
    queries = dict(list(corpus.items())[::6]) | {9999: {5: 1}}

    result_df = search.top_k(
        make_sparse_vectors_df(spark, queries),
        make_sparse_vectors_df(spark, corpus),
        5,
        block_rows=block_rows,
    )

    assert collect_sorted_rows(result_df) == reference_top_k(queries, corpus, 5)


def test_drops_invalid_embeddings_and_returns_all_matches_when_fewer_than_k(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [-1.0, 0.0, 9.0]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )
    vectors_df = search.quantize(embeddings_df, 10)
    expected_vectors = {1: {0: 5, 1: -1}, 2: {0: -10, 2: 90}, 3: {}}
    assert collect_sorted_rows(
        search.top_k(vectors_df, vectors_df, 10)
    ) == reference_top_k(expected_vectors, expected_vectors, 10)


def test_top_k_supports_self_matches_and_empty_corpus(spark):
    vector_df = make_sparse_vectors_df(spark, {1: {3: 4}})
    assert collect_sorted_rows(
        search.top_k(vector_df, vector_df, 1, skip_own_id=False)
    ) == [(1, 1, 1, 16)]
    assert search.top_k(vector_df, make_sparse_vectors_df(spark, {}), 1).isEmpty()
