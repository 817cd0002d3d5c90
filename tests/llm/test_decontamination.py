import itertools
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import decontamination, phrase_index
from shelfcast.llm.postings import PostingLists
from shelfcast.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)

RNG = random.Random(4)
QUESTION = generate_text(RNG, 25).split()
COMMON = generate_text(RNG, 12)
BENCHMARK = [
    (1, " ".join(QUESTION)),
    (20, " ".join(QUESTION[5:18])),
    (3, "Short; ITEM é"),
    (3, "same id again"),
    (4, "la " * 10),
    (5, COMMON),
    (5, COMMON),
    (6, None),
    (7, "?!"),
    (None, "has no id"),
]
CORPUS = [
    (1, f"before {' '.join(QUESTION).upper()} after"),
    (2, ", ".join(QUESTION[:10])),
    (3, " ".join(QUESTION[:9])),
    (4, " ".join(QUESTION[9:18])),
    (5, " ".join([*QUESTION[:6], "put", "in", *QUESTION[6:12]])),
    (6, "short item é, short item É, same id again"),
    (7, "la " * 3000),
    (8, " ".join(reversed(QUESTION))),
    *[(100 + n, f"{generate_text(RNG, n)} {COMMON}") for n in range(20)],
    *EDGE_CASE_DOCUMENTS,
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.ascii_lower(text))


def reference_contamination_report(text):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = words(item_text)
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(item_ids - {None})


@pytest.fixture
def benchmark(spark):
    return corpora.with_conflicting_columns(
        table(spark, BENCHMARK, "item_id long, text string")
    )


def test_report_matches_sliding_window_reference(spark, benchmark):
    report = decontamination.contamination_report(documents(spark, CORPUS), benchmark)
    expected = [
        (doc_id, *reference_contamination_report(text)) for doc_id, text in CORPUS
    ]
    assert collect_sorted_rows(report.drop("passages")) == sort_rows(expected)


def test_drops_only_contaminated_rows(spark, benchmark, without_broadcasts):
    actual = decontamination.drop_contaminated(documents(spark, CORPUS), benchmark)
    expected = [row for row in CORPUS if not reference_contamination_report(row[1])[1]]
    assert collect_sorted_rows(actual, "doc_id", "text") == sort_rows(expected)
    assert corpora.preserves_conflicting_columns(actual)


def test_materialized_index_finds_exact_and_near_matches_across_blocks(
    spark, benchmark
):
    index = materialize(
        phrase_index.build_index(documents(spark, CORPUS[:8]), segment_bytes=300)
    )
    windows = decontamination.benchmark_windows(benchmark)

    matches = phrase_index.find_phrases(index, windows, slop=2, block_phrases=8)

    assert collect_sorted_rows(
        matches.filter("item_id = 1"), "document.doc_id", "exact", "start", "end"
    ) == [
        (1, True, 1, 26),
        (2, True, 0, 10),
        (5, False, 0, 14),
    ]


def test_window_does_not_span_two_documents(spark, benchmark):
    fragments = documents(
        spark, [(1, "short item"), (2, "é short"), (3, ""), (4, "item é")]
    )
    single_segment = fragments.coalesce(1).sortWithinPartitions("doc_id")
    report = decontamination.contamination_report(single_segment, benchmark)
    assert collect_sorted_rows(report, "n_hit") == [(0,)] * 4


def test_empty_benchmark_drops_no_rows(spark, benchmark):
    actual = decontamination.drop_contaminated(
        documents(spark, CORPUS[:3]), benchmark.limit(0)
    )
    assert actual.count() == 3


@settings(deadline=None)
@given(
    st.text("abc", max_size=12),
    st.lists(st.text("abcd", min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(0, 3),
)
def test_posting_list_intersection_matches_brute_force(text, phrases, slop):
    term_positions = [
        [n for n, word in enumerate(text) if word == term] for term in "abc"
    ]
    postings = PostingLists(
        pa.array("abc"), pa.array(term_positions, pa.list_(pa.int32()))
    )
    actual = {
        match
        for matches in postings.matches(pa.array(map(list, phrases)), slop)
        for match in zip(*(column.tolist() for column in matches))
    }
    valid_matches = {
        (n, positions[0], positions[-1] + 1, positions[-1] - positions[0] < len(phrase))
        for n, phrase in enumerate(phrases)
        for positions in itertools.combinations(range(len(text)), len(phrase))
        if [text[position] for position in positions] == list(phrase)
        and positions[-1] - positions[0] < len(phrase) + slop
    }
    assert actual <= valid_matches
    for n, start, end, _ in valid_matches:
        assert any(
            m == n and start <= first and last <= end for m, first, last, _ in actual
        )
