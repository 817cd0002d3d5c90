import itertools
import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import encoders, packing
from shelfcast.llm.tokens import TokenFormat, tokenizer_file
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_sorted_rows,
    table,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85 ́ aZÉßΣİ1.'",
    "'s",
    "<|endoftext|>",
    "😀",
    "word",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    encoder = encoders.make_encoder(tokenizer, "<u4")
    assert isinstance(encoder, encoders.WordEncoder) == request.param.startswith("word")
    return tokenizer, encoder


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_encoder_token_ids_match_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    with mock.patch.object(encoders, "_CACHE_BYTES", 500):
        encoded = encoder(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_splits_only_documents_exceeding_capacity(spark, token_format):
    tokenizer = Tokenizer.from_file(token_format.tokenizer_path)
    rows = [(1, "a " * 511), (2, "a " * 512), *EDGE_CASE_DOCUMENTS]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, piece in enumerate(itertools.batched(ids, 512)):
            expected.append(
                (doc_id, n, 512 * n, len(piece), np.array(piece, "<u4").tobytes())
            )

    pieces_df = packing.tokenize_into_pieces(
        documents(spark, rows), token_format, capacity=512
    )

    assert collect_sorted_rows(pieces_df) == sort_rows(expected)


def test_rejects_token_ids_exceeding_byte_width(spark, token_format):
    with pytest.raises(ValueError, match="2 bytes"):
        uint16_format = TokenFormat(token_format.tokenizer_path, end_id=70_000, width=2)
        packing.tokenize_into_pieces(documents(spark, []), uint16_format)


def test_plan_swaps_shortest_piece_for_tighter_fitting_pair():
    # Greedy packing alone gives 5 + 4, then 4 + 3 + 2, and needs a third sequence for the last 2.
    layouts = list(packing.plan_layouts({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert layouts == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_all_pieces_with_bounded_layout_count(histogram):
    layouts = list(packing.plan_layouts(histogram, 40))
    packed_counts = Counter()
    for layout, repeats in layouts:
        assert repeats > 0 and sum(length * n for length, n in layout.items()) <= 40
        packed_counts.update({length: n * repeats for length, n in layout.items()})
    assert packed_counts == Counter(histogram)
    assert len(layouts) <= 40 * 6


def test_packed_sequences_are_contiguous_and_nearly_full(spark, without_broadcasts):
    rng = random.Random(5)
    rows = [(n, 0, min(256, 1 + int(rng.expovariate(1 / 70)))) for n in range(2000)]
    rows += [(n, 0, 100) for n in range(2000, 3000)] + [
        (7, 0, 9),
        (7, 0, 9),
        (None, None, 3),
    ]

    packed_df = packing.pack_pieces(
        corpora.with_conflicting_columns(table(spark, rows, PIECES_SCHEMA)),
        capacity=256,
    )

    assert collect_sorted_rows(packed_df, "doc_id", "piece", "length") == sort_rows(
        rows
    )
    assert corpora.preserves_conflicting_columns(packed_df)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 256 and list(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 256)
    repacked_df = packing.pack_pieces(
        table(spark, rows[::-1], PIECES_SCHEMA, n_partitions=5), capacity=256
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(
        packed_df, *repacked_df.columns
    )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            table(
                spark, [(1, 0, 0), (2, 0, 9), (3, 0, None), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )
