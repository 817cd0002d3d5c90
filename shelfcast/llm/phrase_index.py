"""A distributed positional inverted index, with phrase and proximity search.

The corpus is split into segments of a few megabytes, and the index stores one posting list per
segment and term. Building it needs no shuffle, and posting lists are bounded by the segment size,
even for the most frequent word. The empty term's row lists the segment's documents instead. The
index is a plain table that can be written once and searched for any number of phrase sets.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    bounded_slices,
    offsets_from_sizes,
    release_memory,
    run_starts,
)
from shelfcast.llm.documents import KEY_TYPE, ascii_lower, document_key, utf8
from shelfcast.llm.postings import PostingLists
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize

SEGMENT_BYTES = 8 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_NORMAL_BYTES = re.sub(f"[{_SEPARATORS}]".encode(), b" ", bytes(range(256)).lower())
_SCHEMA = (
    "segment long, term binary, frequency int, positions array<int>, "
    f"documents array<struct<document: {KEY_TYPE}, n_words: bigint>>"
)
_DIRECTORY_TERM = b""


def words(text: Column) -> Column:
    """Tokenize a text into words using the same rules as the index. Null input returns null."""
    tokens = F.regexp_extract_all(ascii_lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)
    return tokens.cast("array<binary>")


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every row. A text longer than `segment_bytes` gets its own segment."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), segment_bytes
            ):
                segment_id += 1
                yield _index_segment(segment_id, batch[chunk])
        release_memory()

    return docs.select(document_key(), utf8("text").alias("text")).mapInArrow(
        index_partition, _SCHEMA
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `document` and `n_words` of every indexed row."""
    return index.filter(F.col("term") == _DIRECTORY_TERM).select(F.inline("documents"))


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_phrases: int = 200_000
) -> DataFrame:
    """Search a materialized index for phrases, each given as an `item_id` and an array of `words`.

    A match contains a phrase's words in order within one document, with at most `slop` other words
    between them; it is `exact` if there are none. Overlapping matches with the same `item_id` and
    `exact` are merged into one row: `document`, `item_id`, `exact` and word range `[start, end)`.

    A phrase is routed only to segments containing its rarest term. Each task processes one
    segment's posting lists and a block of about `block_phrases` phrases, so neither side has to fit
    on one machine.
    """
    phrases = materialize(
        phrases.select("item_id", "words").filter(F.size("words") > 0).distinct()
    )
    n_blocks = max(1, math.ceil(phrases.count() / block_phrases))
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block")
    phrase_terms = phrases.select(
        "*", block, F.explode(F.array_distinct("words")).alias("term")
    )
    directory_terms = phrases.select(block, F.lit(_DIRECTORY_TERM).alias("term"))
    query_terms = materialize(
        phrase_terms.select("block", "term").union(directory_terms).distinct()
    )

    index_rows = index.join(query_terms, "term")
    segment_freqs = materialize(
        index_rows.select("block", "term", "segment", "frequency")
    )
    corpus_freqs = materialize(
        segment_freqs.groupBy("block", "term").agg(F.sum("frequency").alias("total"))
    )
    # A term missing from the corpus has a null total, so it sorts first and joins to no segment.
    rarest_term = F.min(F.struct("total", "term"))["term"].alias("term")
    anchors = (
        lookup_join(phrase_terms, corpus_freqs, ["block", "term"])
        .groupBy("block", "item_id", "words")
        .agg(rarest_term)
    )
    queries = segment_freqs.join(materialize(anchors), ["block", "term"])

    def search(queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        return _search_segment(queries, index_rows, slop)

    item_type = phrases.schema["item_id"].dataType.simpleString()
    return (
        queries.select("segment", "block", "item_id", "words")
        .groupBy("segment", "block")
        .cogroup(index_rows.drop("frequency").groupBy("segment", "block"))
        .applyInArrow(
            search,
            f"document {KEY_TYPE}, item_id {item_type}, exact boolean, start long, end long",
        )
    )


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = [
        text.as_py().translate(_NORMAL_BYTES).strip() or None for text in docs["text"]
    ]
    doc_tokens = pc.ascii_split_whitespace(
        pa.array(texts, pa.binary()).view(pa.string())
    )
    n_words = pc.list_value_length(doc_tokens).fill_null(0).cast(pa.int64())
    tokens = doc_tokens.flatten().view(pa.binary()).dictionary_encode()
    term_ids = tokens.indices.to_numpy().astype(np.int64)
    # Pack term id and position into one sort key; the low bits give each term's sorted positions.
    positions = np.sort((term_ids << 32) | np.arange(len(term_ids))).astype(np.int32)
    frequencies = np.concatenate([[0], np.bincount(term_ids)]).astype(np.int32)
    directory = pa.StructArray.from_arrays(
        [docs["document"], n_words], ["document", "n_words"]
    )
    directory_offsets = np.concatenate([[0], np.full(len(frequencies), len(docs))])
    return pa.record_batch(
        {
            "segment": np.full(len(frequencies), segment_id),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), tokens.dictionary]),
            "frequency": frequencies,
            "positions": pa.ListArray.from_arrays(
                offsets_from_sizes(frequencies), positions
            ),
            "documents": pa.ListArray.from_arrays(directory_offsets, directory),
        }
    )


def _search_segment(queries: pa.Table, index_rows: pa.Table, slop: int) -> pa.Table:
    directory = index_rows["documents"].combine_chunks().flatten()
    doc_starts = offsets_from_sizes(directory.field("n_words").to_numpy())
    postings = PostingLists(
        index_rows["term"].combine_chunks(), index_rows["positions"].combine_chunks()
    )
    items = (
        queries["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    item_codes = items.indices.to_numpy().astype(np.int64)

    # A span's grouping key packs the item's dictionary code with the exact flag in the lowest bit.
    spans = np.empty((3, 0), np.int64)
    for phrase_idx, start, end, exact in postings.matches(
        queries["words"].combine_chunks(), slop
    ):
        in_one_document = end <= doc_starts[np.searchsorted(doc_starts, start, "right")]
        new_spans = np.stack([2 * item_codes[phrase_idx] + exact, start, end])[
            :, in_one_document
        ]
        spans = _merge_overlaps(*np.concatenate([spans, new_spans], axis=1))

    key, start, end = spans
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    return pa.table(
        {
            "document": directory.field("document").take(doc_idx),
            "item_id": items.dictionary.take(key // 2),
            "exact": key % 2 == 1,
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
        }
    )


def _merge_overlaps(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    order = np.lexsort((start, key))
    key = key[order]
    start = start[order]
    end = end[order]
    running_max_end = np.maximum.accumulate((key << 32) + end)
    is_new_span = (key << 32) + start >= np.roll(running_max_end, 1)
    first_idx = run_starts(np.cumsum(is_new_span))
    return np.stack(
        [key[first_idx], start[first_idx], np.maximum.reduceat(end, first_idx)]
    )
