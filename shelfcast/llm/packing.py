"""Pack documents into fixed-size training sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length
histogram, whose size is bounded by the sequence length. The plan is a list of sequence layouts,
each with a repeat count. Pieces of the same length are then ranked across the cluster, and a
piece's rank determines its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.concurrency import partition_count
from shelfcast.llm.tokens import EncodedDocuments, TokenFormat, map_token_ids
from shelfcast.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_ranks",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, token_format: TokenFormat, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize every row, splitting those longer than `capacity` into full pieces and a remainder.

    Each piece has a `doc_id`, an index `piece`, a `start` and `length` in tokens, and `token_ids`.
    A null or empty text produces one piece containing only the end-of-text token id.
    """
    width = token_format.width

    def split_documents(encoded: EncodedDocuments) -> Iterator[tuple]:
        for doc_id, ids in encoded:
            for piece_idx, start in enumerate(range(0, len(ids) // width, capacity)):
                piece_bytes = ids[start * width : (start + capacity) * width]
                yield doc_id, piece_idx, start, len(piece_bytes) // width, piece_bytes

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_token_ids(docs, token_format, split_documents, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Both are contiguous from 0.

    Pieces need a `doc_id`, a `piece` and a `length` from 1 to `capacity`; any other length raises
    ValueError. Other columns pass through a single shuffle. Duplicate rows are each packed, and
    pieces of equal length are placed in an order derived from their ids. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, compression="zstd")
    length = F.col("length").cast("long")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    # Safe to broadcast: the plan's size is bounded by the capacity, regardless of the piece count.
    placements = F.broadcast(
        spark.createDataFrame(_places(plan_layouts(histogram, capacity)))
    )
    slot = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_within_length(pieces)
        .join(placements, "length")
        .filter(slot.between(0, F.col("n_ranks") - 1))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences with `sequence_id`, `doc_ids` and `token_ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        token_ids.alias("token_ids"),
    )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each layout (piece counts by length) and the number of sequences that use it.

    A sequence is filled greedily with the longest piece that fits. Its shortest piece is then
    swapped for the two unpacked pieces that best fill the resulting space, for as long as that
    reduces the free space. A layout is repeated until too few pieces of one of its lengths remain.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        layout = _best_two_fit(remaining.copy(), capacity)
        repeats = int(min(remaining[length] // n for length, n in layout.items()))
        for length, n in layout.items():
            remaining[length] -= n * repeats
        yield layout, repeats


def _best_two_fit(remaining: np.ndarray, free_space: int) -> Counter:
    layout = Counter()
    while (candidate_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
        length = int(candidate_lengths[-1])
        layout[length] = int(min(remaining[length], free_space // length))
        remaining[length] -= layout[length]
        free_space -= layout[length] * length
    while free_space:
        shortest = min(layout)
        pair = _best_fit_pair(remaining, free_space + shortest)
        if sum(pair) <= shortest:
            break
        layout = layout - Counter([shortest]) + Counter(pair)
        np.add.at(remaining, [shortest, *pair], [1, -1, -1])
        free_space -= sum(pair) - shortest
    return layout


def _best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the lengths of the unpacked pair that best fills `free_space`, or () if none fits.

    Ties go to the most balanced pair, which saves short pieces for small gaps.
    """
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    complement_idx = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_idx = np.flatnonzero(complement_idx > np.arange(len(lengths)))[::-1]
    if not shorter_idx.size:
        return ()
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[complement_idx[shorter_idx]])
    ]
    return int(lengths[best_idx]), int(lengths[complement_idx[best_idx]])


def _places(layouts: Iterator[tuple[Counter, int]]) -> pa.Table:
    """Map ranges of piece ranks to sequences and offsets, with one row per layout and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for layout, repeats in layouts:
        offset = 0
        for length, n in sorted(layout.items(), reverse=True):
            values = length, next_rank[length], n * repeats, sequence_id, n, offset
            rows.append(dict(zip(_PLACEMENT_COLUMNS, values)))
            next_rank[length] += n * repeats
            offset += n * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting to spread skewed lengths across all tasks."""
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(partition_count(pieces.sparkSession))
    )
    salted = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    rank_offsets = counts.select(
        "length", "salt", (running_count - F.col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(salt_window) - 1
    return salted.join(rank_offsets, ["length", "salt"]).select(
        "length", rank.alias("rank"), "row"
    )
