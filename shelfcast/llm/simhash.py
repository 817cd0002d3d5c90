"""Near-duplicate detection with SimHash fingerprints and anchor-point covering.

Fingerprints are deduplicated first, so any number of exact duplicates reduces to one row. Each
distinct fingerprint is indexed under its primary anchor and probes nearby anchors (see `anchors`),
where it is compared with their indexed fingerprints. Anchors emit spanning edges rather than all
matching pairs, and the connected components of those edges are the near-duplicate groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfcast.concurrency import repartition_for_compute
from shelfcast.llm.anchors import N_ANCHORS, AnchorCode, free_bit_masks
from shelfcast.llm.arrays import align_batches_to_groups
from shelfcast.llm.components import UnionFind, connected_components
from shelfcast.llm.documents import document_key, join_decisions, utf8
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize, scratch_scope

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_HASHES_PER_STEP = 1 << 15
_FINGERPRINTS_PER_STEP = 1024
_FINGERPRINTS_PER_CELL = 8
_PROBES_PER_INDEXED_ROW = 8
# Sentinel `allowance` for indexed rows. Probe rows store their remaining distance budget there.
_INDEXED_ROW_MARKER = -1


def fingerprint(column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text column's 64-bit SimHash: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with too few words is
    treated as a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(utf8(column))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. The
    component id is the minimum id in the connected component, and is null only if all its ids are.
    Null texts and texts with no words share a fingerprint, so they form a group. Duplicate rows
    are preserved, other columns are ignored, and empty input returns an empty result.
    """
    groups = _assign_representatives(docs, shingle_words, max_distance)
    component_id = F.col("keeper.document.doc_id").alias("component_id")
    return groups.select("document.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum id (nulls last) per group from `near_duplicate_groups`.

    Duplicate rows are reduced to one. All input columns are preserved, regardless of their names.
    """
    with scratch_scope(docs.sparkSession) as materialize_result:
        is_representative = (F.col("document") == F.col("keeper.document")).alias(
            "is_keeper"
        )
        grouped = _assign_representatives(docs, shingle_words, max_distance).groupBy(
            "document", is_representative
        )
        duplicates = materialize_result(
            grouped.count().filter(~F.col("is_keeper") | (F.col("count") > 1))
        )
    deduplicated = join_decisions(docs, duplicates.select("document"), "left_anti")
    duplicated_representatives = duplicates.filter("is_keeper").select("document")
    if not duplicated_representatives.isEmpty():
        representative_rows = join_decisions(
            docs, duplicated_representatives, "left_semi"
        )
        deduplicated = deduplicated.union(
            representative_rows.dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_residents: int = 8192,
) -> DataFrame:
    """Return edges between distinct `fingerprint` values that span each near-duplicate component.

    A skewed anchor is split into tiles of about `tile_residents` indexed rows and eight times as
    many probe rows, such that every pair of indexed and probe rows still shares a tile.
    """
    assignments = repartition_for_compute(
        fingerprints.select("fingerprint"), "fingerprint"
    ).mapInArrow(
        partial(_assign_anchors, max_distance),
        "anchor long, fingerprint long, allowance byte",
    )
    # Count rows per cell of several anchors, keeping cardinality low for map-side aggregation.
    n_cells = min(N_ANCHORS, (fingerprints.count() // _FINGERPRINTS_PER_CELL) | 1)
    tiled = _tile_skewed_anchors(
        assignments.withColumn("cell", F.col("anchor") % n_cells), tile_residents
    )
    partitioned = repartition_for_compute(tiled, "tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        partial(_compare_in_tiles, max_distance), "one long, other long"
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document`, `fingerprint` and group representative (`keeper`)."""
    fingerprints = materialize(
        docs.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    with scratch_scope(docs.sparkSession) as materialize_result:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
        )
        components = connected_components(find_spanning_edges(distinct, max_distance))
        members = distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
        component_min_keys = materialize(
            members.groupBy("component").agg(F.min("own").alias("leader"))
        )
        labeled_nodes = lookup_join(
            components, component_min_keys, ["component"]
        ).withColumnRenamed("node", "fingerprint")
        representative = F.coalesce("leader", "own").alias("keeper")
        representatives = materialize_result(
            distinct.join(labeled_nodes, "fingerprint", "left").select(
                "fingerprint", representative
            )
        )
    return lookup_join(fingerprints, representatives, ["fingerprint"])


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _assign_anchors(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = AnchorCode(max_distance)
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINTS_PER_STEP):
            fingerprints = (
                batch["fingerprint"].slice(start, _FINGERPRINTS_PER_STEP).to_numpy()
            )
            row_idx, anchors, budgets = code.within_reach(fingerprints)
            primary_anchors = anchors[budgets == max_distance]
            yield _build_assignment_batch(
                primary_anchors,
                fingerprints,
                np.full(len(fingerprints), _INDEXED_ROW_MARKER),
            )
            # Near duplicates reach each other's primary anchors, so probing the larger is enough.
            is_probe = anchors >= primary_anchors[row_idx]
            yield _build_assignment_batch(
                anchors[is_probe], fingerprints[row_idx[is_probe]], budgets[is_probe]
            )


def _build_assignment_batch(
    anchors: np.ndarray, fingerprints: np.ndarray, budgets: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "anchor": anchors,
            "fingerprint": fingerprints,
            "allowance": budgets.astype(np.int8),
        }
    )


def _tile_skewed_anchors(assignments: DataFrame, tile_residents: int) -> DataFrame:
    """Salt skewed anchors into a grid, replicating indexed entries by column and probes by row."""
    is_indexed = F.col("allowance") == _INDEXED_ROW_MARKER
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    grids = assignments.groupBy("cell").agg(
        F.ceil(F.count_if(is_indexed) / tile_residents).alias("n_rows"),
        F.ceil(
            F.count_if(~is_indexed) / tile_residents / _PROBES_PER_INDEXED_ROW
        ).alias("n_columns"),
    )
    skewed_cells = materialize(grids.filter(n_rows * n_columns > 1))
    with_grid = lookup_join(assignments, skewed_cells, ["cell"]).fillna(
        1, ["n_rows", "n_columns"]
    )
    n_replicas = F.when(is_indexed, n_columns).otherwise(n_rows)
    replicated = with_grid.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    salt = F.xxhash64("fingerprint")
    replica_idx = F.col("copy")
    row = F.when(is_indexed, F.pmod(salt, n_rows)).otherwise(replica_idx)
    column = F.when(is_indexed, replica_idx).otherwise(F.pmod(salt, n_columns))
    tile = (row * n_columns + column) * N_ANCHORS + F.col("anchor")
    return replicated.select(tile.alias("tile"), "fingerprint", "allowance")


def _compare_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probe rows with its indexed rows and yield at most one edge per row."""
    for batch in align_batches_to_groups(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        union_find = UnionFind(len(batch))
        bits = fingerprints.view(np.uint64)
        for probes, candidates in _candidate_pairs(batch, max_distance):
            is_match = np.bitwise_count(bits[probes] ^ bits[candidates]) <= max_distance
            union_find.unite(probes[is_match], candidates[is_match])
        roots = fingerprints[union_find.roots(np.arange(len(batch)))]
        has_edge = fingerprints != roots
        yield pa.record_batch(
            [fingerprints[has_edge], roots[has_edge]], names=["one", "other"]
        )


def _candidate_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe with the indexed rows in its tile that could be within its distance budget.

    Candidates match the probe on a full band of the free bits, so sorting by that band groups them.
    """
    tiles, fingerprints, budgets = (column.to_numpy() for column in batch.columns)
    # Renumber tiles within the batch so the tile index fits below the free bits.
    tile_idx = np.cumsum(np.diff(tiles, prepend=tiles[0]) != 0)
    indexed_rows = np.flatnonzero(budgets == _INDEXED_ROW_MARKER)
    for budget in range(max_distance + 1):
        probe_rows = np.flatnonzero(budgets == budget)
        for mask in free_bit_masks(budget):
            keys, probe_keys = (
                tile_idx[rows] | (fingerprints[rows] & mask)
                for rows in (indexed_rows, probe_rows)
            )
            order = np.argsort(keys)
            candidates, keys = indexed_rows[order], keys[order]
            # Vectorize across all tiles: each iteration advances every probe by one candidate.
            probes = probe_rows
            positions, ends = (
                keys.searchsorted(probe_keys, side) for side in ("left", "right")
            )
            while (is_active := positions < ends).any():
                probes = probes[is_active]
                positions = positions[is_active]
                ends = ends[is_active]
                yield probes, candidates[positions]
                positions += 1
