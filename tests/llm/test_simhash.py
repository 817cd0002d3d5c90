import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from shelfcast.llm import simhash
from shelfcast.llm.anchors import AnchorCode, free_bit_masks
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def reference_simhash(text):
    words = re.findall(r"[^ \t-\r]+", corpora.ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_near_duplicate_groups(fingerprints):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= 3]
    )


def flip_random_bits(rng, value, n_bits, bit_positions=range(63)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


@pytest.fixture(scope="module")
def corpus():
    """Return unrelated texts, exact duplicates (a third of the rows) and increasingly edited revisions."""
    rng = random.Random(2)
    texts = [generate_text(rng, 40) for _ in range(30)] + [generate_text(rng, 60)] * 40
    words = generate_text(rng, 400).split()
    for revision in range(40):
        words[rng.randrange(400)] = f"edit{revision}"
        texts.append(" ".join(words))
    texts += ["Two  WORDS", "two\twords\n", "one"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (None, texts[0])]
    return [(doc_id, text, reference_simhash(text)) for doc_id, text in rows]


@pytest.mark.parametrize("threshold", [0, 1, 3, 4])
def test_candidate_anchors_include_primary_anchor_of_near_duplicates(threshold):
    rng = random.Random(threshold)
    code = AnchorCode(threshold)
    fingerprints = [rng.getrandbits(63) for _ in range(1500)]
    neighbours = [
        flip_random_bits(rng, fingerprint, threshold, range(46))
        for fingerprint in fingerprints
    ]
    row_indices, anchors, _ = code.within_reach(np.array(fingerprints))
    neighbour_indices, neighbour_anchors, allowance = code.within_reach(
        np.array(neighbours)
    )
    is_primary = allowance == threshold
    assert neighbour_indices[is_primary].tolist() == list(range(1500))
    assert row_indices[
        anchors == neighbour_anchors[is_primary][row_indices]
    ].tolist() == list(range(1500))


@pytest.mark.parametrize("allowance", range(5))
def test_bit_flips_within_allowance_leave_at_least_one_free_bit_band_unchanged(
    allowance,
):
    masks = [int(mask) % 2**64 for mask in free_bit_masks(allowance)]
    assert sum(masks) == 2**64 - 2**46
    for bits in itertools.combinations(range(46, 64), allowance):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_links_isolated_pairs_for_any_mix_of_covered_and_free_bit_flips(spark):
    rng, pair_distances = random.Random(4), {}
    for n_covered, n_free, _ in itertools.product(range(5), range(5), range(60)):
        original = rng.getrandbits(64)
        flipped = flip_random_bits(
            rng,
            flip_random_bits(rng, original, n_covered, range(46)),
            n_free,
            range(46, 64),
        )
        pair_distances[frozenset((original - 2**63, flipped - 2**63))] = (
            n_covered + n_free
        )
    fingerprints_df = table(
        spark,
        [(fingerprint,) for pair in pair_distances for fingerprint in pair],
        "fingerprint long",
    )

    edges = simhash.find_spanning_edges(fingerprints_df).collect()

    assert set(map(frozenset, edges)) == {
        pair for pair, distance in pair_distances.items() if 1 <= distance <= 3
    }


def test_tiling_skewed_anchors_preserves_connected_components(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(100)]
    fingerprints = {
        flip_random_bits(rng, centres[0], rng.randint(2, 6)) for _ in range(400)
    }
    fingerprints |= {
        flip_random_bits(rng, centre, n) for centre in centres[1:] for n in (0, 3, 4)
    }
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )

    edges = (
        simhash.find_spanning_edges(fingerprints_df, tile_residents=8)
        .distinct()
        .collect()
    )

    assert find_connected_components(
        fingerprints, edges
    ) == reference_near_duplicate_groups(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    groups = reference_near_duplicate_groups(
        [fingerprint for *_, fingerprint in corpus]
    )
    assert any((a ^ b).bit_count() > 3 for a, group in groups.items() for b in group)

    def get_min_doc_id(fingerprint):
        doc_ids = [
            doc_id
            for doc_id, _, other in corpus
            if other in groups[fingerprint] and doc_id is not None
        ]
        return min(doc_ids, default=None)

    actual = simhash.near_duplicate_groups(
        documents(spark, [row[:2] for row in corpus])
    ).collect()

    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_rows(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, _, fingerprint in corpus
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus, without_broadcasts):
    groups = reference_near_duplicate_groups(
        [fingerprint for *_, fingerprint in corpus]
    )
    expected_by_group = {}
    for doc_id, text, fingerprint in sorted(
        corpus, key=lambda row: (row[0] is None, row[0])
    ):
        expected_by_group.setdefault(min(groups[fingerprint]), (doc_id, text))

    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [row[:2] for row in corpus])
    )

    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        expected_by_group.values()
    )
    assert corpora.preserves_conflicting_columns(deduped_df)
