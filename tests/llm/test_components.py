import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.arrays import align_batches_to_groups
from shelfcast.llm.components import UnionFind, connected_components
from tests.llm.corpora import find_connected_components, table


def test_labels_chains_stars_and_cycles_with_min_node(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(300, 700))]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    valid_edges = [edge for edge in edges if edge[0] != edge[1]]
    expected = find_connected_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )

    actual = connected_components(
        table(spark, [*edges, (5000, 5000), (7, None)], "a long, b long")
    )

    assert sorted(actual.collect()) == sorted(
        (node, min(group)) for node, group in expected.items()
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find_matches_naive_set_merging(edges):
    union_find = UnionFind(30)
    for edge_batch in (edges[::2], edges[1::2]):
        union_find.unite(*np.array(edge_batch, int).reshape(-1, 2).T)
    components = find_connected_components(range(30), edges).values()
    assert union_find.roots(np.arange(30)).tolist() == list(map(min, components))


@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 8))
def test_no_group_spans_two_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in aligned) == len(set(keys))
