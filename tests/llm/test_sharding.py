import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from shelfcast.llm import sharding
from tests.llm import corpora
from tests.llm.corpora import sort_rows, collect_sorted_rows, table

SCHEMA = "doc_id long, source string, quality double, day date, size long"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows, a third of which have identical values in every sharding dimension."""
    rng = random.Random(7)
    start_date = datetime.date(2024, 1, 1)
    random_rows = [
        (
            n,
            f"source{n % 9}",
            rng.random(),
            start_date + datetime.timedelta(n % 400),
            rng.randint(1, 99),
        )
        for n in range(4000)
    ]
    hot_key_rows = [(n, "hot", 0.5, start_date, 50) for n in range(4000, 6000)]
    edge_case_rows = [
        (None,) * 5,
        (-1, "", math.nan, start_date, -5),
        (-2, "", math.inf, start_date, 9),
    ]
    return random_rows + hot_key_rows + edge_case_rows + edge_case_rows


def test_shard_sizes_are_balanced_despite_skewed_keys(spark, rows):
    metadata_df = corpora.with_conflicting_columns(table(spark, rows, SCHEMA))

    tree = sharding.fit_shard_tree(
        metadata_df, ["source", "quality", "day"], "size", n_shards=11
    )
    sharded_df = tree.assign(metadata_df)

    actual = collect_sorted_rows(sharded_df, "doc_id", "size", "shard")
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (row[0], row[4]) for row in rows
    )
    assert corpora.preserves_conflicting_columns(sharded_df)
    shard_sizes = Counter()
    for _, size, shard in actual:
        shard_sizes[shard] += max(size or 0, 0)
    assert sorted(shard_sizes) == list(range(11))
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 11] * 11, abs=99
    )


def test_tree_leaves_are_disjoint_regions_of_target_size(spark, tmp_path):
    grid = [(n, n % 16, n // 16, 10) for n in range(256)]
    points_df = table(spark, grid, "doc_id long, x long, y long, size long")

    tree = sharding.fit_shard_tree(points_df, ["x", "y"], "size", target_bytes=640)
    sharding.write_sharded(points_df.repartition(5), tree, str(tmp_path / "shards"))

    points_by_shard = defaultdict(set)
    for x, y, shard in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "x", "y", "shard"
    ):
        points_by_shard[shard].add((x, y))
    halves = range(8), range(8, 16)
    quadrants = [set(itertools.product(xs, ys)) for xs in halves for ys in halves]
    assert [points_by_shard[shard] for shard in range(tree.n_shards)] == quadrants


def test_splits_at_size_weighted_median(spark):
    skewed_rows = [(n, n, 90 if n == 9 else 10) for n in range(10)]
    points_df = table(spark, skewed_rows, "doc_id long, x long, size long")
    tree = sharding.fit_shard_tree(points_df, ["x"], "size", n_shards=2)
    assert collect_sorted_rows(
        tree.assign(points_df).filter("shard = 1"), "doc_id"
    ) == [(9,)]


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards_leave_some_empty(spark, rows, n_rows):
    metadata_df = table(spark, rows[4000 : 4000 + n_rows], SCHEMA)
    tree = sharding.fit_shard_tree(metadata_df, ["source"], "size", n_shards=4)
    shards = {row.shard for row in tree.assign(metadata_df).collect()}
    assert len(shards) == n_rows and shards <= set(range(4))
