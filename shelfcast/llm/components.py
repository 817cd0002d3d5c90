"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest node reachable from it.

    `edges` has two columns of the same orderable type. Self-loops and edges with a null endpoint
    are ignored.

    Each edge points from a node to a smaller parent. Each iteration redirects a node's minimum edge
    to its grandparent (pointer jumping) and moves its other edges to its minimum parent, until only
    star graphs remain. The edge count never grows, and chain lengths halve per iteration. Edges of
    high-degree nodes are aggregated before shuffles and salted in joins. Every iteration is
    materialized to truncate lineage.
    """
    with scratch_scope(edges.sparkSession) as materialize_result:
        oriented = _orient_edges(edges, edges[0], edges[1], moved=F.lit(True))
        while not oriented.filter("moved").isEmpty():
            oriented = _shortcut_edges(oriented)
        members = oriented.select("node", F.col("parent").alias("component"))
        return materialize_result(
            members.union(oriented.select("parent", "parent").distinct())
        )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    min_parents = materialize(edges.groupBy("node").agg(F.min("parent").alias("least")))
    joined = lookup_join(
        lookup_join(edges, min_parents, ["node"]),
        min_parents.toDF("parent", "grandparent"),
        ["parent"],
    )
    is_min_parent = F.col("parent") == F.col("least")
    return _orient_edges(
        joined,
        F.when(is_min_parent, F.col("node")).otherwise(F.col("least")),
        F.coalesce("grandparent", "parent"),
        moved=~is_min_parent | F.col("grandparent").isNotNull(),
    )


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return materialize(
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
    )


class UnionFind:
    """Disjoint sets over the indices 0 to `size` - 1, with vectorized find and union."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root (smallest member) of each node's set."""
        roots = self._parent[nodes]
        while not np.array_equal(parents := self._parent[roots], roots):
            roots = parents
        self._parent[nodes] = roots
        return roots

    def unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        while src.size:
            src, dst = self.roots(src), self.roots(dst)
            is_disjoint = src != dst
            src, dst = src[is_disjoint], dst[is_disjoint]
            np.minimum.at(self._parent, np.maximum(src, dst), np.minimum(src, dst))
