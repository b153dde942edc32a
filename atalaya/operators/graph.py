"""Iterative graph operators. Iterations are checkpointed, so executor loss recomputes only one."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.sources.scratch import materialize


def connected_components(
    edges: DataFrame, partition_key: Column | None = None
) -> DataFrame:
    """Return ``(node, component)`` for edges between the bigint columns ``node`` and ``other``.

    A component's ID is its smallest node, which has no output row of its own. Edges are rewired
    until each component is a star, which takes a logarithmic number of iterations even for a long
    chain and never adds edges (Kiveris et al., "Connected Components in MapReduce and Beyond",
    SoCC 2014). ``partition_key`` optionally groups the edges into densely connected subgraphs of
    bounded size, which are contracted to stars first.
    """
    if partition_key is not None:
        edges = _contract_within_partitions(edges, partition_key)
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    oriented_edges = materialize(oriented_edges.filter("node > other"))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component")


def select_disjoint_claimants(
    claims: DataFrame, claimant_col: str, item_cols: Sequence[str]
) -> DataFrame:
    """Greedily select claimants in ascending order, skipping any with an item already taken.

    Instead of processing claimants sequentially, each iteration selects all those that rank first
    for every one of their items, and drops the others that claim any of those items.
    """
    item_window = Window.partitionBy(*item_cols)
    claimant_window = Window.partitionBy(claimant_col)
    pending = claims.select(claimant_col, *item_cols)
    selected_dfs = []
    while not selected_dfs or not pending.isEmpty():
        flagged = materialize(
            pending.withColumn(
                "_first", F.col(claimant_col) == F.min(claimant_col).over(item_window)
            )
            .withColumn("_served", F.bool_and("_first").over(claimant_window))
            .withColumn("_taken", F.bool_or("_served").over(item_window))
            .withColumn("_settled", F.bool_or("_taken").over(claimant_window))
            .filter("_served OR NOT _settled")
        )
        selected_dfs.append(flagged.filter("_served").select(claimant_col))
        pending = flagged.filter("NOT _settled").select(claimant_col, *item_cols)
    return reduce(DataFrame.union, selected_dfs).distinct()


def _contract_within_partitions(edges: DataFrame, partition_key: Column) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need to import this package.
    def contract_to_stars(table: pa.Table) -> pa.Table:
        pairs = np.stack([table["node"].to_numpy(), table["other"].to_numpy()])
        nodes = np.unique(pairs)
        endpoints = np.searchsorted(nodes, pairs)
        root = np.arange(len(nodes))
        while np.ptp(root[endpoints], axis=0).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.table({"node": nodes, "other": nodes[root]})

    grouped_edges = edges.select("node", "other", partition_key.alias("_part")).groupBy(
        "_part"
    )
    return grouped_edges.applyInArrow(contract_to_stars, "node bigint, other bigint")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("smallest")
    )
    return edges.join(min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    neighbours = _with_smallest_neighbour(_symmetrize_edges(edges))
    return neighbours.filter("other > node").selectExpr(
        "other AS node", "smallest AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = _with_smallest_neighbour(edges)
    rewired = neighbours.selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    violation_flags = edges_by_node.agg(
        F.expr("count(*) > 1 AND min(other) < node AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
