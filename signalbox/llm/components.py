"""Connected components of a near-duplicate graph, using per-partition edge contraction."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.tables import checkpoint
from signalbox.llm.tasks import Batches, Columns, map_batches, slice_by_weight
from signalbox.operators.lookup import salted_join

EDGE_SCHEMA = "node long, component long"
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an undirected edge list given as two ID columns.

    Each component is labeled with its minimum node ID, and that root node has no row of its own.
    In each iteration, tasks contract their local edges into stars, then every node is reassigned to
    its parent's minimum parent. These are the small-star and large-star steps of Kiveris et al.
    (2014); the number of edges never grows.
    """
    edges_df = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        stars_df = checkpoint(map_batches(partitioned_df, _contract_edges, EDGE_SCHEMA))
        if _are_disjoint_stars(stars_df):
            return stars_df
        parents_df = (
            stars_df.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        edges_df = salted_join(stars_df, parents_df, ["component"]).selectExpr(
            "node", "coalesce(above, component) AS component"
        )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = find_component_roots(
        len(nodes), endpoints[: len(src)], endpoints[len(src) :]
    )
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for each node from 0 to ``num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parent


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    for edges in slice_by_weight(
        batches, lambda batch: np.ones(len(batch), int), MAX_EDGES_IN_MEMORY
    ):
        yield build_star_edges(edges["node"].to_numpy(), edges["component"].to_numpy())


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, node, true, component, false) AS (node, has_parent)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS shared")
    )
    return nodes_df.where("shared").count() == 0
