"""Graph roots and connected components. Each iteration is checkpointed to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.lookup import salted_join
from signalbox.workspace import materialise

_MAX_ITERATIONS = 62


def find_roots(edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``hops`` to a forest given as one ``(node, parent)`` row per child.

    Uses pointer jumping, so a path of n edges takes about log2(n) joins. The joins are salted
    because skew grows as more nodes share an ancestor.
    """
    paths = materialise(
        edges.selectExpr(
            "node", "parent", "parent AS root", "1L AS hops", "false AS settled"
        )
    )
    for _ in range(_MAX_ITERATIONS):
        unresolved = paths.where("NOT settled")
        if unresolved.isEmpty():
            return paths.drop("settled")
        ancestors = paths.selectExpr(
            "node AS root",
            "root AS next_root",
            "hops AS next_hops",
            "settled AS next_settled",
        )
        updated = salted_join(unresolved, ancestors, ["root"]).selectExpr(
            "node",
            "parent",
            "coalesce(next_root, root) AS root",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_settled, true) AS settled",
        )
        paths = materialise(paths.where("settled").unionByName(updated))
    raise ValueError("the links contain a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for undirected edges ``(a, b)``.

    A component's id is its minimum node, which is omitted from the output. Uses the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
    rewires edges without increasing their count until every component is a star.
    """
    edges = materialise(_normalise_edges(edges))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return ordered.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return salted_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    rewired = edges.join(min_neighbours, "high").selectExpr(
        "if(low = least, high, low) AS a", "least AS b"
    )
    return _normalise_edges(rewired)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
