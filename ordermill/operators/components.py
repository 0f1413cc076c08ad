"""Connected components by alternating star contraction.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is logarithmic in path length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.storage import eager_checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    edges = eager_checkpoint(_orient_edges(edge_list.toDF("node", "root")))
    while not _has_converged(edges):
        edges = eager_checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller still."""
    min_neighbours = edges.groupBy(F.expr("node AS root")).agg(
        F.expr("min(root) AS least")
    )
    return lookup_join(edges, min_neighbours, "root").selectExpr(
        "node", "nvl(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS least"))
    edges_with_min = lookup_join(edges, min_neighbours, "node", "inner")
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node either has a single edge to a root or appears only as a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(is_upper) AND count(*) > 1 AS is_inner")
    )
    return node_flags.filter("is_inner").isEmpty()


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("node <> root").selectExpr(
        "greatest(node, root)", "least(node, root)"
    )
    return oriented.toDF("node", "root").distinct()
