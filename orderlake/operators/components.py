"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink geometrically, and
every step is a partial aggregation and a lookup join, so no node's neighbours are collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.session import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node of its component.

    Root nodes and isolated nodes are omitted from the result.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        # Stage instead of checkpointing: a checkpoint propagates its size estimate, which squares with every self-join.
        edges = stage(edges.distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS up), struct(root AS id, 0 AS up)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("max(up) = 1 AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("root"), "node").alias("least")
    )
    return lookup_join(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("root > node")
        .selectExpr("root AS node", "least AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
