"""Weighted PageRank on the item co-occurrence graph, where an edge's weight is the number of shared baskets.

Large baskets are not expanded into pairwise edges. Instead, their items' contributions are summed per basket and
joined back to each item, which gives the same scores at a cost linear in the basket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.itemsets import index_large_baskets, mark_large_baskets
from orderlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    salt_count,
    union_by_name,
)
from orderlake.session import materialize

ITERATIONS_PER_CHECKPOINT = 5
# Broadcast up to this many scores (16 bytes each); use a shuffle join above that.
MAX_BROADCAST_SCORES = 1_000_000


def rank_basket_items(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``neighbours``, ``link_weight`` and PageRank ``score`` for each item that shares a basket with another."""
    marked_items = mark_large_baskets(items)
    small_baskets = marked_items.filter("large IS NULL").drop("large")
    edges = materialize(
        salted_join(
            small_baskets,
            small_baskets.withColumnRenamed("item", "other"),
            ["basket"],
            spread_by="item",
        )
        .filter("item <> other")
        .groupBy("item", "other")
        .agg(F.count("*").alias("weight"))
    )
    large_baskets = materialize(
        marked_items.filter("large IS NOT NULL").select("item", "large")
    )
    large_baskets = None if large_baskets.isEmpty() else large_baskets

    degrees = (
        edges.withColumn("neighbours", F.lit(1))
        if large_baskets is None
        else _compute_degrees(edges, large_baskets)
    )
    # Numeric IDs are cheaper join keys than names. Materialize them so every consumer sees the same IDs.
    nodes = materialize(
        degrees.groupBy("item")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.sum("weight").alias("link_weight"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    return nodes.join(
        _compute_pagerank(nodes, edges, large_baskets, iterations, damping), "node"
    ).drop("node")


def _compute_degrees(edges: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return partial ``neighbours`` and ``weight`` values that sum to each item's totals over edges and large baskets.

    Items in the same set of large baskets have the same neighbours through them, so those are counted once per group.
    """
    basket_index = index_large_baskets(large_baskets)
    groups = (
        large_baskets.join(basket_index, "item")
        .groupBy("large", "holders")
        .agg(F.count("*").alias("members"))
    )
    sizes = groups.groupBy("large").agg(
        F.sum("members").alias("size"), salt_count(F.count("*")).alias("salts")
    )
    sizes = broadcast_if_small(sizes)
    groups = groups.join(sizes, "large").select("large", "salts", "holders", "members")
    # Two groups may share several large baskets. Count the pair only in the one with the lowest ID.
    neighbour_counts = (
        salted_join(
            groups.drop("members"),
            groups.withColumnRenamed("holders", "others"),
            ["large"],
            "holders",
        )
        .filter("array_min(array_intersect(holders, others)) = large")
        .groupBy("holders")
        .agg((F.sum("members") - 1).alias("neighbours"))
    )
    indexed_edges = lookup_join(
        lookup_join(edges, basket_index, ["item"]),
        basket_index.toDF("other", "others"),
        ["other"],
    )
    return union_by_name(
        [
            indexed_edges.selectExpr(
                "item",
                "weight",
                "if(arrays_overlap(holders, others), 0, 1) AS neighbours",
            ),
            large_baskets.join(sizes, "large").selectExpr("item", "size - 1 AS weight"),
            lookup_join(basket_index, neighbour_counts, ["holders"], "inner").select(
                "item", "neighbours"
            ),
        ]
    )


def _compute_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    large_baskets: DataFrame | None,
    iterations: int,
    damping: float,
) -> DataFrame:
    node_count = nodes.count()
    can_broadcast = (
        max(
            node_count,
            (
                0
                if large_baskets is None
                else large_baskets.select("large").distinct().count()
            ),
        )
        <= MAX_BROADCAST_SCORES
    )

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if can_broadcast else df

    if large_baskets is not None:
        # Each large basket's sum includes the item's own contribution; cancel it with a negative self-loop.
        edges = edges.union(large_baskets.selectExpr("item", "item", "-1L"))
        large_baskets = materialize(large_baskets.join(nodes, "item"))
    targets = nodes.selectExpr("item AS other", "node AS target")
    transitions = lookup_join(
        lookup_join(edges, nodes, ["item"], "inner"), targets, ["other"], "inner"
    )
    transitions = materialize(
        transitions.selectExpr("node", "target", "weight / link_weight AS share")
    )

    uniform_score = 1 / max(node_count, 1)
    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    next_score = ((1 - damping) * uniform_score + damping * F.sum("inflow")).alias(
        "score"
    )
    for iteration in range(1, iterations + 1):
        scores = maybe_broadcast(scores)
        inflows = lookup_join(transitions, scores, ["node"], "inner").selectExpr(
            "target AS node", "share * score AS inflow"
        )
        if large_baskets is not None:
            basket_inflows = (
                large_baskets.join(scores, "node")
                .groupBy("large")
                .agg(F.expr("sum(score / link_weight) AS inflow"))
            )
            inflows = inflows.union(
                large_baskets.join(maybe_broadcast(basket_inflows), "large").select(
                    "node", "inflow"
                )
            )
        scores = inflows.groupBy("node").agg(next_score)
        # The large-basket branch reads the scores a second time, which would double the plan size every iteration.
        if large_baskets is not None or iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores
