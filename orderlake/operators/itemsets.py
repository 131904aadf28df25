"""Exact frequent itemset mining that scales even when many baskets contain much of the catalogue.

The input is a table of distinct (``basket``, ``item``) rows. Pair generation is quadratic in basket size, so large
baskets are handled separately. An inverted index maps each item to its large baskets, and intersecting those lists
gives an itemset's support among them. No basket is collected or dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    salt_count,
    union_by_name,
)
from orderlake.session import materialize


def mark_large_baskets(items: DataFrame) -> DataFrame:
    """Add ``salts`` for ``salted_join``, and ``large``: an ID that increases with basket size, null for small baskets."""
    basket_salts = items.groupBy("basket").agg(salt_count(F.count("*")).alias("salts"))
    large_baskets = (
        basket_salts.filter("salts > 1")
        .orderBy("salts", "basket")
        .withColumn("large", F.monotonically_increasing_id())
    )
    return lookup_join(items, broadcast_if_small(large_baskets), ["basket"]).fillna(
        {"salts": 1}
    )


def index_large_baskets(marked_items: DataFrame) -> DataFrame:
    """Build an inverted index from ``item`` to ``holders``, the sorted IDs of the large baskets that contain it."""
    grouped_by_item = marked_items.filter("large IS NOT NULL").groupBy("item")
    return materialize(
        grouped_by_item.agg(F.sort_array(F.collect_list("large")).alias("holders"))
    )


def frequent_itemsets(items: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Return every set of 2 to ``max_size`` ``items`` whose support count, ``baskets``, is at least ``min_baskets``.

    As in Apriori, candidates extend frequent itemsets by one item at a time. A frequent itemset that occurs in no small
    basket must occur in ``min_baskets`` large ones, and is generated from the smallest of them. Within a large basket,
    only items that also occur in enough larger baskets are therefore paired. MLlib's FP-growth cannot limit the
    itemset size, and is exponential in the size of repeated baskets.
    """
    marked_items = mark_large_baskets(items)
    is_frequent = F.col("baskets") >= min_baskets
    basket_index = index_large_baskets(marked_items)
    frequent_items = (
        marked_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
        .join(basket_index, "item", "left")
    )
    frequent_items = frequent_items.select(
        "item", F.try_element_at("holders", F.lit(-min_baskets)).alias("last_to_pair")
    )
    occurrences = (
        lookup_join(marked_items, broadcast_if_small(frequent_items), ["item"], "inner")
        .filter("large IS NULL OR large <= last_to_pair")
        .selectExpr(
            "basket",
            "salts",
            "large IS NULL AS ordinary",
            "slice(array(item), 1, 0) AS stem",
            "item",
        )
    )

    levels = []
    prefix_index = basket_index.selectExpr(
        "array(item) AS stem", "holders AS stem_holders"
    )
    for size in range(2, max_size + 1):
        occurrences = materialize(occurrences)
        extensions = occurrences.drop("ordinary").withColumnRenamed("item", "next_item")
        candidates = (
            salted_join(occurrences, extensions, ["basket", "stem"], spread_by="item")
            .filter("item < next_item")
            .selectExpr(
                "basket",
                "salts",
                "ordinary",
                "concat(stem, array(item)) AS stem",
                "next_item AS item",
            )
        )
        candidates = materialize(candidates) if size < max_size else candidates
        small_basket_counts = candidates.groupBy("stem", "item").agg(
            F.count_if("ordinary").alias("baskets")
        )
        frequent_sets = materialize(
            lookup_join(
                lookup_join(small_basket_counts, prefix_index, ["stem"]),
                basket_index,
                ["item"],
            )
            .select(
                "stem",
                "item",
                "baskets",
                F.array_intersect("stem_holders", "holders").alias("holders"),
            )
            .withColumn("baskets", F.expr("baskets + coalesce(array_size(holders), 0)"))
            .filter(is_frequent)
        )
        levels.append(
            frequent_sets.selectExpr(
                "concat(stem, array(item)) AS items", "baskets", "holders"
            )
        )
        prefix_index = (
            levels[-1]
            .filter("size(holders) > 0")
            .selectExpr("items AS stem", "holders AS stem_holders")
        )
        occurrences = lookup_join(
            candidates, frequent_sets, ["stem", "item"], "left_semi"
        )
    return union_by_name(levels).drop("holders")
