"""Market basket analysis. A basket is the set of products with the same customer and order timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide
from orderlake.operators.basket_rank import rank_basket_items
from orderlake.operators.itemsets import frequent_itemsets
from orderlake.operators.joins import lookup_join
from orderlake.plans.cleaning import all_not_null
from orderlake.session import materialize


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct products in each basket, materialized because basket jobs scan them several times."""
    valid_sales = sales.filter(all_not_null(["product_id", "order_ts"]))
    return materialize(
        valid_sales.selectExpr(
            "struct(customer_id, order_ts) AS basket", "product_id AS item"
        ).distinct()
    )


def compute_product_affinity(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least ``min_baskets`` baskets."""
    items = get_basket_items(sales)
    pairs = frequent_itemsets(items, min_baskets, max_size=2).selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS pair_baskets"
    )
    item_counts = items.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
            "inner",
        )
    return pairs.withColumns(
        {
            "confidence_a_to_b": safe_divide("pair_baskets", "baskets_a"),
            "confidence_b_to_a": safe_divide("pair_baskets", "baskets_b"),
            "lift": safe_divide(
                F.col("pair_baskets") * float(_count_baskets(items)),
                F.expr("double(baskets_a) * baskets_b"),
            ),
        }
    )


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two to ``max_size`` products that occur in at least ``min_baskets`` baskets."""
    items = get_basket_items(sales)
    return frequent_itemsets(items, min_baskets, max_size).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(_count_baskets(items))).alias("support"),
    )


def compute_product_pagerank(sales: DataFrame) -> DataFrame:
    """Compute PageRank for each product with at least one edge in the co-purchase graph."""
    return rank_basket_items(get_basket_items(sales)).withColumnRenamed(
        "item", "product_id"
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()
