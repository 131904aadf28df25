"""Product recommendations from association rules, with a popularity-based fallback."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.analytics.baskets import get_basket_items
from orderlake.operators.itemsets import frequent_itemsets
from orderlake.operators.joins import broadcast_if_small, lookup_join, union_by_name
from orderlake.operators.ordered import with_running_totals
from orderlake.plans.cleaning import all_not_null
from orderlake.session import materialize, temporary_defaults

# Smoothing term added to each product's basket count to shrink the confidence of low-support rules.
PRIOR_BASKETS = 5
RANKS_PER_TASK = 10_000
SALES_PER_TASK = 200_000

# ID pairs compress so well that a default-sized partition would put many millions of rows in one task's hash table.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
}
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def recommend_products(
    sales_df: DataFrame,
    count: int = 10,
    min_baskets: int = 3,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Return the top ``count`` products each customer has not purchased, or all of them if there are fewer.

    Each purchase adds to the scores of the products frequently bought with it. Customers are never cross joined
    with the full catalogue: both the work and the number of tasks scale with the number of purchases.
    """
    spark = sales_df.sparkSession
    with temporary_defaults(spark, _SMALL_PARTITION_CONF):
        sales_df = materialize(
            sales_df.filter(all_not_null(["product_id"])).select(
                "customer_id", "product_id", "order_ts"
            )
        )
        tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(sales_df.count() / SALES_PER_TASK),
        )
        initial_partitions = max(
            tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        with temporary_defaults(
            spark, {_INITIAL_PARTITIONS_CONF: str(initial_partitions)}
        ):
            return materialize(
                _rank_top_products(sales_df, tasks, count, min_baskets, min_confidence)
            )


def _rank_top_products(
    sales_df: DataFrame, tasks: int, count: int, min_baskets: int, min_confidence: float
) -> DataFrame:
    purchases_df = materialize(_count_purchases(sales_df, tasks))
    rules_df = broadcast_if_small(
        _mine_association_rules(sales_df, min_baskets, min_confidence)
    )
    scores_df = lookup_join(purchases_df, rules_df, ["product_id"], "inner").selectExpr(
        "customer_id",
        "companion AS product_id",
        "bigint(1e6 * purchases * confidence) AS votes",
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("votes"), F.asc_nulls_last("rank"), "product_id"
    )
    return (
        union_by_name(
            [scores_df, _best_sellers(purchases_df, tasks, count), purchases_df]
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("rank").alias("rank"),
            F.count("purchases").alias("owned"),
        )
        .filter("owned = 0")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(F.col("position") <= count)
    )


def _count_purchases(sales_df: DataFrame, tasks: int) -> DataFrame:
    """Count purchases per customer and product. Repartitioning first keeps the aggregation hash tables small."""
    group_keys = ["customer_id", "product_id"]
    return (
        sales_df.repartition(tasks, *group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("purchases"))
    )


def _mine_association_rules(
    sales_df: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Return pairwise rules with the confidence that a basket containing ``product_id`` also contains ``companion``."""
    items_df = get_basket_items(sales_df)
    pairs_df = frequent_itemsets(items_df, min_baskets, max_size=2).selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (product_id, companion)",
        "baskets",
    )
    totals_df = items_df.groupBy(F.col("item").alias("product_id")).agg(
        (F.count("*") + PRIOR_BASKETS).alias("total")
    )
    rules_df = lookup_join(pairs_df, totals_df, ["product_id"], "inner").withColumn(
        "confidence", F.expr("baskets / total")
    )
    return rules_df.filter(F.col("confidence") >= min_confidence)


def _best_sellers(owned: DataFrame, tasks: int, count: int) -> DataFrame:
    """Return the n + ``count`` most popular products for each customer who has purchased n distinct products.

    This leaves at least ``count`` candidates once the purchased products are excluded.
    """
    popularity_df = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked_df = with_running_totals(
        popularity_df, [], [F.desc("buyers"), "product_id"], {"rank": F.lit(1)}
    )
    customer_ranks_df = (
        owned.groupBy("customer_id")
        .agg((F.count("*") + count).alias("depth"))
        .withColumn("start", F.expr(f"explode(sequence(1, depth, {RANKS_PER_TASK}))"))
        .repartition(tasks, "customer_id", "start")
        .selectExpr(
            "customer_id",
            f"explode(sequence(start, least(start + {RANKS_PER_TASK - 1}, depth))) AS rank",
        )
    )
    rank_lookup_df = broadcast_if_small(
        ranked_df.selectExpr("running_rank AS rank", "product_id")
    )
    return lookup_join(customer_ranks_df, rank_lookup_df, ["rank"], "inner")
