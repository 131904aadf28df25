"""Double-submission detection and order sessionization.

Guest accounts can cause heavy skew, so neither job sorts all of a customer's orders in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import seconds_between, time_bucket
from orderlake.functions.money import cast_amounts_to_double, exact_sum
from orderlake.operators.joins import lookup_join
from orderlake.operators.ordered import with_previous
from orderlake.plans.cleaning import all_not_null
from orderlake.plans.star import is_sale
from orderlake.session import materialize


def find_double_submissions(
    unique_orders: DataFrame, max_gap_seconds: int = 60
) -> DataFrame:
    """Return orders within ``max_gap_seconds`` of the previous order with the same customer, product and quantity."""
    partition_cols = ["customer_id", "product_id", "quantity"]
    sort_cols = ["order_ts", "order_id"]
    valid_orders = unique_orders.filter(
        all_not_null(["product_id", "order_ts"])
    ).select(*partition_cols, *sort_cols, "line_total")
    gap_seconds = seconds_between(F.col("previous.order_ts"), F.col("order_ts"))
    return (
        with_previous(valid_orders, partition_cols, sort_cols, F.struct(*sort_cols))
        .filter(gap_seconds <= max_gap_seconds)
        .select(
            "order_id",
            F.col("previous.order_id").alias("previous_order_id"),
            "customer_id",
            "product_id",
            gap_seconds.cast("double").alias("gap_seconds"),
            "line_total",
        )
    )


def sessionize_orders(
    unique_orders: DataFrame, max_gap_seconds: int = 30 * 60
) -> DataFrame:
    """Group each customer's orders into sessions, split at inactivity gaps longer than ``max_gap_seconds``.

    Orders in the same time bucket of that width always share a session, so only the buckets are sorted. The
    bucket count is bounded by the date range, regardless of the customer's order volume.
    """
    bucket_keys = ["customer_id", "slot"]
    bucketed_orders = materialize(
        unique_orders.filter(all_not_null(["order_ts"])).select(
            "customer_id",
            "product_id",
            "order_ts",
            F.when(is_sale(), F.col("line_total")).alias("earned"),
        )
    ).withColumn("slot", time_bucket(F.col("order_ts"), max_gap_seconds))

    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_seconds = seconds_between(
        F.lag("last_ts").over(customer_window), F.col("first_ts")
    )
    bucket_sessions = (
        bucketed_orders.groupBy(*bucket_keys)
        .agg(F.min("order_ts").alias("first_ts"), F.max("order_ts").alias("last_ts"))
        .withColumn("starts", F.when(gap_seconds <= max_gap_seconds, 0).otherwise(1))
        .select(*bucket_keys, F.sum("starts").over(customer_window).alias("session_no"))
    )
    return cast_amounts_to_double(
        lookup_join(bucketed_orders, bucket_sessions, bucket_keys, "inner")
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("order_ts").alias("session_start"),
            F.max("order_ts").alias("session_end"),
            F.count("*").alias("total_orders"),
            F.count_distinct("product_id").alias("products"),
            exact_sum("earned").alias("completed_revenue"),
        )
    )
