"""Mergeable sketches for distinct counts, quantiles and heavy hitters, plus reproducible audit sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import order_day, week_start
from orderlake.functions.money import safe_divide
from orderlake.operators.dedupe import keep_first
from orderlake.plans.cleaning import all_not_null, nullify_missing_values
from orderlake.session import materialize

# 2^14 HyperLogLog buckets: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the frequency estimation error is below 0.05% of the total row count.
MAX_TRACKED_IDS = 6000
# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
MERGE_GROUPS = 512


def build_daily_distinct_sketches(sales_df: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of buyers and orders per batch date and category."""
    return (
        sales_df.filter(all_not_null(["category"]))
        .groupBy("batch_date", "category")
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("customer_id", HLL_LOG_BUCKETS).alias("buyers"),
            F.hll_sketch_agg("order_id", HLL_LOG_BUCKETS).alias("orders"),
        )
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers and orders per week and category, per category, and overall."""
    level = F.element_at(
        F.lit(["week_category", "category", None, "all"]),
        F.grouping_id().cast("int") + 1,
    )
    return (
        sketches_df.withColumn("batch_week", week_start("batch_date"))
        .rollup("category", "batch_week")
        .agg(
            level.alias("level"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
        .select(
            "level",
            "batch_week",
            "category",
            "sale_rows",
            "approx_buyers",
            "approx_orders",
        )
    )


def estimate_value_quantiles(
    sales_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate line total percentiles per order week and category, using one sketch per group."""
    approx_values = F.percentile_approx(
        "line_total",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        sales_df.filter(all_not_null(["category", "order_ts", "unit_price"]))
        .groupBy(week_start(order_day()).alias("order_week"), "category")
        .agg(
            F.count("*").alias("sale_rows"),
            F.map_from_arrays(F.lit(list(percentiles)), approx_values).alias("values"),
        )
        .select("*", F.explode("values").alias("percent", "approx_value"))
        .select("order_week", "category", "percent", "sale_rows", "approx_value")
    )


def find_heavy_hitters(
    raw_orders_df: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id"),
    min_share: float = 0.0045,
) -> DataFrame:
    """Return IDs estimated to account for at least ``min_share`` of a column, using one scan and bounded memory.

    With the default ``min_share``, every ID above 0.5% is reported and none below 0.4%.
    """
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("rows"),
            F.expr(
                f"approx_top_k_accumulate({name}, {MAX_TRACKED_IDS}) FILTER (WHERE {name} IS NOT NULL) AS sketch"
            ),
        )
        for name in columns
    ]
    top_k = min(2 * math.ceil(1 / min_share), MAX_TRACKED_IDS)
    return (
        nullify_missing_values(raw_orders_df, "orders")
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_IDS}), {top_k}) AS top"
            ),
        )
        .select("*", F.inline("top").alias("id_value", "approx_rows"))
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
        .select("column_name", "id_value", "approx_rows", "total_rows")
    )


def draw_audit_sample(
    orders_df: DataFrame, rows_per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Sample cleaned orders uniformly within each batch date and status, and add sampling weights.

    The rows with the lowest key hashes are selected, so the sample does not depend on partitioning or row order.
    """
    stratum_keys = ["batch_date", "status"]
    candidates_df = materialize(
        orders_df.select(
            "batch_date", "order_id", "status", "customer_id", "line_total"
        )
    )
    hashed_df = candidates_df.withColumn(
        "lot", F.xxhash64(F.lit(seed), "batch_date", "order_id")
    )
    stratum_sizes_df = candidates_df.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = safe_divide(
        "stratum_rows", F.least("stratum_rows", F.lit(rows_per_stratum))
    )
    return (
        keep_first(hashed_df, stratum_keys, ["lot", "order_id"], count=rows_per_stratum)
        .join(stratum_sizes_df, stratum_keys)
        .select(*candidates_df.columns, "stratum_rows", weight.alias("weight"))
    )
