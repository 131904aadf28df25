"""Approximate queries and sampling over a directory of landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.cleaning import ORDER_KEY, filter_valid_orders
from orderlake.plans.star import LandingStar
from orderlake.session import new_workspace, stage
from orderlake.sketches import summaries
from orderlake.sketches.bloom import BloomTable
from orderlake.sources.landing import Landing


def approx_distinct_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders at three rollup levels, using only persisted daily HyperLogLog sketches.

    The levels are week_category, category and all. Sketches are used because exact daily distinct counts are not
    additive; the estimates have a standard error below 1%.
    """
    daily_sketches_df = summaries.build_daily_distinct_sketches(
        LandingStar(spark, sf_dir).sales("products")
    )
    return summaries.roll_up_sketches(stage(daily_sketches_df, "daily-sketches"))


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of order value per category and week."""
    return summaries.estimate_value_quantiles(
        LandingStar(spark, sf_dir).sales("products")
    )


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent customer and product IDs in the raw order feed, using bounded memory.

    Every ID that accounts for at least 0.5% of its column is reported, and none below 0.4%.
    """
    return summaries.find_heavy_hitters(Landing(spark, sf_dir).raw("orders"))


def approx_resend_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag possible resends in the latest week's orders using a Bloom filter of earlier IDs (no false negatives)."""
    landing = Landing(spark, sf_dir)
    raw_df = landing.raw("orders")
    is_history = F.col("batch_date") <= landing.cut_day()
    bloom_filter = BloomTable(spark, new_workspace(spark, "seen-orders"))
    # Duplicates set the same bits, so history needs no deduplication. Its distinct raw IDs bound the filter size.
    expected_keys = (
        raw_df.filter(is_history)
        .agg(F.approx_count_distinct("order_id", 0.04))
        .first()[0]
    )
    bloom_filter.build(
        filter_valid_orders(raw_df.filter(is_history)), "order_id", expected_keys
    )
    return bloom_filter.screen(
        filter_valid_orders(raw_df.filter(~is_history)).select(*ORDER_KEY).distinct(),
        "order_id",
    )


def stratified_audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of up to 50 orders per batch date and status, with sampling weights.

    ``weight`` is the number of orders that each sampled row represents.
    """
    return summaries.draw_audit_sample(LandingStar(spark, sf_dir).orders())
