"""Individual steps of the daily pipeline, each run in isolation over a directory of landing tables.

Use these to debug an unexpected result by inspecting the effect of a single rule. When a step changes a value,
the output includes the original string in the ``delivered`` column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import DEFAULT_RULES
from orderlake.functions.money import cast_amounts_to_double
from orderlake.operators.joins import union_by_name
from orderlake.plans import cleaning, marts
from orderlake.plans.bronze import ingest, restore_drops
from orderlake.plans.gold import Gold
from orderlake.plans.lake import Lake
from orderlake.plans.queries import restore_trade_desk_files
from orderlake.plans.star import LandingStar, select_fact_attributes
from orderlake.session import new_workspace
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.landing import Landing


def bronze_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the order files, and count rows and distinct ingestion timestamps per source file and batch."""
    landing = Landing(spark, sf_dir)
    lake = Lake(spark, new_workspace(spark, "lake"))
    restore_drops(lake, landing.raw_tables("orders"))
    ingest(lake, lake.drops.dates("orders"), ["orders"])
    bronze_df = lake.bronze["orders"].read_as(
        "_source_file string, _batch_date string, _ingested_at timestamp"
    )
    return bronze_df.groupBy("_source_file", "_batch_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("_ingested_at").alias("load_instants"),
    )


def partition_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all raw orders partitioned by batch date, and read back only the latest partition."""
    landing = Landing(spark, sf_dir)
    orders_table = DatePartitionedTable(spark, new_workspace(spark, "orders"))
    raw_df = landing.raw("orders")
    latest_date = landing.last_day()
    orders_table.replace(raw_df, [*landing.tables["orders"].dates(), latest_date])
    return orders_table.read(latest_date).select(*raw_df.columns)


def mart_parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish only the product mart and read back its Parquet output."""
    gold = Gold(spark, new_workspace(spark, "gold"))
    mart = marts.TOP_PRODUCTS
    gold.refresh(LandingStar(spark, sf_dir).facts(mart.dimension), [mart.name])
    return gold.read(mart.name)


def drop_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop raw orders with a null in any required column."""
    return _read_untyped_orders(spark, sf_dir).filter(
        cleaning.all_not_null(DEFAULT_RULES.drop_null_columns)
    )


def min_quantity_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep raw orders whose quantity parses to a number at or above the minimum."""
    return _read_untyped_orders(spark, sf_dir).filter(
        cleaning.meets_min_quantity(DEFAULT_RULES)
    )


def status_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each raw order's status to ``UNKNOWN`` unless it exactly matches a valid value."""
    return _compare_order_column(
        spark, sf_dir, "status", cleaning.normalize_status(DEFAULT_RULES)
    )


def numeric_coerce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each raw order's quantity as a number. Unparseable values become null."""
    return _compare_order_column(
        spark, sf_dir, "quantity", cleaning.parse_column("quantity")
    )


def timestamp_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strictly parse each raw order's timestamp, flagging unparseable values that would fail a valid order's batch."""
    is_unparseable = cleaning.unreadable("order_ts").alias("unreadable")
    return _compare_order_column(
        spark, sf_dir, "order_ts", cleaning.parse_column("order_ts"), is_unparseable
    )


def order_date_derive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each raw order's order date, which may differ from its batch date."""
    return _read_typed_orders(spark, sf_dir).select(
        "row_seq", "batch_date", "order_ts", "order_date"
    )


def line_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each raw order's line total as quantity times unit price."""
    return _read_typed_orders(spark, sf_dir).select(
        "row_seq", "quantity", "unit_price", "line_total"
    )


def email_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowercase and trim each raw customer's email."""
    return _compare_dimension_column(spark, sf_dir, "customers", "email")


def city_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim each raw customer's city, defaulting to ``UNKNOWN`` if missing."""
    return _compare_dimension_column(spark, sf_dir, "customers", "city")


def product_name_strip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each raw product's name."""
    return _compare_dimension_column(spark, sf_dir, "products", "product_name")


def completed_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clean, completed orders that count toward revenue."""
    return LandingStar(spark, sf_dir).sales()


def dimension_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the customer dimension columns used by the order fact table."""
    return select_fact_attributes(
        LandingStar(spark, sf_dir).dimension("customers"), "customers"
    )


def enrich_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join clean orders to the customer name and city from the same batch date."""
    return LandingStar(spark, sf_dir).facts("customers")


def enrich_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join clean orders to the product name and category from the same batch date."""
    return LandingStar(spark, sf_dir).facts("products")


def grouped_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact sums of amount and units for clean orders by product and status."""
    grouped = LandingStar(spark, sf_dir).orders().groupBy("product_id", "status")
    return cast_amounts_to_double(
        grouped.agg(marts.revenue().alias("amount"), marts.units().alias("units"))
    )


def grouped_distinct_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clean rows and distinct orders by order date and status. The counts differ when orders are redelivered."""
    grouped = LandingStar(spark, sf_dir).by_id("orders").groupBy("order_date", "status")
    return grouped.agg(
        F.count("*").alias("order_rows"), marts.distinct_orders().alias("total_orders")
    )


def grouped_date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's first and last order date across clean orders of every status."""
    return (
        LandingStar(spark, sf_dir)
        .orders()
        .groupBy("customer_id")
        .agg(
            marts.first_order_date().alias("first_order_date"),
            marts.last_order_date().alias("last_order_date"),
        )
    )


def sort_by_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the order counts by order date and status, with null dates last."""
    return marts.sort_by_measure_and_keys(
        grouped_distinct_count(spark, sf_dir), ["order_date", "status"]
    )


def sort_by_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the totals per product and status by amount descending, breaking ties by key."""
    return marts.sort_by_measure_and_keys(
        grouped_sum(spark, sf_dir), ["product_id", "status"], ranked_by="amount"
    )


def union_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the raw shop and trade desk orders by column name, keeping duplicates."""
    landing = Landing(spark, sf_dir)
    trade_desk_df = (
        restore_trade_desk_files(landing).read().filter("corrupt_record IS NULL")
    )
    return union_by_name(
        [landing.raw("orders"), trade_desk_df.drop("shape", "corrupt_record")]
    )


def _read_untyped_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cleaning.nullify_missing_values(
        Landing(spark, landing_dir).raw("orders"), "orders"
    )


def _read_typed_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cleaning.parse_orders(_read_untyped_orders(spark, landing_dir))


def _compare_order_column(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    value: Column,
    *extra_columns: Column
) -> DataFrame:
    raw_df = (
        Landing(spark, landing_dir).raw("orders").withColumn("delivered", F.col(name))
    )
    return cleaning.nullify_missing_values(raw_df, "orders").select(
        "row_seq", "delivered", value.alias(name), *extra_columns
    )


def _compare_dimension_column(
    spark: SparkSession, landing_dir: str, dimension: str, name: str
) -> DataFrame:
    raw_df = (
        Landing(spark, landing_dir).raw(dimension).withColumn("delivered", F.col(name))
    )
    return cleaning.standardize(raw_df, dimension).select("row_seq", "delivered", name)
