"""Table maintenance queries that run over a directory of landing tables.

Each query writes its tables to a new directory under ``spark.checkpoint.dir`` and reads its result from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import cast_amounts_to_double
from orderlake.maintenance.compaction import compact_by_week, describe_weeks
from orderlake.maintenance.current_orders import CurrentOrders
from orderlake.maintenance.dimensions import (
    CustomerHistory,
    build_product_change_feed,
    repair_facts,
)
from orderlake.maintenance.incremental_sales import IncrementalDailySales
from orderlake.operators.joins import union_by_name
from orderlake.plans.cleaning import (
    clean_dimension_for_write,
    slice_valid_orders,
    with_derived_columns,
)
from orderlake.plans.lake import Lake
from orderlake.plans.marts import CUSTOMER_VALUE, DAILY_SALES, revenue
from orderlake.plans.star import LandingStar, build_sliced_facts
from orderlake.schemas import DIMENSIONS, FACT_TABLE
from orderlake.session import materialize, new_workspace
from orderlake.sources.buckets import temporary_bucket_store
from orderlake.sources.dated_table import DatePartitionedTable


def orders_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert orders in three loads, the last arriving out of order, and return the current row for each order."""
    star = LandingStar(spark, sf_dir)
    current_orders = CurrentOrders(spark, new_workspace(spark, "current-orders"))
    orders = star.orders()
    batch_date = F.col("batch_date")
    is_historical = batch_date <= star.cut_day()
    is_latest = batch_date == star.last_day()
    for load_filter in (is_historical, is_latest, ~is_historical & ~is_latest):
        current_orders.merge(orders.filter(load_filter))
    return current_orders.read()


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from the earlier snapshots, then merge in the latest snapshot.

    A change of name, email or city starts a new version; being absent from a snapshot does not. ``valid_to`` is
    exclusive.
    """
    star = LandingStar(spark, sf_dir)
    history = CustomerHistory(spark, new_workspace(spark, "customer-history"))
    customers = star.dimension("customers")
    snapshot_dates = star.dates("customers")
    history.merge(customers, snapshot_dates[:-1])
    history.merge(customers, snapshot_dates[-1:])
    return history.read()


def product_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the daily product snapshots into a change feed of inserts, updates and deletes.

    Each snapshot is compared with the previous available one, so a missing daily file produces no deletes.
    """
    star = LandingStar(spark, sf_dir)
    return build_product_change_feed(star.dimension("products"), star.dates("products"))


def late_dimension_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill unmatched customers and products from other snapshots, write the facts and return the repaired rows.

    Uses the latest snapshot on or before the order's batch date, falling back to the earliest later one.
    """
    star = LandingStar(spark, sf_dir)
    fact_table = DatePartitionedTable(spark, new_workspace(spark, "repaired-facts"))
    snapshots = {name: star.dimension(name) for name in DIMENSIONS}
    with temporary_bucket_store(spark, fact_table.folder.path) as buckets:
        slices = slice_valid_orders(star.raw("orders"), buckets=buckets)
        facts = repair_facts(
            with_derived_columns(slices.first_rows()), snapshots, slices
        )
        fact_table.replace(facts, star.dates("orders"), rebalance=False)
    return (
        fact_table.read_as(facts.schema)
        .filter("repaired")
        .select(
            "batch_date",
            "order_id",
            "customer_id",
            "customer_name",
            "city",
            "customer_snapshot",
            "product_id",
            "product_name",
            "category",
            "product_snapshot",
        )
    )


def gold_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refresh the daily sales mart with the latest week's batches and report the action for each row.

    ``action`` is ``inserted`` for a new row, ``updated`` for one the new batches added to, and ``kept`` otherwise.
    """
    star = LandingStar(spark, sf_dir)
    mart = IncrementalDailySales(spark, new_workspace(spark, "daily-sales"))
    sales = star.sales("products")
    batch_dates = star.dates("orders")
    cutoff_date = star.cut_day()
    mart.refresh(
        sales, [batch_date for batch_date in batch_dates if batch_date <= cutoff_date]
    )
    mart.refresh(sales, batch_dates)
    action = (
        F.when(F.col("first_batch_date") > cutoff_date, "inserted")
        .when(F.col("last_batch_date") > cutoff_date, "updated")
        .otherwise("kept")
    )
    return cast_amounts_to_double(mart.read()).select(
        *DAILY_SALES.keys, *DAILY_SALES.measures, action.alias("action")
    )


def order_history_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the daily order files into a few files per order week and return a summary of each week."""
    star = LandingStar(spark, sf_dir)
    daily_table = DatePartitionedTable(spark, new_workspace(spark, "daily-orders"))
    with temporary_bucket_store(spark, daily_table.folder.path) as buckets:
        orders = build_sliced_facts(
            slice_valid_orders(star.raw("orders"), buckets=buckets), {}
        )
        daily_table.replace(
            orders.drop("row_seq"),
            star.dates("orders") or star.last_day(),
            rebalance=False,
        )
    return describe_weeks(
        compact_by_week(daily_table, new_workspace(spark, "weekly-orders"))
    )
