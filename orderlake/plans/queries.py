"""Queries that run the daily pipeline over a directory of landing tables.

A query that writes tables creates its own lake under ``spark.checkpoint.dir`` and reads its result back
from there.
"""

from calendar import SATURDAY
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import (
    DEFAULT_RULES,
    DEFAULT_SETTINGS,
    Check,
    Settings,
    SourceTable,
)
from orderlake.functions.money import sum_amounts, cast_amounts_to_double
from orderlake.operators.joins import union_by_name
from orderlake.operators.ordered import with_positions
from orderlake.plans.lake import Lake
from orderlake.plans.marts import (
    CUSTOMER_VALUE,
    DAILY_SALES,
    MARTS,
    TOP_PRODUCTS,
    Mart,
    revenue,
    units,
)
from orderlake.plans.recovery import publish_until_fact, recover_held_batches
from orderlake.plans.star import LandingStar
from orderlake.plans.trade_desk import run_trade_desk
from orderlake.schemas import (
    DIMENSIONS,
    SOURCE_COLUMNS,
    TRADE_DESK_COLUMNS,
    TRADE_DESK_EXTRA_COLUMNS,
    fact_schema,
    raw_schema,
)
from orderlake.session import (
    materialize,
    new_workspace,
    run_concurrently,
    create_local_df,
)
from orderlake.sources.csv_files import export_csv, read_csv, read_csv_with_positions
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.landing import Landing
from orderlake.sources.order_files import RECORD_KEY, OrderFiles, write_order_files

REPLAY_RULES = replace(
    DEFAULT_RULES,
    drop_null_columns=(*DEFAULT_RULES.drop_null_columns, "product_id"),
    valid_status_values=(*DEFAULT_RULES.valid_status_values, "REFUNDED"),
    min_quantity=2.0,
)
EVENTS = SourceTable(
    name="events",
    columns={
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
    key=("event_id",),
    required=("ts", "user_id"),
    lower_case=("event_type",),
    strip=("event_type",),
    defaults={"event_type": "UNKNOWN"},
    checks=(
        Check("events", "unique", ("event_id",)),
        Check("events", "positive", ("value",)),
    ),
)
UNDATED_EVENTS_BATCH_DATE = date(1970, 1, 1)


def clean_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first valid record for each order and batch date, parsed, with its order date and line total."""
    return LandingStar(spark, sf_dir).orders()


def clean_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per customer and batch date, with standardized email and city."""
    return LandingStar(spark, sf_dir).dimension("customers")


def clean_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per product and batch date, with a trimmed name and a numeric price."""
    return LandingStar(spark, sf_dir).dimension("products")


def enrich_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the order fact table: clean orders with customer and product attributes from the same batch date."""
    return LandingStar(spark, sf_dir).facts(*DIMENSIONS)


def daily_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue, distinct orders and units for completed orders by order date and category.

    Sales with a null category are excluded, and those with a null order date form their own group. Late-arriving
    orders count toward their order date.
    """
    return DAILY_SALES.build(LandingStar(spark, sf_dir).sales("products"))


def customer_lifetime_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lifetime revenue, distinct orders, and first and last order date per customer, highest revenue first.

    Name and city come from each order's batch, so a customer who changed either has multiple rows. Sales with a
    null name or city are excluded.
    """
    return CUSTOMER_VALUE.build(LandingStar(spark, sf_dir).sales("customers"))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue and units for completed orders by product, highest revenue first.

    A renamed or recategorized product has multiple rows. Sales with a null product name or category are excluded.
    """
    star = LandingStar(spark, sf_dir)
    # Both measures are additive, so pre-aggregate by product and batch date to avoid joining every sale.
    grouped = star.sales().groupBy("batch_date", "product_id")
    daily_totals_df = grouped.agg(
        revenue().alias("line_total"), units().alias("quantity")
    )
    measures = {
        "total_revenue": sum_amounts("line_total"),
        "total_units_sold": sum_amounts("quantity"),
    }
    return TOP_PRODUCTS.present(
        TOP_PRODUCTS.aggregate(star.enrich(daily_totals_df, "products"), **measures)
    )


def csv_batch_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each trade desk file using its own header, padding short records and flagging malformed ones.

    ``shape`` is ``ok``, ``short`` or ``long`` depending on the record's field count, or ``broken`` if the record
    or its header has invalid quoting.
    """
    return restore_trade_desk_files(Landing(spark, sf_dir)).read()


def history_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each trade desk batch with its own schema and read all back as one table. Fails if there are none."""
    history_table = DatePartitionedTable(
        spark, new_workspace(spark, "trade-desk-history")
    )
    restore_trade_desk_files(Landing(spark, sf_dir)).store(history_table)
    stored_df = history_table.read()
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in TRADE_DESK_COLUMNS
        if name not in stored_df.columns
    }
    return stored_df.withColumns(missing_columns).select(
        *RECORD_KEY, *TRADE_DESK_COLUMNS
    )


def mart_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the customer mart as sorted CSV, and read it back with each record's position."""
    mart_df = customer_lifetime_value(spark, sf_dir)
    export_dir = new_workspace(spark, "customer-export")
    export_csv(mart_df, export_dir)
    return read_csv_with_positions(spark, export_dir, mart_df.schema)


def restore_trade_desk_files(landing: Landing) -> OrderFiles:
    """Rebuild the trade desk files from their stored lines in a new landing directory."""
    return write_order_files(
        landing.order_file_lines(), new_workspace(landing.spark, "trade-desk")
    )


def _create_lake_from_landing(
    spark: SparkSession, landing_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> tuple[LandingStar, Lake]:
    star = LandingStar(spark, landing_dir)
    return star, Lake(spark, new_workspace(spark, "lake"), settings, star.tables)


def _union_marts(
    read_mart: Callable[[Mart], DataFrame], *leading_columns: str
) -> DataFrame:
    def to_common_schema(mart: Mart) -> DataFrame:
        key_renames = {
            key: f"key_{position}" for position, key in enumerate(mart.keys, start=1)
        }
        common_names = {revenue: "revenue", units: "units"}
        measure_renames = {
            name: common_names.get(measure, name)
            for name, measure in mart.measures.items()
        }
        return (
            read_mart(mart)
            .withColumnsRenamed(key_renames | measure_renames)
            .withColumn("mart", F.lit(mart.name))
        )

    return union_by_name(map(to_common_schema, MARTS.values())).select(
        *leading_columns,
        "mart",
        "key_1",
        "key_2",
        "key_3",
        "revenue",
        "total_orders",
        "units",
        "first_order_date",
        "last_order_date",
    )
