"""Integrity checks that reconcile marts with orders: resent orders, orphan IDs and null attributes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import (
    sum_amounts,
    amount,
    cast_amounts_to_double,
    exact_sum,
    subtract_amounts,
)
from orderlake.functions.text import null_if_missing
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.plans.marts import MARTS, Mart, revenue
from orderlake.plans.star import select_fact_attributes, is_sale
from orderlake.schemas import ID_COLUMN


def find_resent_orders(orders_df: DataFrame) -> DataFrame:
    """Return cleaned orders that appear in multiple batches, with the resulting revenue overstatement."""
    deliveries_df = orders_df.withColumn(
        "earned", F.when(is_sale(), F.col("line_total"))
    )
    return cast_amounts_to_double(
        deliveries_df.groupBy("order_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
            F.min_by("status", "batch_date").alias("first_status"),
            F.max_by("status", "batch_date").alias("last_status"),
            exact_sum("earned").alias("counted_revenue"),
            amount(F.max_by("earned", "batch_date")).alias("current_revenue"),
        )
        .filter("deliveries > 1")
        .withColumn(
            "overstated_revenue", subtract_amounts("counted_revenue", "current_revenue")
        )
    )


def find_orphan_ids(
    orders_df: DataFrame, raw_dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return customer and product IDs referenced by cleaned orders but missing from the same day's snapshot."""
    join_keys = ["dimension", "orphan_id"]

    def build_key_columns(table: str, identifier: Column) -> list[Column]:
        return [
            F.lit(table.removesuffix("s")).alias("dimension"),
            identifier.alias("orphan_id"),
        ]

    snapshot_ids_df = union_by_name(
        raw_df.select(
            "batch_date", *build_key_columns(table, null_if_missing(ID_COLUMN[table]))
        )
        for table, raw_df in raw_dimensions.items()
    ).distinct()
    foreign_keys = F.array(
        *[
            F.struct(*build_key_columns(table, F.col(ID_COLUMN[table])))
            for table in raw_dimensions
        ]
    )
    referenced_ids_df = (
        orders_df.select(
            "batch_date",
            F.when(is_sale(), F.col("line_total")).alias("earned"),
            F.inline(foreign_keys),
        )
        .dropna(subset=["orphan_id"])
        .groupBy(*join_keys, "batch_date")
        .agg(F.count("*").alias("order_rows"), exact_sum("earned").alias("earned"))
    )
    orphans_df = (
        referenced_ids_df.join(snapshot_ids_df, [*join_keys, "batch_date"], "left_anti")
        .groupBy(*join_keys)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            sum_amounts("earned").alias("completed_revenue"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
        )
    )
    known_ids_df = (
        snapshot_ids_df.select(*join_keys)
        .distinct()
        .withColumn("known_elsewhere", F.lit(True))
    )
    return cast_amounts_to_double(
        orphans_df.join(known_ids_df, join_keys, "left")
    ).fillna({"known_elsewhere": False})


def reconcile_marts(
    sales_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Break down each batch's revenue into the amount each mart includes and the amounts it excludes, by cause.

    ``sales_df`` holds cleaned, completed orders without dimension attributes; ``dimensions`` holds the cleaned
    snapshots.
    """
    for name, snapshots_df in dimensions.items():
        lookup_df = select_fact_attributes(snapshots_df, name).withColumn(
            f"in_{name}", F.lit(True)
        )
        sales_df = lookup_join(sales_df, lookup_df, ["batch_date", ID_COLUMN[name]])

    def classify_sale(mart: Mart) -> Column:
        is_matched = F.col(f"in_{mart.dimension}")
        return (
            F.when(mart.keeps(), "mart")
            .when(is_matched, "null_attribute")
            .otherwise("unmatched")
        )

    outcome = F.col("fate")
    return cast_amounts_to_double(
        sales_df.groupBy(
            "batch_date",
            *[classify_sale(mart).alias(name) for name, mart in MARTS.items()],
        )
        .agg(F.count("*").alias("sales"), revenue().alias("amount"))
        .unpivot(["batch_date", "sales", "amount"], list(MARTS), "mart", "fate")
        .groupBy("mart", "batch_date")
        .agg(
            sum_amounts("amount").alias("fact_revenue"),
            *[
                sum_amounts("amount", outcome == cause).alias(f"{cause}_revenue")
                for cause in ("mart", "unmatched", "null_attribute")
            ],
            F.sum(F.when(outcome != "mart", F.col("sales")).otherwise(0)).alias(
                "dropped_rows"
            ),
        )
    )
