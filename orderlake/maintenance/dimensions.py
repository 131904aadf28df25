"""Dimension history from daily snapshots: SCD Type 2 customers, a product change feed and late-arriving dimensions."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import (
    BatchDates,
    normalize_batch_dates,
    date_array,
    batch_date_filter,
)
from orderlake.operators.joins import as_of_join
from orderlake.operators.slices import SLICE_COLUMN, DateSlices
from orderlake.plans.cleaning import all_not_null
from orderlake.schemas import FACT_ATTRIBUTES, ID_COLUMN
from orderlake.sources.releases import NULL_PARTITION, ReleasedTable

_CUSTOMER_ATTRIBUTES = ("customer_name", "email", "city")
_PRODUCT_ATTRIBUTES = ("product_name", "category", "unit_price")


class CustomerHistory:
    """An SCD Type 2 customer dimension.

    Closed versions are partitioned by the merge that closed them and are immutable, so a merge reads and rewrites
    only the current versions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ReleasedTable(spark, path, partition_by="closed_by")

    def merge(self, customers: DataFrame, dates: BatchDates) -> None:
        """Merge the cleaned snapshots for the given dates.

        Already merged dates are skipped. Any other date before the latest merged date raises ``ValueError``.
        """
        release = self.table.latest()
        merged_dates = normalize_batch_dates(release.notes.get("snapshots", []))
        new_dates = sorted(set(normalize_batch_dates(dates)) - set(merged_dates))
        if release.number and not new_dates:
            return
        if merged_dates and new_dates[0] < merged_dates[-1]:
            raise ValueError(
                f"the snapshot of {new_dates[0]} is older than the history, which reaches {merged_dates[-1]}"
            )

        records = customers.filter(
            batch_date_filter(new_dates) & all_not_null(["customer_id"])
        ).select(
            "customer_id",
            F.lit(1).alias("version"),
            *_CUSTOMER_ATTRIBUTES,
            F.col("batch_date").alias("valid_from"),
        )
        if release.number:
            records = records.union(
                self.table.read([NULL_PARTITION]).select(*records.columns)
            )
        closed_by = F.when(~F.col("is_current"), F.array_max(date_array(new_dates)))
        versions = _build_scd2_versions(records).withColumn("closed_by", closed_by)
        self.table.publish(
            self.table.stage(
                versions,
                [NULL_PARTITION],
                snapshots=[str(day) for day in merged_dates + new_dates],
            )
        )

    def read(self) -> DataFrame:
        """Return all versions, each valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
        return self.table.read().drop("closed_by")


def _build_scd2_versions(records: DataFrame) -> DataFrame:
    """Drop records unchanged from the previous one, and number the rest starting at the customer's current version."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    attributes = F.struct(*_CUSTOMER_ATTRIBUTES)
    return (
        records.withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(customer_window))
        )
        .filter("NOT unchanged")
        .drop("unchanged")
        .withColumns(
            {
                "version": F.first("version").over(customer_window)
                + F.row_number().over(customer_window)
                - 1,
                "valid_to": F.lead("valid_from").over(customer_window),
            }
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def build_product_change_feed(
    products: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive cleaned product snapshots.

    Each row is compared with the product's previous and next rows, which needs one shuffle and no self-join.
    """
    snapshots = date_array(snapshot_dates)
    product_window = Window.partitionBy("product_id").orderBy("batch_date")
    position, values = F.col("place"), F.col("values")
    history = (
        products.filter(all_not_null(["product_id"]))
        .withColumns(
            {
                "place": F.array_position(snapshots, F.col("batch_date")).cast("int"),
                "values": F.struct(*_PRODUCT_ATTRIBUTES),
            }
        )
        .withColumns(
            {
                "before": F.when(
                    F.lag(position).over(product_window) == position - 1,
                    F.lag(values).over(product_window),
                ),
                "gone_on": F.when(
                    ~F.lead(position).over(product_window).eqNullSafe(position + 1),
                    F.get(snapshots, position),
                ),
            }
        )
    )
    transitions = history.selectExpr(
        "product_id",
        "stack(2, batch_date, before, values, gone_on, values, NULL) AS (batch_date, old, new)",
    )
    return transitions.filter(
        "batch_date IS NOT NULL AND old IS DISTINCT FROM new"
    ).select(
        "batch_date",
        "product_id",
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
        .alias("change"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in _PRODUCT_ATTRIBUTES
            for side in ("old", "new")
        ],
    )


def repair_facts(
    orders: DataFrame,
    dimensions: Mapping[str, DataFrame],
    slices: DateSlices | None = None,
) -> DataFrame:
    """Build the order fact table, resolving ids missing from the same-day snapshot from the nearest one that has them.

    ``customer_snapshot`` and ``product_snapshot`` identify the snapshots used. ``repaired`` flags rows that needed a
    fallback snapshot, whether or not one was found; all other rows match the standard fact table. Orders that come
    from ``slices`` are not shuffled again.
    """
    facts = orders
    needs_repair = F.lit(False)
    dimension_columns = {}
    for name, snapshots in dimensions.items():
        key, attributes, snapshot_column = (
            ID_COLUMN[name],
            FACT_ATTRIBUTES[name],
            f"{name.removesuffix('s')}_snapshot",
        )
        join_dimension = partial(
            as_of_join,
            snapshots=snapshots,
            key=key,
            attributes=attributes,
            day="batch_date",
            or_earliest=True,
        )
        facts = (
            slices.attach(facts, key, join_dimension)
            if slices
            else join_dimension(facts)
        )
        facts = facts.withColumnRenamed("snapshot_date", snapshot_column)
        is_same_day = F.equal_null(snapshot_column, "batch_date")
        needs_repair |= F.isnotnull(key) & ~is_same_day
        # A null id never uses a fallback snapshot. It keeps only its same-day match, and only in unrepaired rows.
        is_valid_match = F.isnotnull(key) | (is_same_day & ~F.col("repaired"))
        dimension_columns |= {
            column: F.when(is_valid_match, F.col(column))
            for column in (*attributes, snapshot_column)
        }
    return (
        facts.withColumn("repaired", needs_repair)
        .withColumns(dimension_columns)
        .drop(SLICE_COLUMN)
    )
