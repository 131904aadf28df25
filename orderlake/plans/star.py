"""The order fact table: clean orders joined to customer and product attributes from the same batch date."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.dedupe import keep_first, deduplicate_hot_keys
from orderlake.operators.joins import lookup_join_by_batch
from orderlake.operators.slices import (
    SLICE_COLUMN,
    DateSlices,
    colocated_lookup_join,
    repartition_by_keys,
)
from orderlake.plans import cleaning
from orderlake.schemas import COMPLETED, FACT_ATTRIBUTES, ID_COLUMN
from orderlake.session import map_concurrently
from orderlake.sources.landing import Landing


def is_sale() -> Column:
    """Check that an order is completed. Only completed orders count toward revenue."""
    return F.expr(f"status = '{COMPLETED}'")


def select_fact_attributes(snapshots: DataFrame, dimension: str) -> DataFrame:
    """Select a dimension's join keys and the attributes stored in the fact table."""
    return snapshots.select(
        "batch_date", ID_COLUMN[dimension], *FACT_ATTRIBUTES[dimension]
    )


def enrich(orders: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join orders to clean ``customers`` and ``products`` attributes from the same batch date.

    Unmatched orders are kept with null attributes.
    """
    for dimension, snapshots in dimensions.items():
        orders = lookup_join_by_batch(
            orders, select_fact_attributes(snapshots, dimension), ID_COLUMN[dimension]
        )
    return orders


def build_sliced_facts(
    orders: DateSlices, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build clean, enriched orders for a write partitioned by batch date.

    Each order is shuffled once, regardless of the number of joins.
    """

    def fetch_attributes(dimension: str) -> tuple[DataFrame, str]:
        join_key = ID_COLUMN[dimension]
        return (
            orders.fetch(
                select_fact_attributes(dimensions[dimension], dimension), join_key
            ),
            join_key,
        )

    facts_df = cleaning.with_derived_columns(orders.first_rows())
    for attributes_df, join_key in map_concurrently(
        facts_df.sparkSession, fetch_attributes, dimensions
    ):
        facts_df = colocated_lookup_join(facts_df, attributes_df, join_key)
    return facts_df.drop(SLICE_COLUMN)


class LandingStar(Landing):
    """The Silver tables as views over landing tables, using the default rules on all dates with no quality gate."""

    def orders(self) -> DataFrame:
        """Return clean orders, one row per batch date and order."""
        return cleaning.clean_orders(self.raw("orders")).drop("row_seq")

    def by_id(self, table: str) -> DataFrame:
        """Return a table's clean rows in small partitions keyed by ID, so counting IDs needs no further shuffle."""
        raw_df, key = self.raw(table), ID_COLUMN[table]
        df = (
            cleaning.filter_valid_orders(raw_df)
            if table == "orders"
            else cleaning.standardize(raw_df, table)
        )
        dedupe_keys = ["batch_date", key]
        row_count = raw_df.count()
        repartitioned_df = repartition_by_keys(
            deduplicate_hot_keys(df, dedupe_keys, row_count), [key], row_count
        )
        deduplicated_df = keep_first(repartitioned_df, dedupe_keys).drop("row_seq")
        return (
            cleaning.parse_orders(deduplicated_df)
            if table == "orders"
            else deduplicated_df
        )

    def unique_orders(self, newest: bool) -> DataFrame:
        """Return one clean row per order, from its latest or earliest batch."""
        valid_df = cleaning.filter_valid_orders(self.raw("orders"))
        return cleaning.parse_orders(
            cleaning.deduplicate_by_id(valid_df, "order_id", newest)
        )

    def dimension(self, name: str) -> DataFrame:
        """Return clean ``customers`` or ``products``, one row per batch date and ID."""
        return cleaning.clean_dimension(self.raw(name), name).drop("row_seq")

    def members(self, dimension: str, newest: bool) -> DataFrame:
        """Return one clean row per customer or product, from the latest or earliest snapshot that contains it."""
        standardized_df = cleaning.standardize(self.raw(dimension), dimension)
        return cleaning.deduplicate_by_id(standardized_df, ID_COLUMN[dimension], newest)

    def enrich(self, orders: DataFrame, *dimensions: str) -> DataFrame:
        """Join orders to the attributes of the given dimensions. No other dimension is read."""
        return enrich(orders, {name: self.dimension(name) for name in dimensions})

    def facts(self, *dimensions: str) -> DataFrame:
        """Return clean orders of every status with the attributes of the given dimensions."""
        return self.enrich(self.orders(), *dimensions)

    def sales(self, *dimensions: str) -> DataFrame:
        """Return clean, completed orders with the attributes of the given dimensions."""
        return self.enrich(self.orders().filter(is_sale()), *dimensions)
