"""The three business marts, defined once for full rebuilds, incremental refreshes and streams."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import order_day
from orderlake.functions.money import cast_amounts_to_double, exact_sum
from orderlake.plans.cleaning import all_not_null


def revenue() -> Column:
    """Return the exact sum of line totals. An order delivered in two batches contributes twice."""
    return exact_sum("line_total")


def units() -> Column:
    """Return the exact sum of quantities."""
    return exact_sum("quantity")


def distinct_orders() -> Column:
    """Return the exact count of distinct orders. An order delivered in two batches counts once."""
    return F.count_distinct("order_id")


def first_order_date() -> Column:
    """Return the earliest order date as a string. Comparing dates instead of strings avoids a sort aggregate."""
    return F.min(order_day()).cast("string")


def last_order_date() -> Column:
    """Return the latest order date as a string."""
    return F.max(order_day()).cast("string")


def sort_by_measure_and_keys(
    df: DataFrame, keys: Sequence[str], ranked_by: str | None = None
) -> DataFrame:
    """Sort by ``ranked_by`` descending, if given, then by the keys ascending with nulls last."""
    measure_order = [F.desc(ranked_by)] if ranked_by else []
    return df.orderBy(*measure_order, *map(F.asc_nulls_last, keys))


@dataclass(frozen=True)
class Mart:
    """An aggregation of sales grouped by ``keys``, which include attributes from one ``dimension``.

    Sales with a null in any ``required`` column are excluded, so totals may differ between marts.
    """

    name: str
    dimension: str
    keys: tuple[str, ...]
    required: tuple[str, ...]
    measures: Mapping[str, Callable[[], Column]]
    ranked_by: str | None = None

    def keeps(self) -> Column:
        """Return the filter condition for sales included in the mart."""
        return all_not_null(self.required)

    def aggregate(self, sales_df: DataFrame, **extra_measures: Column) -> DataFrame:
        """Aggregate sales with exact amounts. ``extra_measures`` extend or override the mart's measures."""
        measures = {
            name: measure() for name, measure in self.measures.items()
        } | extra_measures
        grouped = sales_df.filter(self.keeps()).groupBy(*self.keys)
        return grouped.agg(*[measure.alias(name) for name, measure in measures.items()])

    def present(self, df: DataFrame) -> DataFrame:
        """Format aggregated rows for publishing: select the mart's columns, cast amounts to double, and sort."""
        return sort_by_measure_and_keys(
            cast_amounts_to_double(df.select(*self.keys, *self.measures)),
            self.keys,
            self.ranked_by,
        )

    def build(self, sales_df: DataFrame) -> DataFrame:
        """Build the mart from the fact rows of completed orders."""
        return self.present(self.aggregate(sales_df))

    def order_counts(self) -> list[str]:
        """Return the names of the measures that count distinct orders."""
        return [
            name
            for name, measure in self.measures.items()
            if measure is distinct_orders
        ]

    def build_from_split(
        self, unique_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Build the mart from sales split into unique order IDs and duplicate candidates.

        The result matches ``build``, but only the candidates are checked for duplicate order IDs.
        """
        is_first = (
            F.row_number().over(
                Window.partitionBy("order_id", *self.keys).orderBy("order_id")
            )
            == 1
        )
        sales_df = unique_df.union(
            candidates_df.withColumn("order_id", F.when(is_first, F.col("order_id")))
        )
        return self.present(
            self.aggregate(
                sales_df, **dict.fromkeys(self.order_counts(), F.count("order_id"))
            )
        )


DAILY_SALES = Mart(
    name="daily_sales_summary",
    dimension="products",
    keys=("order_date", "category"),
    required=("category",),
    measures={
        "total_revenue": revenue,
        "total_orders": distinct_orders,
        "total_units": units,
    },
)
CUSTOMER_VALUE = Mart(
    name="customer_lifetime_value",
    dimension="customers",
    keys=("customer_id", "customer_name", "city"),
    required=("customer_id", "customer_name", "city"),
    measures={
        "lifetime_revenue": revenue,
        "total_orders": distinct_orders,
        "first_order_date": first_order_date,
        "last_order_date": last_order_date,
    },
    ranked_by="lifetime_revenue",
)
TOP_PRODUCTS = Mart(
    name="top_products",
    dimension="products",
    keys=("product_id", "product_name", "category"),
    required=("product_id", "product_name", "category"),
    measures={"total_revenue": revenue, "total_units_sold": units},
    ranked_by="total_revenue",
)
MARTS = {mart.name: mart for mart in (DAILY_SALES, CUSTOMER_VALUE, TOP_PRODUCTS)}
