"""Product returns, which arrive as negative-quantity orders. Cleaning drops them, so the marts exclude them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import seconds_between
from orderlake.functions.money import (
    cast_amounts_to_double,
    amount_to_double,
    exact_sum,
    subtract_amounts,
    safe_divide,
)
from orderlake.operators.dedupe import keep_first
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.operators.ordered import with_previous
from orderlake.plans.cleaning import (
    all_not_null,
    nullify_missing_values,
    deduplicate_by_id,
    parse_orders,
)
from orderlake.plans.marts import revenue, units
from orderlake.plans.star import is_sale
from orderlake.session import materialize

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def find_returns(raw_orders: DataFrame) -> DataFrame:
    """Extract completed returns with non-null keys and timestamp, keeping the first-ingested record for each id."""
    orders = parse_orders(nullify_missing_values(raw_orders, "orders"))
    valid_returns = orders.filter("quantity < 0").filter(
        is_sale() & all_not_null([*_CUSTOMER_PRODUCT_KEYS, "order_ts"])
    )
    return deduplicate_by_id(valid_returns, "order_id", newest=False).selectExpr(
        "order_id AS return_id",
        *_CUSTOMER_PRODUCT_KEYS,
        "order_ts AS return_ts",
        "-quantity AS returned_units",
        "-quantity * unit_price AS refund",
    )


def match_returns_to_purchases(
    returns: DataFrame, sales: DataFrame, max_days: int = 30
) -> DataFrame:
    """Match each return to the customer's latest prior purchase of the product within ``max_days``.

    Returns and purchases are unioned into one timeline to avoid a many-to-many join for high-volume customers.
    """
    returns = materialize(returns)
    purchases = keep_first(sales, ["order_id"], ["batch_date"]).filter(
        all_not_null(["order_ts"])
    )
    candidates = (
        lookup_join(
            purchases,
            returns.select(*_CUSTOMER_PRODUCT_KEYS).distinct(),
            _CUSTOMER_PRODUCT_KEYS,
            "left_semi",
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEYS, F.col("order_ts").alias("moment"))
        .agg(F.min("order_id").alias("order_id"))
    )
    # On timestamp ties, a return's null order_id sorts first, so it cannot match a simultaneous purchase.
    timeline = with_previous(
        union_by_name([returns.withColumn("moment", F.col("return_ts")), candidates]),
        _CUSTOMER_PRODUCT_KEYS,
        ["moment", "order_id", "return_id"],
        F.when(all_not_null(["order_id"]), F.struct("order_id", "moment")),
    )
    elapsed_seconds = seconds_between(F.col("previous.moment"), F.col("return_ts"))
    matched_purchase = F.when(
        elapsed_seconds <= max_days * 24 * 3600, F.col("previous")
    )
    return timeline.filter(all_not_null(["return_id"])).select(
        *returns.columns,
        matched_purchase["order_id"].alias("purchase_id"),
        matched_purchase["moment"].alias("purchase_ts"),
    )


def net_revenue(current_orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute product revenue net of refunds, using the latest record for each order."""
    sales = current_orders.filter(is_sale() & all_not_null(["product_id"]))
    return cast_amounts_to_double(
        union_by_name([sales, returns])
        .groupBy("product_id")
        .agg(
            units().alias("sold_units"),
            revenue().alias("gross_revenue"),
            exact_sum("returned_units").alias("returned_units"),
            exact_sum("refund").alias("refunds"),
        )
        .withColumns(
            {
                "net_revenue": subtract_amounts("gross_revenue", "refunds"),
                "return_rate": safe_divide(
                    amount_to_double("returned_units"), amount_to_double("sold_units")
                ),
            }
        )
    )
