"""Product analytics: ABC classification, pricing, outliers and repeat purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import order_day
from orderlake.functions.money import (
    EXACT_DECIMAL_TYPE,
    cast_amounts_to_double,
    amount_to_double,
    exact_sum,
    safe_divide,
)
from orderlake.operators.joins import as_of_join, broadcast_if_small, lookup_join
from orderlake.operators.ordered import with_running_totals
from orderlake.operators.quartiles import compute_quartiles_x4
from orderlake.plans.cleaning import all_not_null
from orderlake.plans.marts import revenue, units
from orderlake.session import materialize


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    product_revenue = (
        sales.filter(all_not_null(["product_id"]))
        .groupBy("product_id")
        .agg(revenue().alias("revenue"))
    )
    ranked = with_running_totals(
        product_revenue.filter(amount_to_double("revenue") > 0),
        groups=[],
        order=[F.desc("revenue"), "product_id"],
        terms={
            "rank": F.lit(1),
            "exact": F.col("revenue.exact"),
            "rest": F.col("revenue.rest"),
        },
    )

    def is_preceding_share_below(percent: int) -> Column:
        excess_exprs = [
            f"((running_{field} - revenue.{field}) * 100 - total_{field} * {percent})"
            for field in ("exact", "rest")
        ]
        return F.expr(" + ".join(excess_exprs)) < 0

    abc_class = F.when(is_preceding_share_below(a_percent), "A").when(
        is_preceding_share_below(b_percent), "B"
    )
    return ranked.select(
        "product_id",
        amount_to_double("revenue").alias("revenue"),
        F.col("running_rank").alias("sales_rank"),
        safe_divide(
            F.expr("running_exact + running_rest"), F.expr("total_exact + total_rest")
        ).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_price_gaps(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate each product's sales priced below and above the catalogue price as of the order date."""
    list_prices = catalogue.filter(all_not_null(["unit_price"])).withColumnRenamed(
        "unit_price", "list_price"
    )
    valid_sales = sales.filter(
        all_not_null(["product_id", "unit_price", "order_ts"])
    ).withColumn("day", order_day())
    is_below_list = F.expr("unit_price < list_price")
    is_above_list = F.expr("unit_price > list_price")
    gap_amount = F.expr("quantity * abs(unit_price - list_price)")
    return cast_amounts_to_double(
        as_of_join(valid_sales, list_prices, "product_id", ["list_price"], day="day")
        .filter(all_not_null(["list_price"]))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("compared_rows"),
            F.count_if(is_below_list).alias("below_list_rows"),
            F.count_if(is_above_list).alias("above_list_rows"),
            exact_sum(gap_amount, is_below_list).alias("discount_amount"),
            exact_sum(gap_amount, is_above_list).alias("overcharge_amount"),
        )
    )


def find_value_outliers(
    sales: DataFrame, min_rows: int = 20, iqr_multiplier: int = 5
) -> DataFrame:
    """Return sales more than ``iqr_multiplier`` interquartile ranges below their product's Q1 or above its Q3.

    Values are compared exactly to six decimal places. Magnitudes above 1e29 are clamped for ranking.
    """
    clamped_value = F.expr(
        f"cast(greatest(least(line_total, 1e29), -1e29) AS {EXACT_DECIMAL_TYPE}) AS value"
    )
    valid_sales = sales.filter(all_not_null(["product_id", "unit_price"]))
    order_values = materialize(
        valid_sales.select(
            "batch_date", "order_id", "product_id", "line_total", clamped_value
        )
    )
    quartiles = compute_quartiles_x4(order_values, "product_id", "value").filter(
        F.col("rows") >= min_rows
    )
    threshold_x4 = F.expr("q3_x4 - q1_x4") * iqr_multiplier
    side = F.when(F.expr("4 * value - q3_x4") > threshold_x4, "high").when(
        F.expr("q1_x4 - 4 * value") > threshold_x4, "low"
    )
    quartile_cols = {"q1": "q1_x4", "median_total": "q2_x4", "q3": "q3_x4"}
    return (
        lookup_join(
            order_values, broadcast_if_small(quartiles), ["product_id"], "inner"
        )
        .select(
            "batch_date",
            "order_id",
            "product_id",
            F.expr(
                "if(abs(line_total) < 1e29, double(value), line_total) AS line_total"
            ),
            *[
                (F.col(scaled_col).cast("double") / 4).alias(name)
                for name, scaled_col in quartile_cols.items()
            ],
            side.alias("side"),
        )
        .dropna(subset=["side"])
    )


def compute_repeat_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and days between purchases for each product.

    Gaps are whole days, so the exact median can be computed from a histogram bounded by the date range.
    """
    purchases = (
        sales.select("customer_id", "product_id", order_day().alias("day"))
        .dropna()
        .distinct()
    )
    purchase_window = Window.partitionBy("customer_id", "product_id").orderBy("day")
    return (
        purchases.withColumns(
            {
                "purchase_no": F.row_number().over(purchase_window),
                "gap": F.datediff("day", F.lag("day").over(purchase_window)),
            }
        )
        .groupBy("product_id", "gap")
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(purchase_no = 2) AS second_purchases"),
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(if(gap IS NULL, rows, 0)) AS buyers"),
            F.expr("sum(second_purchases) AS repeat_buyers"),
            F.expr("sum(if(gap IS NULL, 0, rows)) AS gap_count"),
            F.expr(
                "sum(gap * rows) / sum(if(gap IS NULL, NULL, rows)) AS mean_gap_days"
            ),
            F.expr("percentile(gap, 0.5, rows) AS median_gap_days"),
        )
    )


def estimate_price_elasticity(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log daily units on log catalogue price with product fixed effects."""
    daily_units = (
        sales.filter(all_not_null(["product_id", "order_ts"]))
        .groupBy("product_id", order_day().alias("day"))
        .agg(amount_to_double(units()).alias("units"))
    )
    daily_prices = catalogue.filter(
        "category IS NOT NULL AND unit_price > 0"
    ).withColumnRenamed("batch_date", "day")
    log_price = F.log("unit_price")
    log_units = F.log("units")
    return (
        daily_units.join(daily_prices, ["day", "product_id"])
        .groupBy("category", "product_id")
        .agg(
            F.count("*").alias("days"),
            (F.min("unit_price") < F.max("unit_price")).alias("repriced"),
            F.regr_sxy(log_units, log_price).alias("xy"),
            F.regr_sxx(log_units, log_price).alias("xx"),
        )
        .groupBy("category")
        .agg(
            F.sum("days").alias("observations"),
            F.count("*").alias("products"),
            F.count_if("repriced").alias("repriced_products"),
            F.expr(
                "try_divide(sum(xy) FILTER (WHERE repriced), sum(xx) FILTER (WHERE repriced)) AS elasticity"
            ),
        )
    )
