"""Sales aggregations by time, category and city."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import date_array, order_day, week_start
from orderlake.functions.money import (
    EXACT_DECIMAL_TYPE,
    sum_amounts,
    amount,
    cast_amounts_to_double,
    amount_to_double,
    exact_sum,
    subtract_amounts,
    safe_divide,
)
from orderlake.operators.ordered import with_running_totals
from orderlake.plans.cleaning import all_not_null
from orderlake.plans.marts import revenue, units
from orderlake.schemas import CANCELLED, COMPLETED, UNKNOWN
from orderlake.session import materialize


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units, distinct orders and buyers by week, category and city, with all subtotals.

    A plain cube with two distinct counts would expand each row 24 times. Orders that appear once can be counted
    directly, so only buyers and re-sent orders need distinct counts. These are pre-aggregated per cell before the cube.
    """
    dimension_cols = ["order_week", "category", "city"]
    is_resent = F.count("*").over(Window.partitionBy("order_id")) > 1
    exploded_sales = (
        sales.withColumns({"order_week": week_start(order_day()), "resent": is_resent})
        .withColumn(
            "is_buyer", F.expr("explode(if(resent, array(true, false), array(true)))")
        )
        .select(
            *dimension_cols,
            "is_buyer",
            F.expr("if(is_buyer, customer_id, order_id) AS member"),
            amount("line_total").alias("revenue"),
            amount("quantity").alias("units"),
            F.expr("if(resent, 0, 1) AS single_orders"),
        )
    )
    agg_exprs = [
        *(sum_amounts(name).alias(name) for name in ("revenue", "units")),
        F.sum("single_orders").alias("single_orders"),
    ]
    grouping_sets = [
        [name for bit, name in enumerate(dimension_cols) if not level & (4 >> bit)]
        for level in range(8)
    ]
    distinct_keys = ["is_buyer", "member"]
    is_buyer = F.col("is_buyer")
    return cast_amounts_to_double(
        exploded_sales.groupBy(*distinct_keys, *dimension_cols)
        .agg(*agg_exprs)
        .groupingSets(
            [distinct_keys + grouping_set for grouping_set in grouping_sets],
            *distinct_keys,
            *dimension_cols,
        )
        .agg(F.grouping_id().cast("int").alias("level"), *agg_exprs)
        .groupBy("level", *dimension_cols)
        .agg(
            sum_amounts("revenue", is_buyer).alias("revenue"),
            sum_amounts("units", is_buyer).alias("units"),
            F.expr("sum(if(is_buyer, single_orders, 1)) AS total_orders"),
            F.count_if(is_buyer).alias("buyers"),
        )
    )


def rank_weekly_top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per week and category, with revenue share and prior-week rank."""
    partition_cols = ["order_week", "category"]
    weekly_revenue = (
        sales.filter(all_not_null(["product_id", "category", "order_ts"]))
        .groupBy(week_start(order_day()).alias("order_week"), "category", "product_id")
        .agg(revenue().alias("revenue"))
    )
    sum_exprs = {
        "rank": F.lit(1),
        "exact": F.col("revenue.exact"),
        "rest": F.col("revenue.rest"),
    }
    ranked = with_running_totals(
        weekly_revenue, partition_cols, [F.desc("revenue"), "product_id"], sum_exprs
    )
    rank = F.col("running_rank").cast("int")
    previous_ranks = ranked.select(
        F.date_add("order_week", 7).alias("order_week"),
        "category",
        "product_id",
        rank.alias("previous_rank"),
    )
    return (
        ranked.filter(rank <= top_n)
        .join(previous_ranks, [*partition_cols, "product_id"], "left")
        .select(
            *partition_cols,
            rank.alias("sales_rank"),
            "product_id",
            amount_to_double("revenue").alias("revenue"),
            safe_divide(
                amount_to_double("revenue"), F.expr("total_exact + total_rest")
            ).alias("revenue_share"),
            "previous_rank",
        )
    )


def compute_revenue_trend(
    daily_sales: DataFrame, calendar: Sequence[date]
) -> DataFrame:
    """Gap-fill revenue from the daily sales mart and add moving average, month-to-date and prior-week values."""
    calendar_days = date_array(calendar)
    # The map stays small: each category has at most one entry per calendar day.
    revenue_by_day = F.map_from_entries(
        F.collect_list(F.struct("sales_day", "total_revenue"))
    )
    daily_revenue = (
        daily_sales.withColumn("sales_day", F.to_date("order_date"))
        .filter(F.array_contains(calendar_days, F.col("sales_day")))
        .groupBy("category")
        .agg(revenue_by_day.alias("by_day"))
        .withColumn("sales_day", F.explode(calendar_days))
        .select(
            "sales_day",
            "category",
            F.coalesce(F.expr("by_day[sales_day]"), amount(F.lit(0))).alias("revenue"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("sales_day")
    window_7d = category_window.rowsBetween(-6, 0)
    month_window = category_window.partitionBy(
        "category", F.trunc("sales_day", "month")
    )
    return cast_amounts_to_double(
        daily_revenue.withColumns(
            {
                "average_7d": safe_divide(
                    amount_to_double(sum_amounts("revenue", over=window_7d)),
                    F.count("*").over(window_7d),
                ),
                "month_to_date": sum_amounts("revenue", over=month_window),
                "revenue_week_before": F.lag("revenue", 7).over(category_window),
            }
        )
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's week-over-week revenue change into four effects that sum exactly to the total.

    For a product sold in both weeks, the volume effect is the change in units at the prior week's average price, and
    the price effect is the remainder. Products sold in only one week count toward the started or stopped effect.
    """
    weekly_sales = materialize(
        sales.filter(all_not_null(["product_id", "category", "order_ts", "line_total"]))
        .groupBy(week_start(order_day()).alias("week"), "category", "product_id")
        .agg(revenue().alias("revenue"), units().alias("units"))
    )
    max_week = weekly_sales.agg(F.max("week")).first()[0]
    is_current_week = F.col("week") == F.col("order_week")
    weekly_changes = (
        weekly_sales.withColumn(
            "order_week", F.explode(F.array("week", F.date_add("week", 7)))
        )
        .filter(F.col("order_week") <= F.lit(max_week))
        .groupBy("order_week", "category", "product_id")
        .agg(
            *[
                sum_amounts(name, is_current_week).alias(name)
                for name in ("revenue", "units")
            ],
            *[
                sum_amounts(name, ~is_current_week).alias(f"previous_{name}")
                for name in ("revenue", "units")
            ],
            F.bool_and(is_current_week).alias("started"),
            F.bool_and(~is_current_week).alias("stopped"),
        )
        .withColumns(
            {
                "change": subtract_amounts("revenue", "previous_revenue"),
                "more_units": subtract_amounts("units", "previous_units"),
            }
        )
        .withColumn(
            "volume",
            _prorate(
                F.col("previous_revenue"), F.col("more_units"), F.col("previous_units")
            ),
        )
    )
    sold_in_both_weeks = F.expr("NOT started AND NOT stopped")
    return cast_amounts_to_double(
        weekly_changes.groupBy("order_week", "category").agg(
            *[
                sum_amounts(name).alias(name)
                for name in ("previous_revenue", "revenue")
            ],
            sum_amounts("volume", sold_in_both_weeks).alias("volume_effect"),
            sum_amounts(subtract_amounts("change", "volume"), sold_in_both_weeks).alias(
                "price_effect"
            ),
            *[
                sum_amounts("change", F.col(effect)).alias(f"{effect}_effect")
                for effect in ("started", "stopped")
            ],
        )
    )


def _prorate(value: Column, numerator: Column, denominator: Column) -> Column:
    """Compute ``value * numerator / denominator`` for amounts, rounding once to six decimals, half away from zero.

    Operands are scaled by 10**6 to integers because decimal arithmetic would also round the intermediate product.
    """
    x, y, divisor = (
        F.try_multiply(operand["exact"], F.lit(10**6)).cast("decimal(38)")
        for operand in (value, numerator, denominator)
    )
    product = F.try_multiply(x, y)
    remainder = F.try_mod(product, divisor)
    rounding_adjustment = F.when(
        2 * F.abs(remainder) >= divisor, F.signum(remainder).cast("int")
    ).otherwise(0)
    exact_result = (
        (F.try_divide(product - remainder, divisor) + rounding_adjustment) / 10**6
    ).cast(EXACT_DECIMAL_TYPE)
    is_exact = (
        (value["rest"] == 0)
        & (numerator["rest"] == 0)
        & (denominator["rest"] == 0)
        & exact_result.isNotNull()
    )
    approx_result = amount(
        amount_to_double(value)
        * safe_divide(amount_to_double(numerator), amount_to_double(denominator))
    )
    return F.when(is_exact, value.withField("exact", exact_result)).otherwise(
        approx_result
    )


def compute_restatements(sales: DataFrame) -> DataFrame:
    """Compute each batch's incremental and cumulative revenue and order count by order date and category."""
    group_cols = ["order_date", "category"]
    first_batch = F.min("batch_date").over(Window.partitionBy("order_id", *group_cols))
    cumulative_window = Window.partitionBy(*group_cols).orderBy("batch_date")
    return cast_amounts_to_double(
        sales.filter(all_not_null(["order_ts", "category"]))
        .withColumn("is_new", F.col("batch_date") == first_batch)
        .groupBy(*group_cols, "batch_date")
        .agg(
            revenue().alias("added_revenue"), F.count_if("is_new").alias("added_orders")
        )
        .select(
            *group_cols,
            "batch_date",
            F.datediff("batch_date", F.to_date("order_date")).alias("days_late"),
            "added_revenue",
            sum_amounts("added_revenue", over=cumulative_window).alias(
                "revenue_to_date"
            ),
            F.sum("added_orders").over(cumulative_window).alias("orders_to_date"),
        )
    )


def compute_status_rates(current_facts: DataFrame) -> DataFrame:
    """Summarize completed, cancelled and unknown-status orders by category and city. Expects one fact row per order."""
    is_completed, is_cancelled, is_unknown = (
        F.col("status") == status for status in (COMPLETED, CANCELLED, UNKNOWN)
    )
    return cast_amounts_to_double(
        current_facts.groupBy("category", "city").agg(
            F.count_if(is_completed).alias("completed_orders"),
            F.count_if(is_cancelled).alias("cancelled_orders"),
            F.count_if(is_unknown).alias("unknown_orders"),
            safe_divide(
                F.count_if(is_cancelled), F.count_if(is_completed | is_cancelled)
            ).alias("cancellation_rate"),
            exact_sum("line_total", is_cancelled).alias("cancelled_amount"),
            exact_sum("line_total", is_unknown).alias("unknown_amount"),
        )
    )
