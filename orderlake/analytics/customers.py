"""Customer analytics: RFM scores, cohort retention, active customers, dormant accounts and conversion.

Every job first reduces sales to at most one row per customer and day. This limits skew, since the row count
for any one customer is bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import order_day, week_start
from orderlake.functions.money import (
    sum_amounts,
    amount_to_double,
    zero_if_null,
    safe_divide,
)
from orderlake.functions.parsing import parse_iso_date
from orderlake.operators.ordered import with_running_totals
from orderlake.plans.cleaning import all_not_null
from orderlake.plans.marts import distinct_orders, last_order_date, revenue
from orderlake.session import materialize, create_local_df

WINDOW_DAYS = 7


def compute_rfm_metrics(sales: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each buyer's days since last order, distinct order count and total spend as of ``as_of_date``."""
    return (
        sales.filter(order_day() <= as_of_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max(order_day())).alias("recency_days"),
            distinct_orders().alias("frequency"),
            amount_to_double(revenue()).alias("monetary"),
        )
    )


def compute_rfm_scores(sales: DataFrame, as_of_date: date) -> DataFrame:
    """Score each RFM metric by quintile (1 to 5), using the share of strictly worse buyers. Ties share a score."""
    rfm_metrics = materialize(compute_rfm_metrics(sales, as_of_date))
    metric_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    histogram = (
        rfm_metrics.unpivot(
            [],
            [expr.alias(name) for name, expr in metric_exprs.items()],
            "measure",
            "merit",
        )
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("tied"))
    )
    # Safe to collect: at most 15 thresholds (5 scores for each of 3 metrics).
    thresholds = (
        with_running_totals(
            histogram, ["measure"], ["merit"], {"buyers": F.col("tied")}
        )
        .groupBy(
            "measure",
            F.expr("1 + 5 * (running_buyers - tied) div total_buyers AS score"),
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            F.when(metric_exprs[name] >= row.least, row.score)
            for row in thresholds
            if row.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return rfm_metrics.withColumns(
        {name: build_score_column(name) for name in metric_exprs}
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by the week of first purchase."""
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    return (
        sales.filter(all_not_null(["order_ts"]))
        .groupBy("customer_id", week_start(order_day()).alias("week"))
        .agg(revenue().alias("revenue"))
        .withColumn("cohort_week", first_week)
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS week_offset"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            amount_to_double(sum_amounts("revenue")).alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort_week",
            "week_offset",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def compute_rolling_active_customers(
    sales: DataFrame, calendar: Sequence[date]
) -> DataFrame:
    """Count rolling seven-day active (new, retained or returning) and lapsed customers for each calendar day.

    Each purchase day is forward-filled until the customer's next purchase, for at most two windows. This yields
    one row per customer and day, so plain counts are exact distinct counts.
    """
    lookback_days = 2 * WINDOW_DAYS - 1
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    customer_days = (
        sales.select("customer_id", F.unix_date(order_day()).alias("day"))
        .dropna()
        .distinct()
        .withColumns(
            {
                "first_day": F.min("day").over(customer_window),
                "recent_days": F.collect_list("day").over(
                    customer_window.rangeBetween(-lookback_days, 0)
                ),
                "until": F.least(
                    F.lead("day").over(customer_window) - 1,
                    F.col("day") + lookback_days,
                ),
            }
        )
        .withColumn("today", F.explode(F.sequence("day", "until")))
    )
    as_of_day = F.col("today")
    is_active = as_of_day - F.col("day") < WINDOW_DAYS
    is_new = as_of_day - F.col("first_day") < WINDOW_DAYS
    was_active = F.exists(
        "recent_days", lambda day: (as_of_day - day).between(WINDOW_DAYS, lookback_days)
    )
    daily_counts = customer_days.groupBy(
        F.date_from_unix_date(as_of_day).alias("sales_day")
    ).agg(
        F.count_if(is_active).alias("active_customers"),
        F.count_if(is_new).alias("new_customers"),
        F.count_if(is_active & was_active).alias("retained_customers"),
        F.count_if(is_active & ~was_active & ~is_new).alias("returning_customers"),
        F.count_if(~is_active).alias("lapsed_customers"),
    )
    date_spine = create_local_df(
        sales.sparkSession, [(day,) for day in calendar], "sales_day date"
    )
    return date_spine.join(daily_counts, "sales_day", "left").fillna(0)


def find_dormant_customers(
    customers: DataFrame, sales: DataFrame, snapshot_date: date, inactive_days: int = 14
) -> DataFrame:
    """Return customers in the ``snapshot_date`` snapshot with no purchase ever, or none in the last ``inactive_days``."""
    snapshot = customers.filter(
        (F.col("batch_date") == snapshot_date) & all_not_null(["customer_id"])
    )
    buyers = sales.groupBy("customer_id").agg(
        last_order_date().alias("last_order_date"), revenue().alias("spent")
    )
    has_recent_order = F.to_date("last_order_date") > snapshot_date - timedelta(
        days=inactive_days
    )
    return (
        snapshot.join(buyers, "customer_id", "left")
        .filter(~F.coalesce(has_recent_order, F.lit(False)))
        .select(
            "customer_id",
            "email",
            "city",
            F.when(F.isnull("spent"), "never_bought")
            .otherwise("lapsed")
            .alias("state"),
            "last_order_date",
            zero_if_null(amount_to_double("spent")).alias("lifetime_revenue"),
        )
    )


def compute_signup_conversion(
    accounts: DataFrame, sales: DataFrame, start_date: date
) -> DataFrame:
    """Compute conversion rate and days to first completed order by sign-up week and city.

    Sign-ups before ``start_date`` are excluded, since their first order may predate the data.
    """
    signup_date = parse_iso_date(F.col("signup_date"))
    signups = accounts.filter(signup_date >= start_date).withColumn(
        "signed_up", signup_date
    )
    purchase_days = sales.select("customer_id", order_day().alias("day")).distinct()
    return (
        signups.join(purchase_days, "customer_id", "left")
        .groupBy("customer_id", week_start("signed_up").alias("signup_week"), "city")
        .agg(
            F.expr(
                "min(datediff(day, signed_up)) FILTER (WHERE day >= signed_up) AS wait"
            )
        )
        .groupBy("signup_week", "city")
        .agg(
            F.count("*").alias("signups"),
            F.count("wait").alias("converted"),
            F.count_if(F.col("wait") <= WINDOW_DAYS).alias("converted_7d"),
            safe_divide(F.count("wait"), F.count("*")).alias("conversion_rate"),
            F.avg("wait").alias("mean_wait_days"),
        )
    )
