"""Predict the probability that a customer completes no order in the next week.

The strongest signal is not recency alone, but recency relative to the customer's own purchase frequency.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import WEEK, date_array, order_day
from orderlake.learning.models import LogisticModel, load_parameters, save_parameters
from orderlake.plans.star import is_sale
from orderlake.session import materialize
from orderlake.sources.files import Folder

_FEATURES = {
    "log_daily_checkouts": "log(greatest(checkouts - 0.5, 0.1) / (coalesce(oldest, 0) + 4))",
    "checkouts_overdue": "least(newest * checkouts / (oldest - newest + 4), 10)",
    "came_once": "double(checkouts <= 1)",
    "log_completed_share": "log((sales + 3) / (orders + 4))",
    "log_recent_visits": "log1p(coalesce(recent_visits, 0))",
}


def aggregate_daily_activity(orders_df: DataFrame) -> DataFrame:
    """Aggregate cleaned orders of every status by customer, order date and batch date, and materialize the result."""
    return materialize(
        orders_df.groupBy("customer_id", order_day().alias("day"), "batch_date").agg(
            F.count_distinct("order_ts").alias("checkouts"),
            F.count("*").alias("orders"),
            F.count_if(is_sale()).alias("sales"),
        )
    )


def with_churn_label(
    customers_df: DataFrame, activity_df: DataFrame, as_of: date
) -> DataFrame:
    """Add ``churned``, which is true if the customer has no sale in ``activity_df`` in the week after ``as_of``."""
    in_label_window = F.datediff("day", F.lit(as_of)).between(1, WEEK.days)
    retained_df = activity_df.filter(in_label_window & (F.col("sales") > 0)).select(
        "customer_id", F.lit(False).alias("churned")
    )
    return customers_df.join(retained_df.distinct(), "customer_id", "left").fillna(
        {"churned": True}
    )


class ChurnModel:
    """A persisted logistic regression model over customer recency and frequency features."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def fit(
        self, activity_df: DataFrame, as_of: date, label_weeks: int | None = None
    ) -> None:
        """Train on every complete week up to ``as_of``, with features as of the day before each week starts.

        The cost grows with the number of weeks. ``label_weeks`` limits training to that many recent weeks; features
        are still computed from each customer's full history.
        """
        history_df = activity_df.filter(F.col("batch_date") <= as_of)
        complete_weeks = (
            as_of - (history_df.agg(F.min("batch_date")).first()[0] or as_of)
        ) // WEEK
        cutoff_dates = [
            as_of - WEEK * offset
            for offset in range(
                1, min(complete_weeks, label_weeks or complete_weeks) + 1
            )
        ]
        training_df = _build_customer_features(history_df, cutoff_dates)
        save_parameters(
            self.folder,
            **asdict(LogisticModel.fit(training_df, list(_FEATURES), "churned")),
        )

    def score(self, activity_df: DataFrame, as_of: date) -> DataFrame:
        """Return the ``churn_probability`` of every customer with a sale delivered by ``as_of``."""
        probability = LogisticModel(**load_parameters(self.folder)).probability()
        return _build_customer_features(activity_df, [as_of]).select(
            "customer_id", probability.alias("churn_probability")
        )


def _build_customer_features(
    activity_df: DataFrame, cutoff_dates: list[date]
) -> DataFrame:
    """Build point-in-time features per customer and cutoff date, with a ``churned`` label for the following week."""
    is_available = F.col("batch_date") <= F.col("eve")
    days_after_cutoff = F.datediff("day", "eve")
    return (
        activity_df.withColumn("eve", F.explode(date_array(cutoff_dates)))
        .withColumn(
            "age",
            F.when(
                is_available,
                F.when(days_after_cutoff > 0, 0).otherwise(-days_after_cutoff),
            ),
        )
        .groupBy("customer_id", "eve")
        .agg(
            (
                F.count_if(
                    days_after_cutoff.between(1, WEEK.days) & (F.col("sales") > 0)
                )
                == 0
            ).alias("churned"),
            *[
                F.sum(F.when(is_available, F.col(name))).alias(name)
                for name in ("checkouts", "orders", "sales")
            ],
            F.min("age").alias("newest"),
            F.max("age").alias("oldest"),
            F.sum(F.exp(-F.col("age") / WEEK.days)).alias("recent_visits"),
        )
        .filter("sales > 0")
        .withColumns(
            {name: F.expr(expression) for name, expression in _FEATURES.items()}
        )
    )
