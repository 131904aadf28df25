"""Queries that fit and apply the models on a folder of landing tables.

The latest week of batches is the holdout set: models are trained on earlier batches so that their predictions
can be compared with actual outcomes. Fitted models are stored under ``spark.checkpoint.dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.analytics.customers import compute_rfm_metrics
from orderlake.learning.anomalies import AnomalyModel, enrich_with_dimensions
from orderlake.learning.cancellation import CancellationModel
from orderlake.learning.categories import compute_holdout_accuracy, predict_categories
from orderlake.learning.churn import (
    ChurnModel,
    aggregate_daily_activity,
    with_churn_label,
)
from orderlake.learning.forecasts import forecast_customer_value, forecast_demand
from orderlake.learning.recommendations import recommend_products
from orderlake.learning.rule_suggestions import suggest_checks
from orderlake.learning.segments import SegmentModel
from orderlake.plans.lake import Lake
from orderlake.plans.star import LandingStar
from orderlake.schemas import DIMENSION_TABLES, DIMENSIONS, FACT_TABLE, fact_schema
from orderlake.session import materialize, new_workspace, stage

log = logging.getLogger(__name__)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    star = LandingStar(spark, sf_dir)
    model = SegmentModel(spark, new_workspace(spark, "segment-model"))
    rfm_df = materialize(compute_rfm_metrics(star.sales(), star.last_day()))
    model.fit(rfm_df)
    return model.assign(rfm_df)


def churn_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual label, where churn means no completed order next week."""
    star = LandingStar(spark, sf_dir)
    model = ChurnModel(spark, new_workspace(spark, "churn-model"))
    activity_df = aggregate_daily_activity(star.orders())
    cutoff_date = star.cut_day()
    model.fit(activity_df, cutoff_date)
    scored_df = with_churn_label(
        model.score(activity_df, cutoff_date), activity_df, cutoff_date
    )
    return scored_df.select("customer_id", "churned", "churn_probability")


def cancellation_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the cancellation probability of each new order, including orders with an unknown status."""
    star = LandingStar(spark, sf_dir)
    model = CancellationModel(spark, new_workspace(spark, "cancellation-model"))
    facts_df = star.enrich(star.unique_orders(newest=False), *DIMENSIONS)
    cutoff_date = star.cut_day()
    facts_df = materialize(
        facts_df.drop("order_date", "line_total", "product_name", "customer_name")
    )
    model.fit(facts_df, cutoff_date)
    scored_df = model.score(facts_df.filter(F.col("batch_date") > cutoff_date))
    return scored_df.select("order_id", "batch_date", "status", "cancel_probability")


def product_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's forecast and actual daily units for the next week.

    ``baseline_units`` is the seasonal naive forecast: units sold on the same weekday of the previous week.
    """
    star = LandingStar(spark, sf_dir)
    return forecast_demand(star.sales(), star.cut_day())


def customer_value_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's revenue to date, with forecast and actual revenue for the next week.

    ``baseline_revenue`` is the naive forecast: the customer's revenue in the previous week.
    """
    star = LandingStar(spark, sf_dir)
    return forecast_customer_value(star.sales(), star.cut_day())


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a staged table of the top ten products each customer has not yet purchased."""
    star = LandingStar(spark, sf_dir)
    return stage(
        recommend_products(star.sales().filter(F.col("batch_date") <= star.cut_day())),
        "recommendations",
    )


def product_category_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict categories from product names so that uncategorised products can be included in the marts."""
    products_df = materialize(
        LandingStar(spark, sf_dir).members("products", newest=True)
    )
    predictions_df = materialize(predict_categories(products_df))
    log.info(
        "held-out accuracy of predicted categories: %s",
        compute_holdout_accuracy(predictions_df),
    )
    return predictions_df


def order_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each new order's deviation from its product and customer baselines, and report the main reason.

    The score is in standard deviations; orders scoring 4 or more are flagged for review.
    """
    star = LandingStar(spark, sf_dir)
    model = AnomalyModel(spark, new_workspace(spark, "anomaly-model"))
    orders_df = enrich_with_dimensions(
        star.orders(), {name: star.dimension(name) for name in DIMENSIONS}
    )
    is_training = F.col("batch_date") <= star.cut_day()
    model.fit(orders_df.filter(is_training))
    return model.score(orders_df.filter(~is_training)).select(
        "batch_date",
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "list_price",
        "anomaly_score",
        "reason",
        "flagged",
    )
