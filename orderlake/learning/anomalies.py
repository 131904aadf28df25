"""Anomaly detection for orders, based on per-product and per-customer profiles."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import zero_if_null
from orderlake.learning.models import load_parameters
from orderlake.operators.joins import lookup_join, lookup_join_by_batch
from orderlake.session import materialize
from orderlake.sources.releases import ReleasedTable

# These values vary multiplicatively, so each is compared with its baseline on a log scale.
FEATURE_EXPRESSIONS = {
    "markup": "log(try_divide(unit_price, list_price))",
    "price": "log(unit_price)",
    "quantity": "log(quantity)",
    "value": "log(line_total)",
}
# Features scored against each profile type.
PROFILE_FEATURES = {
    "product": ("markup", "price", "quantity"),
    "customer": ("quantity", "value"),
}
# Events are scored by their rarity in the training data.
EVENT_CONDITIONS = {
    "price_not_positive": "(unit_price <= 0) IS TRUE",
    "price_missing": "unit_price IS NULL",
    "customer_not_listed": "listed IS NULL",
    "dated_ahead": "(date(order_ts) > batch_date) IS TRUE",
    "over_a_month_late": "(datediff(batch_date, date(order_ts)) > 31) IS TRUE",
}
# Weight of the global prior, in orders. Smoothing keeps a short history from defining the baseline.
PRIOR_ORDERS = 2
# Standard deviation floor, so differences of about 10% are never anomalous, even for a low-variance profile.
MIN_STDDEV = 0.1


def enrich_with_dimensions(
    orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``list_price`` from the batch's product snapshot, and ``listed`` if its customer snapshot has a match."""
    prices_df = dimensions["products"].selectExpr(
        "batch_date", "product_id", "unit_price AS list_price"
    )
    customers_df = dimensions["customers"].selectExpr(
        "batch_date", "customer_id", "true AS listed"
    )
    return lookup_join_by_batch(
        lookup_join_by_batch(orders, prices_df, "product_id"),
        customers_df,
        "customer_id",
    )


class AnomalyModel:
    """Persisted baseline profiles of orders. ``fit`` and ``score`` expect the output of ``enrich_with_dimensions``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.profiles = ReleasedTable(spark, path, partition_by="profile")

    def fit(self, orders: DataFrame) -> None:
        """Compute and publish each feature's mean and variance per product, per customer and globally."""
        features_df = materialize(
            orders.selectExpr(
                *[f"{entity}_id" for entity in PROFILE_FEATURES],
                *[
                    f"{expression} AS {name}"
                    for name, expression in (
                        FEATURE_EXPRESSIONS | EVENT_CONDITIONS
                    ).items()
                ],
            )
        )
        moments = [
            F.expr(
                f"struct(count({name}) AS orders, avg({name}) AS mean, var_pop({name}) AS variance) AS {name}"
            )
            for name in FEATURE_EXPRESSIONS
        ]
        event_rates = [
            F.expr(f"(count_if({name}) + 1) / (count(*) + 2) AS {name}")
            for name in EVENT_CONDITIONS
        ]
        global_stats = (
            features_df.agg(*moments, *event_rates).first().asDict(recursive=True)
        )
        profile_keys = F.posexplode(
            F.array(*[f"{entity}_id" for entity in PROFILE_FEATURES])
        ).alias("profile", "id")
        profiles_df = (
            features_df.select("*", profile_keys).groupBy("profile", "id").agg(*moments)
        )
        self.profiles.publish(
            self.profiles.stage(
                profiles_df, self.profiles.latest().slots, **global_stats
            )
        )

    def score(self, orders: DataFrame, threshold: float = 4.0) -> DataFrame:
        """Add ``anomaly_score``, its ``reason``, and ``flagged``, which is true if the score reaches the threshold.

        The score is the order's largest deviation from the baseline, in standard deviations.
        """
        global_stats = load_parameters(self.profiles.folder)
        profiles_df = self.profiles.read()
        signals = {
            name: F.when(
                F.expr(condition), math.sqrt(-2 * math.log(global_stats[name]))
            )
            for name, condition in EVENT_CONDITIONS.items()
        }
        scored_df = orders
        for index, (entity, features) in enumerate(PROFILE_FEATURES.items()):
            entity_stats_df = profiles_df.filter(F.col("profile") == index).select(
                "id", F.struct(*features)
            )
            scored_df = lookup_join(
                scored_df,
                entity_stats_df.toDF(f"{entity}_id", entity),
                [f"{entity}_id"],
            )
            for name in features:
                signals[f"{name}_for_{entity}"] = _smoothed_z_score(
                    F.expr(FEATURE_EXPRESSIONS[name]),
                    F.col(entity)[name],
                    global_stats[name],
                )
        # Prefer the list price as the baseline: against historical prices, every price change would look anomalous.
        signals["price_for_product"] = F.when(
            F.isnull("list_price"), signals["price_for_product"]
        )
        max_signal = F.greatest(
            *[
                F.struct(
                    zero_if_null(signal).alias("anomaly_score"),
                    F.lit(name).alias("reason"),
                )
                for name, signal in signals.items()
            ]
        )
        return (
            scored_df.withColumn("worst", max_signal)
            .select(*orders.columns, "worst.*")
            .withColumn("flagged", F.col("anomaly_score") >= threshold)
        )


def _smoothed_z_score(
    value: Column, entity_stats: Column, global_stats: Mapping[str, float | None]
) -> Column:
    """Return the absolute z-score, with the entity's mean and variance shrunk toward the global ones."""
    weight = zero_if_null(
        entity_stats["orders"] / (entity_stats["orders"] + PRIOR_ORDERS)
    )
    mean = (
        weight * zero_if_null(entity_stats["mean"])
        + (1 - weight) * global_stats["mean"]
    )
    variance = (
        weight * zero_if_null(entity_stats["variance"])
        + (1 - weight) * global_stats["variance"]
    )
    return F.abs(value - mean) / F.sqrt(variance + MIN_STDDEV**2)
