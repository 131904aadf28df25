"""Predict the probability that an order is cancelled rather than completed."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.learning.models import LogisticModel, load_parameters
from orderlake.operators.joins import broadcast_if_small, lookup_join
from orderlake.schemas import CANCELLED, COMPLETED
from orderlake.session import materialize
from orderlake.sources.releases import ReleasedTable

# These columns are target-encoded using each value's historical log odds of cancellation.
TARGET_ENCODED_COLUMNS = ("customer_id", "product_id", "category", "city")
# Weight of the global prior, in orders. Smoothing limits the influence of values with few orders.
PRIOR_ORDERS = 10
NUM_FOLDS = 5
NIGHT_END_HOUR = 6

_FEATURES = [
    "log_price",
    "log_quantity",
    "at_night",
    *(f"{name}_odds" for name in TARGET_ENCODED_COLUMNS),
]


class CancellationModel:
    """A logistic regression model and its target encodings, published together as one release."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.records = ReleasedTable(spark, path, partition_by="tracked")

    def fit(self, unique_facts_df: DataFrame, as_of: date) -> None:
        """Train on all completed and cancelled orders delivered by ``as_of``.

        Folds are assigned by batch date and target encodings are computed out-of-fold, which prevents target leakage
        from an order's own outcome or its checkout's. ``unique_facts_df`` is scanned three times, so pass a
        materialized table.
        """
        is_labeled = F.col("status").isin(COMPLETED, CANCELLED) & (
            F.col("batch_date") <= as_of
        )
        labeled_df = unique_facts_df.filter(is_labeled).withColumns(
            {
                "cancelled": F.col("status") == CANCELLED,
                "fold": F.pmod(F.unix_date("batch_date"), F.lit(NUM_FOLDS)),
            }
        )
        global_stats = (
            labeled_df.selectExpr(
                "(count_if(cancelled) + 1) / (count(*) + 2) AS share",
                "coalesce(avg(log(unit_price)), 0) AS log_price",
            )
            .first()
            .asDict()
        )

        counts_df = materialize(
            labeled_df.select(
                "cancelled",
                "fold",
                F.posexplode(F.array(*TARGET_ENCODED_COLUMNS)).alias(
                    "tracked", "value"
                ),
            )
            .groupBy("tracked", "value", "fold")
            .agg(
                F.count("*").alias("orders"),
                F.count_if("cancelled").alias("cancellations"),
            )
        )
        oof_counts_df = counts_df.withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
        )
        oof_encodings_df = broadcast_if_small(
            _compute_target_encodings(oof_counts_df, global_stats["share"], "fold")
        )
        training_df = _with_features(
            labeled_df, oof_encodings_df, global_stats["log_price"], "fold"
        )
        model = LogisticModel.fit(training_df, _FEATURES, "cancelled")

        encodings_df = _compute_target_encodings(counts_df, global_stats["share"])
        staged = self.records.stage(
            encodings_df,
            self.records.latest().slots,
            model=asdict(model),
            typical=global_stats,
        )
        self.records.publish(staged)

    def score(self, facts_df: DataFrame) -> DataFrame:
        """Add ``cancel_probability``. Unseen and null attributes fall back to the global average."""
        params = load_parameters(self.records.folder)
        features_df = _with_features(
            facts_df, self.records.read(), params["typical"]["log_price"]
        )
        probability = LogisticModel(**params["model"]).probability()
        return features_df.select(
            *facts_df.columns, probability.alias("cancel_probability")
        )


def _compute_target_encodings(
    counts_df: DataFrame, base_rate: float, *extra_keys: str
) -> DataFrame:
    """Compute each value's smoothed log odds of cancellation, relative to the base rate."""
    rate = (F.sum("cancellations") + PRIOR_ORDERS * base_rate) / (
        F.sum("orders") + PRIOR_ORDERS
    )
    log_odds_ratio = F.log(rate / (1 - rate) * ((1 - base_rate) / base_rate))
    return counts_df.groupBy("tracked", "value", *extra_keys).agg(
        log_odds_ratio.alias("odds")
    )


def _with_features(
    facts_df: DataFrame,
    encodings_df: DataFrame,
    mean_log_price: float,
    *extra_keys: str,
) -> DataFrame:
    for index, name in enumerate(TARGET_ENCODED_COLUMNS):
        lookup_df = (
            encodings_df.filter(F.col("tracked") == index)
            .select(*extra_keys, "value", "odds")
            .toDF(*extra_keys, name, f"{name}_odds")
        )
        facts_df = lookup_join(facts_df, lookup_df, [*extra_keys, name])
    derived_features = {
        "log_price": F.coalesce(F.log("unit_price"), F.lit(mean_log_price)),
        "log_quantity": F.log("quantity"),
        "at_night": (F.hour("order_ts") < NIGHT_END_HOUR).cast("double"),
    }
    return facts_df.withColumns(derived_features).fillna(0, _FEATURES)
