"""Customer segmentation using k-means on standardised log recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.learning.models import load_parameters, save_parameters
from orderlake.session import map_concurrently
from orderlake.sources.files import Folder

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


class SegmentModel:
    """A k-means segmentation model that persists its scaling parameters and centroids."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def fit(self, rfm_df: DataFrame, n_segments: int = 5, n_restarts: int = 3) -> None:
        """Fit on one row per customer, keeping the best of several runs as k-means can reach a poor local optimum."""
        log_features = [_log_transform(name) for name in RFM_COLUMNS]
        row_count, means, stddevs = rfm_df.agg(
            F.count("*"),
            F.array(*map(F.avg, log_features)),
            F.array(*map(F.stddev_pop, log_features)),
        ).first()
        scaling = [
            (mean or 0.0, stddev or 0.0)
            for mean, stddev in zip(means, stddevs, strict=True)
        ]
        centroids = [[0.0] * len(RFM_COLUMNS)]
        if row_count:
            features_df = rfm_df.select(
                array_to_vector(F.array(*_standardize_features(scaling))).alias(
                    "features"
                )
            )
            models = map_concurrently(
                rfm_df.sparkSession,
                lambda seed: KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.005).fit(
                    features_df
                ),
                range(n_restarts),
            )
            best_model = min(models, key=lambda model: model.summary.trainingCost)
            centroids = sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
        save_parameters(self.folder, scaling=scaling, centres=centroids)

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid. Segment 0 purchased most recently."""
        params = load_parameters(self.folder)
        features = _standardize_features(params["scaling"])
        distances = F.array(
            *[
                sum(
                    (feature - coordinate) ** 2
                    for feature, coordinate in zip(features, centroid, strict=True)
                )
                for centroid in params["centres"]
            ]
        )
        nearest_index = F.expr(
            "int(array_position(_distances, array_min(_distances)) - 1)"
        )
        return (
            rfm_df.withColumn("_distances", distances)
            .withColumn("segment", nearest_index)
            .drop("_distances")
        )


def _log_transform(col_name: str) -> Column:
    return F.expr(f"log1p(greatest(double({col_name}), 0))")


def _standardize_features(scaling: list[tuple[float, float]]) -> list[Column]:
    return [
        (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(RFM_COLUMNS, scaling, strict=True)
    ]
