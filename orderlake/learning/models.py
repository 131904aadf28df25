"""Versioned JSON storage for model parameters, and a logistic model that scores with a native column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize
from orderlake.sources.files import Folder
from orderlake.sources.releases import Release


def save_parameters(folder: Folder, **parameters: Any) -> None:
    """Publish a model's parameters as its next version."""
    Release.latest(folder).followed_by((), **parameters).publish(folder)


def load_parameters(folder: Folder) -> dict[str, Any]:
    """Load the parameters of the latest model version."""
    release = Release.latest(folder)
    if not release.number:
        raise FileNotFoundError(f"no model has been fitted in {folder.path}")
    return release.notes


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model over named numeric feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Self:
        """Fit with MLlib, falling back to an intercept-only model of the smoothed log odds if a class is missing."""
        train_df = materialize(
            train_df.select(
                *feature_cols, F.col(label_col).cast("double").alias("label")
            )
        )
        class_counts = dict(train_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return cls(
                math.log(
                    (class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)
                ),
                {},
            )
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(
            regParam=1 / sum(class_counts.values()), maxIter=30, tol=1e-5
        ).fit(assembled_df)
        return cls(
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients), strict=True)),
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))
