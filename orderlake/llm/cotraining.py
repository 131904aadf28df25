"""Semi-supervised document classification using co-training.

One classifier uses document text and the other uses page metadata. Both are first trained on the labelled documents.
In each round they score the full unlabelled corpus, and each supplies its confident predictions to the other as
pseudo-labels. Both are calibrated on ground-truth labels before every round, so a view with no signal for a target
makes no confident predictions for it. The final score combines their log odds. See Blum and Mitchell, "Combining
Labeled and Unlabeled Data with Co-Training" (1998).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.document_views import (
    VIEWS,
    Lexicons,
    Scaling,
    extract_view_features,
    select_discriminative_stems,
    get_view_dimensions,
)
from orderlake.llm.logistic import fit_calibrated, predict_log_odds, prior_log_odds
from orderlake.operators.dedupe import keep_first
from orderlake.session import stage

L2_PENALTY = 0.3

_METADATA_COLUMNS = ("source", "lang", "n_chars")


@dataclass(frozen=True)
class CoTrainedClassifier:
    """A fitted model with calibrated ``weights`` (one column per target) and a ``pseudo_labels`` count per view."""

    targets: Sequence[str]
    lexicons: Lexicons
    scalings: Mapping[str, Scaling]
    weights: Mapping[str, np.ndarray]
    priors: Sequence[float]
    pseudo_labels: Mapping[str, int]

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each input row as ``doc``, with a struct of ``score``, ``text_score`` and ``page_score`` per target.

        Scores are positive-class probabilities. Text is never truncated, and null text is treated as empty.
        A null source or language is its own category, and a null size is 0. Rows are scored independently without a
        shuffle, regardless of their IDs and other columns. Empty input returns no rows.
        """
        # Chain the two UDFs directly so that they share one Python worker.
        log_odds = _log_odds_column(
            self.scalings, self.weights, extract_view_features(self.lexicons)
        )
        score_cols = []
        for target_idx, (target, prior) in enumerate(
            zip(self.targets, self.priors, strict=True)
        ):
            text_logit, page_logit = (F.col("odds")[view][target_idx] for view in VIEWS)
            # Both views' log odds include the prior, so subtract it once to avoid double counting.
            logits = {
                "score": text_logit + page_logit - prior,
                "text_score": text_logit,
                "page_score": page_logit,
            }
            probabilities = [
                (1 / (1 + F.exp(-logit))).alias(name) for name, logit in logits.items()
            ]
            score_cols.append(F.struct(*probabilities).alias(target))
        return docs_df.select(
            F.struct("*").alias("doc"), log_odds.alias("odds")
        ).select("doc", *score_cols)


def co_train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    targets: Sequence[str] = ("quality",),
    max_labels: int = 10_000,
    n_rounds: int = 3,
    samples_per_round: int = 200,
    min_confidence: float = 0.95,
) -> CoTrainedClassifier:
    """Train a classifier for the binary ``targets`` columns of ``labels_df``, joined to ``docs_df`` on ``doc_id``.

    At most ``max_labels`` labelled documents are used, sampled by hash. Each of the ``n_rounds`` searches the remaining
    documents for those where one view reaches ``min_confidence`` and the other does not reach it for the opposite
    class. About ``samples_per_round`` per view, target and class become pseudo-labels. Training is deterministic.

    Null labels, null IDs and labels with no matching document are ignored. Duplicate labels are resolved by majority
    vote, with ties left unlabelled, and labelled documents are deduplicated by ID. A target with no labels scores 0.5
    for every document.
    """
    labelled_df = _sample_labelled_docs(docs_df, labels_df, targets, max_labels)
    lexicons = select_discriminative_stems(labelled_df, len(targets))
    view_features = extract_view_features(lexicons)
    labelled_table = (
        labelled_df.select("*", view_features)
        .select("doc_id", "labels", "views.*")
        .toArrow()
        .sort_by("doc_id")
    )
    scalings = {
        view: Scaling.fitted(labelled_table[view], n_features)
        for view, n_features in get_view_dimensions(lexicons).items()
    }
    training_sets = _TrainingSets(labelled_table, scalings, len(targets))

    # Safe to broadcast: the sample has at most max_labels IDs.
    unlabelled_df = docs_df.join(
        F.broadcast(labelled_df.select("doc_id")), "doc_id", "anti"
    )
    pool_df = stage(
        unlabelled_df.select(view_features).select("views.*").distinct(),
        "unlabelled-views",
    )
    for round_idx in range(n_rounds):
        scored_df = pool_df.withColumn(
            "odds",
            _log_odds_column(scalings, training_sets.weights(), F.struct(*VIEWS)),
        )
        training_sets.add(
            _sample_pseudo_labels(
                scored_df,
                len(targets),
                min_confidence,
                samples_per_round,
                seed=round_idx,
            )
        )
    weights = training_sets.weights()
    return CoTrainedClassifier(
        targets,
        lexicons,
        scalings,
        weights,
        training_sets.priors(),
        training_sets.pseudo_labels(),
    )


class _TrainingSets:
    """Training examples per view and target: ground-truth labels first, then pseudo-labels from the other view."""

    def __init__(
        self, known: pa.Table, scalings: Mapping[str, Scaling], n_targets: int
    ) -> None:
        labels = np.array(known["labels"].to_pylist(), float).reshape(-1, n_targets).T
        self._scalings = scalings
        self._features = {view: scalings[view](known[view]) for view in VIEWS}
        self._truth = [
            (~np.isnan(column), column[~np.isnan(column)]) for column in labels
        ]
        self._given: dict[tuple[str, int], dict[bytes, int]] = {
            key: {} for key in product(VIEWS, range(n_targets))
        }

    def add(self, predictions: pa.Table) -> None:
        for (view, target), pseudo_labels in self._given.items():
            subset = predictions.filter(
                (pc.field("pupil") == view) & (pc.field("target") == target)
            )
            pseudo_labels.update(
                sorted(
                    zip(
                        subset["example"].to_pylist(),
                        subset["label"].to_pylist(),
                        strict=True,
                    )
                )
            )

    def weights(self) -> dict[str, np.ndarray]:
        targets = range(len(self._truth))
        return {
            view: np.column_stack([self._fit(view, target) for target in targets])
            for view in VIEWS
        }

    def priors(self) -> list[float]:
        return [prior_log_odds(labels) for _, labels in self._truth]

    def pseudo_labels(self) -> dict[str, int]:
        return {
            view: sum(
                len(self._given[view, target]) for target in range(len(self._truth))
            )
            for view in VIEWS
        }

    def _fit(self, view: str, target: int) -> np.ndarray:
        (labelled_mask, true_labels), pseudo_labels = (
            self._truth[target],
            self._given[view, target],
        )
        features = np.vstack(
            [
                self._features[view][labelled_mask],
                self._scalings[view](pa.array(list(pseudo_labels), pa.binary())),
            ]
        )
        labels = np.append(true_labels, list(pseudo_labels.values()))
        return fit_calibrated(features, labels, len(true_labels), L2_PENALTY)


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, targets: Sequence[str], max_labels: int
) -> DataFrame:
    """Sample at most ``max_labels`` documents, each with a ``labels`` array that may contain nulls."""
    majority_votes = [
        F.round(F.nullif(F.avg(F.col(target).cast("double")), F.lit(0.5)))
        for target in targets
    ]
    resolved_df = (
        labels_df.groupBy("doc_id")
        .agg(F.array(*majority_votes).alias("labels"))
        .filter("exists(labels, x -> x IS NOT NULL)")
    )
    matched_df = stage(
        resolved_df.join(docs_df.select("doc_id").distinct(), "doc_id", "semi"),
        "labels",
    )
    # Downsample first so that each partition does not send max_labels rows to the single task that applies the limit.
    sample_key = _hash_to_uniform(F.col("doc_id"))
    downsampled_df = matched_df.filter(
        sample_key * matched_df.count() < 2 * max_labels + 100
    )
    sample_df = F.broadcast(
        downsampled_df.orderBy(sample_key, "doc_id").limit(max_labels)
    )
    labelled_df = docs_df.select("doc_id", "text", *_METADATA_COLUMNS).join(
        sample_df, "doc_id"
    )
    return stage(
        keep_first(labelled_df, ["doc_id"], ["text", *_METADATA_COLUMNS]), "labelled"
    )


def _log_odds_column(
    scalings: Mapping[str, Scaling],
    weights: Mapping[str, np.ndarray],
    view_features: Column,
) -> Column:
    """Return a struct column with an array of per-target log odds for each view."""

    def predict_batch(batch: pa.Array) -> pa.Array:
        log_odds = [
            predict_log_odds(scalings[view](batch.field(view)), weights[view])
            for view in VIEWS
        ]
        list_arrays = [
            pa.ListArray.from_arrays(
                np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
            )
            for matrix in log_odds
        ]
        return pa.StructArray.from_arrays(list_arrays, VIEWS)

    return F.arrow_udf(
        predict_batch, ", ".join(f"{view} array<double>" for view in VIEWS)
    )(view_features)


def _sample_pseudo_labels(
    scored_df: DataFrame,
    n_targets: int,
    min_confidence: float,
    samples_per_stratum: int,
    seed: int,
) -> pa.Table:
    """Return a stratified sample of confident predictions.

    Each row has the student view (``pupil``), that view's features (``example``), the ``target`` and the ``label``.
    """
    logit_threshold = math.log(min_confidence / (1 - min_confidence))
    candidates = []
    for (teacher, student), target in product([VIEWS, VIEWS[::-1]], range(n_targets)):
        teacher_logit = F.col("odds")[teacher][target]
        student_logit = F.col("odds")[student][target]
        label = (teacher_logit > 0).cast("int").alias("label")
        candidate = F.struct(
            F.lit(student).alias("pupil"), F.lit(target).alias("target"), label
        )
        candidates.append(
            F.when(
                (F.abs(teacher_logit) >= logit_threshold)
                & (F.signum(teacher_logit) * student_logit > -logit_threshold),
                candidate,
            )
        )
    candidates_df = scored_df.select(
        *VIEWS, F.inline(F.array_compact(F.array(*candidates)))
    )

    stratum = F.concat_ws("/", "pupil", "target", "label")
    stratum_size = F.lit(None).cast("long")
    for name, count in candidates_df.groupBy(stratum).count().collect():
        stratum_size = F.when(stratum == name, count).otherwise(stratum_size)
    sample_df = candidates_df.filter(
        _hash_to_uniform(F.lit(seed), stratum, *VIEWS) * stratum_size
        < samples_per_stratum
    )
    example = F.when(F.col("pupil") == VIEWS[0], F.col(VIEWS[0])).otherwise(
        F.col(VIEWS[1])
    )
    return sample_df.select(
        "pupil", "target", "label", example.alias("example")
    ).toArrow()


def _hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
