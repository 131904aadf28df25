"""Logistic regression and probability calibration on a bounded sample."""

import numpy as np

NUM_FOLDS = 4


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic (sigmoid) function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def predict_log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the predicted log odds for each row. The last weight is the intercept."""
    return features @ weights[:-1] + weights[-1]


def fit(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights by Newton's method, halving any step that increases the loss. Empty input returns all zeros."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 0.01)

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = probability(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + penalty * weights
        weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 0.01:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, n_true: int, ridge: float
) -> np.ndarray:
    """Fit weights and calibrate them on the first ``n_true`` rows; the remaining rows are pseudo-labelled.

    Platt scaling is fitted on the out-of-fold scores of those first rows and applied to the average of the fold
    models. See Platt, "Probabilistic Outputs for Support Vector Machines" (1999).
    """
    oof_scores = np.zeros(len(labels))
    fold_weights = []
    for fold in range(NUM_FOLDS):
        holdout_mask = np.arange(len(labels)) % NUM_FOLDS == fold
        fold_weights.append(fit(features[~holdout_mask], labels[~holdout_mask], ridge))
        oof_scores[holdout_mask] = predict_log_odds(
            features[holdout_mask], fold_weights[-1]
        )
    n_positives = labels[:n_true].sum()
    smoothed_labels = np.where(
        labels[:n_true] == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (n_true - n_positives + 2),
    )
    slope, intercept = fit(oof_scores[:n_true, None], smoothed_labels, ridge=1.0)
    if slope < 0:
        # A view that performs worse than chance has no signal, so use the prior rather than inverting its predictions.
        slope = 0.0
        intercept = prior_log_odds(labels[:n_true])
    weights = slope * np.mean(fold_weights, axis=0)
    weights[-1] += intercept
    return weights


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of a positive label, with Laplace smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
