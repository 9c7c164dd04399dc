"""Logistic regression with log-odds calibrated on held-out examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_FOLDS = 5
_NEWTON_STEPS = 50


class Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray

    def plus(self, other: Examples) -> Examples:
        return Examples(*map(np.concatenate, zip(self, other)))

    def only(self, mask: np.ndarray) -> Examples:
        return Examples(self.features[mask], self.labels[mask])


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, features_col: str) -> Column:
        terms = F.zip_with(
            features_col, F.lit(self.weights), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(float(self.bias)), lambda acc, term: acc + term)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds of the positive class, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_calibrated(
    labelled: Examples, pseudo_labelled: Examples, ridge: float
) -> LinearModel:
    """Fit on both sets, then apply Platt scaling using out-of-fold scores for the labelled set.

    The model falls back to the prior if the features are uninformative about the true labels or
    the labelled set is missing a class.
    """
    features, labels = labelled
    prior_model = LinearModel(np.zeros(features.shape[1]), prior_log_odds(labels))
    num_positive = labels.sum()
    if num_positive in (0, len(labels)):
        return prior_model
    oof_scores = np.zeros(len(labels))
    folds = labels.argsort(kind="stable").argsort() % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        model = _fit(labelled.only(folds != fold).plus(pseudo_labelled), ridge)
        oof_scores[folds == fold] = features[folds == fold] @ model.weights + model.bias
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    (slope,), intercept = _fit(Examples(oof_scores[:, None], targets), ridge=0.01)
    model = _fit(labelled.plus(pseudo_labelled), ridge)
    return (
        LinearModel(slope * model.weights, slope * model.bias + intercept)
        if slope > 0
        else prior_model
    )


def _fit(examples: Examples, ridge: float) -> LinearModel:
    """Minimize cross-entropy plus the L2 penalty `ridge` * ||w||^2 / 2 using Newton's method."""
    x = np.column_stack([examples.features, np.ones(len(examples.labels))])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(x @ weights / 2)) / 2
        hessian = (x.T * (probs * (1 - probs))) @ x + np.diag(penalty)
        step = np.linalg.solve(
            hessian, x.T @ (probs - examples.labels) + penalty * weights
        )
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return LinearModel(weights[:-1], weights[-1])
