"""Weak supervision: learn from counts of distinct noisy vote patterns, without ground truth."""

from __future__ import annotations

import numpy as np

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# Keep accuracies above chance and below 1, and stop any group from collapsing to a single class.
_ACCURACY_RANGE = (0.55, 0.99)
_SHARE_RANGE = (0.2, 0.8)
_MAX_STEPS, _TOLERANCE = 200, 1e-9


def logit(prob: np.ndarray) -> np.ndarray:
    return np.log(prob / (1 - prob))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def estimate_labels(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and each pattern's positive probability (Dawid and Skene, 1979).

    `votes` is a [pattern, labeler] matrix of 1, -1 or 0, and `counts` gives the items per pattern.
    Each of the `groups` has its own class prior. Expectation-maximization alternates between
    updating the posteriors and updating the accuracies and priors. A pattern with no positive vote
    is labelled negative.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    class_prior = np.full(len(votes), 0.5)
    has_positive_vote = (votes > 0).any(axis=1)
    posterior = np.zeros(len(votes))
    for _ in range(_MAX_STEPS):
        previous, posterior = posterior, has_positive_vote * sigmoid(
            logit(class_prior) + votes @ logit(accuracy)
        )
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracy = (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        n_positive, n_items = (
            np.bincount(groups, counts * weight)
            for weight in (posterior, has_positive_vote)
        )
        class_prior = ((n_positive + 1) / (n_items + 2))[groups].clip(*_SHARE_RANGE)
        accuracy = accuracy.clip(*_ACCURACY_RANGE)
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return accuracy, posterior


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + ridge * weights
        hessian = features.T @ (
            features * (counts * predicted * (1 - predicted))[:, None]
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
