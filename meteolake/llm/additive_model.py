"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

The log-odds are an intercept plus one value per term. Each term is a lookup table over the bins of
one or two features, learned by cyclic gradient boosting of shallow trees.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from meteolake.llm.weak_supervision import logit, sigmoid

_RIDGE = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. A low learning rate makes the fit insensitive to feature order."""

    n_bins: int = 64
    n_leaves: int = 3
    n_rounds: int = 80
    n_pairs: int = 6
    n_pair_bins: int = 16
    n_pair_rounds: int = 40
    learning_rate: float = 0.1


class Term:
    """A lookup `table` with one axis per feature in `features`, binned by the upper `edges`."""

    def __init__(self, features: tuple[int, ...], all_edges: list[np.ndarray]):
        self.features = features
        self.edges = [all_edges[feature] for feature in features]
        self.table = np.zeros([len(edges) + 1 for edges in self.edges])

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, values[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def chance(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of `values`."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return sigmoid(log_odds)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles and in the widest gaps, midway between observed values."""
    distinct, counts = np.unique(column, return_counts=True)
    quantile_idx = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins) * len(column) / n_bins
    )
    splits = np.union1d(
        quantile_idx, np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
    )
    splits = splits[splits < len(distinct) - 1]
    return (distinct[splits] + distinct[splits + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's loss reduction from its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _interval_leaves(sums: np.ndarray, n_leaves: int) -> list[tuple[slice, ...]]:
    """Greedily grow a tree on one feature and return its leaves as bin ranges."""
    cumsums = np.cumsum(np.pad(sums, ((0, 0), (1, 0))), axis=1)
    bounds, splits = np.array([0, sums.shape[1]]), np.arange(1, sums.shape[1])
    for _ in range(min(n_leaves, sums.shape[1]) - 1):
        leaf = np.searchsorted(bounds, splits)
        start, mid, end = (
            cumsums[:, bounds[leaf - 1]],
            cumsums[:, splits],
            cumsums[:, bounds[leaf]],
        )
        gains = (
            _leaf_gain(mid - start) + _leaf_gain(end - mid) - _leaf_gain(end - start)
        )
        bounds = np.union1d(bounds, [splits[gains.argmax()]])
    return [(slice(start, end),) for start, end in pairwise(bounds)]


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features just after each cell of a pair's table."""
    low = sums.cumsum(axis=1).cumsum(axis=2)
    rows = low[:, :, -1:]
    columns = low[:, -1:, :]
    total = low[:, -1:, -1:]
    return sum(
        map(_leaf_gain, (low, rows - low, columns - low, total - rows - columns + low))
    )


def _quadrant_leaves(sums: np.ndarray) -> list[tuple[slice, ...]]:
    gains = _quadrant_gains(sums)
    rows, columns = (
        (slice(split + 1), slice(split + 1, None))
        for split in np.unravel_index(gains.argmax(), gains.shape)
    )
    return [(row, column) for row in rows for column in columns]


class _Booster:
    def __init__(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        params: BoostingParams,
    ):
        self._values = values
        self._labels = labels
        self._plan = params
        self._log_odds = np.full(len(labels), intercept)

    def _sums(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the negative gradients and the Hessians of the log loss in each cell of `term`."""
        probs = sigmoid(self._log_odds)
        derivatives = self._labels - probs, probs * (1 - probs)
        sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
        return np.reshape(sums, (2, *term.table.shape))

    def strength(self, pair: Term) -> float:
        return _quadrant_gains(self._sums(pair, pair.cells(self._values))).max()

    def cycle(self, terms: list[Term], n_rounds: int) -> None:
        """Run `n_rounds` of cyclic boosting, adding one shallow tree to each term per round."""
        for term, cells in [
            (term, term.cells(self._values)) for term in terms
        ] * n_rounds:
            sums = self._sums(term, cells)
            step = np.zeros_like(term.table)
            if len(term.features) == 1:
                leaves = _interval_leaves(sums, self._plan.n_leaves)
            else:
                leaves = _quadrant_leaves(sums)
            for leaf in leaves:
                step[leaf] = sums[0][leaf].sum() / (sums[1][leaf].sum() + _RIDGE)
            term.table += self._plan.learning_rate * step
            self._log_odds += self._plan.learning_rate * step.ravel()[cells]


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to `values` [row, feature] and binary labels. With no rows, it predicts 0.5.

    Main effects are fitted first, then the pairwise interactions that best explain the residuals.
    """
    intercept = float(logit((labels.sum() + 1) / (len(labels) + 2)))
    booster = _Booster(values, labels, intercept, params)
    features = range(values.shape[1])
    main_edges = [_bin_edges(column, params.n_bins) for column in values.T]
    main_effects = [Term((feature,), main_edges) for feature in features]
    booster.cycle(main_effects, params.n_rounds)
    pair_edges = [_bin_edges(column, params.n_pair_bins) for column in values.T]
    interactions = [Term(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(interactions, key=booster.strength, reverse=True)[
        : params.n_pairs
    ]
    booster.cycle(interactions, params.n_pair_rounds)
    return AdditiveModel(intercept, main_effects + interactions)
