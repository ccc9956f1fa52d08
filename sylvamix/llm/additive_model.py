"""A generalised additive classifier that computes log-odds as a sum of lookup table entries.

Each feature has a table over its bins, and selected feature pairs have one over a coarser grid.
The tables are trained by cyclic gradient boosting: each in turn is updated with a shallow tree
fitted to the histogram of the current residuals and scaled by the learning rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 256
PAIR_BINS = 16
TREE_DEPTH = 2
# L2 penalty added to each leaf's Hessian sum, to shrink updates from leaves with few samples.
LEAF_REGULARIZATION = 5.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: boosting rounds per term, learning rate and number of interaction terms."""

    n_cycles: int = 40
    learning_rate: float = 0.05
    n_pairs: int = 6


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature. Bins include their lower edge."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        """Create a zero-initialised term, given the bin `edges` of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            bin_edges.searchsorted(samples[:, feature], "right")
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Models the log-odds of label 1 as an intercept plus one entry from each term."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        With no training samples, the model always predicts 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, [])
        features = range(samples.shape[1])
        logits = np.full(len(labels), intercept)
        fine_edges = _quantile_bin_edges(samples, FEATURE_BINS)
        coarse_edges = _quantile_bin_edges(samples, PAIR_BINS)
        main_terms = [Term.blank((feature,), fine_edges) for feature in features]
        _boost(main_terms, samples, labels, logits, params)

        pair_terms = [
            Term.blank(pair, coarse_edges) for pair in combinations(features, 2)
        ]
        pair_terms.sort(
            key=lambda term: -_fit_next_tree(term, term.cells(samples), labels, logits)[
                1
            ]
        )
        _boost(pair_terms[: params.n_pairs], samples, labels, logits, params)
        return cls(intercept, main_terms + pair_terms[: params.n_pairs])

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(samples))
        return _logistic(logits)


def _quantile_bin_edges(samples: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Return bin edges per feature, midway between each quantile and the next distinct value."""

    def compute_edges(values: np.ndarray) -> np.ndarray:
        distinct = np.unique(values)
        quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        lower_idx = np.unique(
            distinct.searchsorted(quantiles[quantiles < distinct[-1]])
        )
        return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2

    return [compute_edges(values) for values in samples.T]


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    params: BoostingParams,
) -> None:
    """Boost `terms` in round-robin order, updating their tables and `logits` in place."""
    binned_terms = [(term, term.cells(samples)) for term in terms]
    for _ in range(params.n_cycles):
        for term, bin_indices in binned_terms:
            update = (
                params.learning_rate
                * _fit_next_tree(term, bin_indices, labels, logits)[0]
            )
            term.table[...] += update
            logits += update.take(bin_indices)


def _fit_next_tree(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a tree to the current residuals and return its lookup table and gain."""
    probs = _logistic(logits)
    residuals, hessians = (
        np.bincount(bin_indices, values, term.table.size).reshape(term.table.shape)
        for values in (labels - probs, probs * (1 - probs))
    )
    tree = (
        _grow_tree(residuals, hessians, TREE_DEPTH)
        if residuals.ndim == 1
        else _fit_interaction_tree(residuals, hessians)
    )
    return tree, float((tree * residuals).sum())


def _grow_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Split a 1-D histogram by highest gain, up to `depth` levels; leaf values are Newton steps."""
    if not depth or len(residuals) == 1:
        return np.full(
            len(residuals), residuals.sum() / (hessians.sum() + LEAF_REGULARIZATION)
        )
    gains = (
        _split_sums(residuals) ** 2 / (_split_sums(hessians) + LEAF_REGULARIZATION)
    ).sum(0)
    split_idx = [gains[:-1].argmax() + 1]
    children = zip(np.split(residuals, split_idx), np.split(hessians, split_idx))
    return np.concatenate([_grow_tree(*child, depth - 1) for child in children])


def _fit_interaction_tree(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Split a 2-D histogram on both axes jointly, as neither alone reveals a pure interaction."""
    residual_sums, hessian_sums = (
        _split_sums(_split_sums(hist), axis=-2) for hist in (residuals, hessians)
    )
    leaf_values = residual_sums / (hessian_sums + LEAF_REGULARIZATION)
    split_row, split_col = np.unravel_index(
        (residual_sums * leaf_values).sum((0, 1)).argmax(), residuals.shape
    )
    rows, cols = np.indices(residuals.shape)
    return leaf_values[
        1 * (rows > split_row), 1 * (cols > split_col), split_row, split_col
    ]


def _split_sums(hist: np.ndarray, axis: int = -1) -> np.ndarray:
    """Return the left and right sums for a split after each bin along `axis`."""
    left_sums = hist.cumsum(axis)
    return np.stack([left_sums, hist.sum(axis, keepdims=True) - left_sums])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
