"""Gradient-boosted trees for log loss (Friedman, 2001), fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillroll.llm.logistic import sigmoid

_BINS = 32
_LEAF_L2_PENALTY = 1.0
_SUBSAMPLE_FRACTION = 0.2


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node n (1-based) routes values above its threshold to node 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = np.ones(len(rows), np.intp)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                values[row_offsets + self.features[nodes]] > self.thresholds[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose predictions sum to the log-odds of the positive class."""

    trees: tuple[Tree, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each feature row."""
        return sum(tree.predict(rows) for tree in self.trees)


def fit_trees(
    rows: np.ndarray,
    targets: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    rate: float = 0.3,
) -> BoostedTrees:
    """Fit each tree to the current residuals, sampling rows in proportion to absolute residual."""
    bin_edges = np.quantile(rows, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T)]
    ).astype(np.uint8)
    rng = np.random.default_rng(0)
    trees, log_odds = [], np.zeros(len(rows))
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        residuals = targets - probs
        sample_probs = np.minimum(
            _SUBSAMPLE_FRACTION * np.abs(residuals) / np.abs(residuals).mean(), 1
        )
        sampled = rng.random(len(rows)) < sample_probs
        grad_stats = (
            np.array([residuals, probs * (1 - probs)])[:, sampled]
            / sample_probs[sampled]
        )
        trees.append(_grow_tree(bins[sampled], grad_stats, bin_edges, depth, rate))
        log_odds += trees[-1].predict(rows)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    bin_edges: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    """Grow one tree level by level from histograms of the residuals and Hessians."""
    num_rows, num_features = bins.shape
    features, splits = np.zeros((2, 2**depth), np.intp)
    nodes = np.ones(num_rows, np.intp)
    for level_size in 2 ** np.arange(depth):
        hist_indices = (
            ((nodes - level_size)[:, None] * num_features + np.arange(num_features))
            * _BINS
            + bins
        ).ravel()
        histograms = [
            np.bincount(
                hist_indices,
                np.repeat(stat, num_features),
                level_size * num_features * _BINS,
            )
            for stat in grad_stats
        ]
        left_sums = np.reshape(histograms, (2, level_size, num_features, _BINS)).cumsum(
            axis=-1
        )
        child_sums = (left_sums, left_sums[..., -1:] - left_sums)
        gains = sum(
            residual**2 / (hessian + _LEAF_L2_PENALTY)
            for residual, hessian in child_sums
        )
        level = slice(level_size, 2 * level_size)
        features[level], splits[level] = np.divmod(
            gains.reshape(level_size, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (bins[np.arange(num_rows), features[nodes]] > splits[nodes])
    residual, hessian = (
        np.bincount(nodes - 2**depth, stat, 2**depth) for stat in grad_stats
    )
    return Tree(
        features,
        bin_edges[features, splits],
        rate * residual / (hessian + _LEAF_L2_PENALTY),
    )
