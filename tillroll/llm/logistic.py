"""Logistic regression on a bounded sample with sparse binary features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 25
_CONJUGATE_GRADIENT_STEPS = 25
_MAX_LOG_ODDS = 30.0
_CELL_BATCH_SIZE = 2**19


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _scatter_add(
    dest_idx: np.ndarray, values: np.ndarray, source_idx: np.ndarray, size: int
) -> np.ndarray:
    """Sum ``values[source_idx]`` by `dest_idx`, in batches to keep temporary arrays small."""
    sums = np.zeros(size)
    for start in range(0, len(dest_idx), _CELL_BATCH_SIZE):
        batch = slice(start, start + _CELL_BATCH_SIZE)
        sums += np.bincount(dest_idx[batch], values.take(source_idx[batch]), size)
    return sums


@dataclass(frozen=True)
class DesignMatrix:
    """A matrix of sparse binary columns in coordinate (COO) format, then a few dense columns."""

    rows: np.ndarray
    columns: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, num_rows: int, rows: np.ndarray, columns: np.ndarray) -> DesignMatrix:
        """Build a matrix from sparse coordinates, adding a column of ones for the bias."""
        return cls(rows, columns, np.ones((num_rows, 1)))

    def with_column(self, values: np.ndarray) -> DesignMatrix:
        """Return a new matrix with `values` appended as a dense column."""
        return DesignMatrix(
            self.rows, self.columns, np.column_stack([self.dense, values])
        )

    def subset(self, row_mask: np.ndarray, column_mask: np.ndarray) -> Problem:
        """Select the rows in `row_mask` and zero out the sparse columns not in `column_mask`."""
        entry_mask = row_mask[self.rows] & column_mask[self.columns]
        remapped_rows = np.cumsum(row_mask, dtype=np.int32)[self.rows[entry_mask]] - 1
        return Problem(
            remapped_rows,
            self.columns[entry_mask],
            self.dense[row_mask],
            len(column_mask),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        sparse = _scatter_add(self.rows, weights, self.columns, len(self.dense))
        return sparse + self.dense @ weights[-self.dense.shape[1] :]


@dataclass(frozen=True)
class Problem(DesignMatrix):
    """A design matrix with an explicit number of sparse columns, `width`."""

    width: int

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ values``."""
        sparse = _scatter_add(self.columns, values, self.rows, self.width)
        return np.append(sparse, values @ self.dense)


def fit_logistic(design: Problem, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights that minimise the L2-regularised log loss, using a truncated Newton method."""
    weights = np.zeros(design.width + design.dense.shape[1])
    if not targets.any():
        weights[design.width] = -_MAX_LOG_ODDS
        return weights

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = design.times(candidate)
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalty / 2 * candidate @ candidate

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design.times(weights))
        gradient = design.transposed_times(probs - targets) + penalty * weights
        if np.abs(gradient).max() < 1e-3:
            break
        variances = probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: design.transposed_times(variances * design.times(v))
            + penalty * v,
            design.transposed_times(variances) + penalty,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by preconditioned conjugate gradients."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    initial_sq_norm = sq_norm = residual @ direction
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        if sq_norm < 1e-3 * initial_sq_norm:
            break
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
