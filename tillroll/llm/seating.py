"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish, so the
counts are sampled directly (Buntine and Hutter, 2010). Given one gamma variable per restaurant and
an explicit sample of the parent distribution, dishes are independent and can be resampled at once.

Every random number is derived by hashing the key it is drawn for. Any task can reproduce a draw,
and results are deterministic across partitionings and retries.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.hashing import combine

MAX_EXACT_CUSTOMERS = 64


def uniform(seeds: np.ndarray, draw_index: int) -> np.ndarray:
    """Return a deterministic uniform sample in (0, 1) for each seed at the given draw index."""
    return ((combine(seeds, draw_index) >> 11) + 0.5) / 2.0**52


def sample_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample unit-scale gamma variates using the rejection method of Marsaglia and Tsang (2000)."""
    is_small_shape = shapes < 1
    shifted_shapes = shapes + is_small_shape - 1 / 3
    samples = np.empty(len(shapes))
    pending, draw_index = np.arange(len(shapes)), 1
    while len(pending):
        u_radius, u_angle, u_accept = (
            uniform(seeds[pending], draw_index + offset) for offset in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        shifted_shape = shifted_shapes[pending]
        root = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-50)
        cube = root * root * root
        samples[pending] = shifted_shape * cube
        accepted = np.log(u_accept) < normal**2 / 2 + shifted_shape * (
            1 - cube + np.log(cube)
        )
        pending, draw_index = pending[~accepted], draw_index + 3
    samples[is_small_shape] *= uniform(seeds[is_small_shape], 0) ** (
        1 / shapes[is_small_shape]
    )
    return samples


def sample_tables(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Resample the table count of each dish, given its customer count.

    The probability of t tables for n customers is proportional to rate ** t times the generalised
    Stirling number S(n, t). Sampling is exact up to `MAX_EXACT_CUSTOMERS`. Above that, it matches
    the saddle-point mean and variance, so the cost does not grow with the customer count.
    """
    table_counts = np.minimum(customer_counts, 1)
    to_resample = np.flatnonzero(customer_counts > 1)
    capped_counts = np.minimum(
        customer_counts[to_resample], MAX_EXACT_CUSTOMERS + 1
    ).astype(np.uint8)
    group_ends = np.cumsum(
        np.bincount(capped_counts, minlength=MAX_EXACT_CUSTOMERS + 2)
    )
    *dishes_by_count, frequent = np.split(
        to_resample[np.argsort(capped_counts, kind="stable")], group_ends[:-1]
    )

    log_stirling = np.zeros(1)
    for n_customers, dishes in enumerate(dishes_by_count[2:], start=2):
        log_join_weights = log_stirling + np.log(
            n_customers - 1 - discount * np.arange(1, n_customers)
        )
        log_stirling = np.logaddexp(
            np.append(log_join_weights, -np.inf), np.append(-np.inf, log_stirling)
        )
        table_counts[dishes] = _sample_tables_exact(
            log_stirling, rates[dishes], seeds[dishes]
        )
    table_counts[frequent] = _sample_tables_approx(
        customer_counts[frequent], rates[frequent], discount, seeds[frequent]
    )
    return table_counts


def _sample_tables_exact(
    log_stirling: np.ndarray, rates: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    log_weights = (
        np.outer(np.arange(len(log_stirling)), np.log(rates)) + log_stirling[:, None]
    )
    cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return 1 + (cumulative < uniform(seeds, 0) * cumulative[-1]).sum(axis=0)


def _sample_tables_approx(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    n_remaining = customer_counts - 1.0
    # Newton's method for the log-odds of the saddle point x: n_remaining = rate x (1-x)^(discount-1).
    target = log_odds = np.log(n_remaining / rates)
    for _ in range(6):
        softplus = np.logaddexp(0, log_odds)
        slope = 1 - discount * np.exp(log_odds - softplus)
        log_odds = log_odds - (log_odds - discount * softplus - target) / slope
    mean_new_tables = -rates * np.expm1(-discount * softplus) / discount
    variance = np.maximum(
        mean_new_tables - n_remaining * np.exp(-softplus) / slope, 1e-9
    )

    # Sample the count of the rarer event (new table or existing table), since that count is skewed.
    mostly_new = mean_new_tables > n_remaining / 2
    mean = np.maximum(
        np.where(mostly_new, n_remaining - mean_new_tables, mean_new_tables), 1e-9
    )
    n_rare = np.floor(
        sample_gamma(mean**2 / variance, seeds) * variance / mean + uniform(seeds, -1)
    )
    return 1 + np.clip(
        np.where(mostly_new, n_remaining - n_rare, n_rare), 0, n_remaining
    ).astype(np.int64)
