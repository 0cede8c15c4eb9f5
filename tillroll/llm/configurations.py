"""Bin packing of a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP chooses how often to
use each to cover every length's demand with the fewest sequences (Gilmore and Gomory, 1961).
It is solved by multiplicative weights: a length's price increases while its demand is unmet, and a
configuration's usage increases while its value exceeds the cost of one sequence. New configurations
come from solving a knapsack problem at the current prices (column generation).

The cost depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

# (length, piece count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

_PRICING_ROUNDS = 30
_UPDATES_PER_PRICING = 60
_USE_RATE, _PRICE_RATE = 100.0, 0.001
# A configuration's initial usage and pruning threshold, as fractions of the most that demand allows.
_ENTRY_SHARE, _EXIT_SHARE = 1e-2, 1e-3
_ROUNDING_PASSES = 3


@dataclass(frozen=True)
class Relaxation:
    """Fractional usage per configuration, and a proven lower bound on the number of sequences."""

    uses: dict[Configuration, float]
    lower_bound: float


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to cover the demand exactly.

    The fractional solution is rounded, and the LP is solved again for the remaining demand. Each
    rounded solution is completed with best-fit decreasing, and the smallest plan is returned.

    Args:
        demand: The number of pieces of each length, from 0 to the capacity.
    """
    fixed, remaining, plans, lower_bound = Counter(), demand.copy(), [], 0.0
    for _ in range(_ROUNDING_PASSES):
        if not remaining.any() or any(plan.total() < lower_bound + 1 for plan in plans):
            break
        relaxation = solve_relaxation(remaining)
        lower_bound = max(lower_bound, relaxation.lower_bound)
        for round_up_threshold in (1.0, 0.8, 0.6):
            _fix_rounded_counts(relaxation.uses, round_up_threshold, fixed, remaining)
            plans.append(best_fit_decreasing(remaining, fixed))
    return min(plans, key=Counter.total, default=fixed)


def _fix_rounded_counts(
    usage: dict[Configuration, float],
    round_up_threshold: float,
    fixed: Counter,
    remaining: np.ndarray,
) -> None:
    """Move rounded `usage` into `fixed` in place, largest first, capped by `remaining` demand."""
    for configuration in sorted(usage, key=usage.get, reverse=True):
        rounded = int(usage[configuration] + 1 - round_up_threshold)
        num_sequences = min(
            rounded,
            *(int(remaining[length]) // count for length, count in configuration),
        )
        if num_sequences > 0:
            fixed[configuration] += num_sequences
            usage[configuration] -= num_sequences
            for length, count in configuration:
                remaining[length] -= num_sequences * count


def solve_relaxation(demand: np.ndarray) -> Relaxation:
    """Approximately solve the LP relaxation for nonzero demand, warm-started from best fit."""
    capacity = len(demand) - 1
    prices = np.arange(capacity + 1) / capacity
    usage, lower_bound = dict(best_fit_decreasing(demand)), float(prices @ demand)
    for _ in range(_PRICING_ROUNDS):
        candidates, max_value = solve_pricing_problem(prices, demand)
        lower_bound = max(lower_bound, prices @ demand / max_value)
        pool = list(dict.fromkeys([*usage, *candidates]))
        entries = [
            (i, *pair) for i, configuration in enumerate(pool) for pair in configuration
        ]
        pool_indices, lengths, counts = np.array(entries).T
        max_usage = np.full(len(pool), np.inf)
        np.minimum.at(max_usage, pool_indices, demand[lengths] / counts)
        weights = np.array(
            [usage.get(c, _ENTRY_SHARE * limit) for c, limit in zip(pool, max_usage)]
        )

        for _ in range(_UPDATES_PER_PRICING):
            supply = np.bincount(lengths, counts * weights[pool_indices], capacity + 1)
            shortage = np.log(np.clip((demand + 1e-9) / (supply + 1e-9), 0.1, 10))
            prices *= np.exp(_PRICE_RATE * shortage)
            # Temporarily raise prices of undersupplied lengths to damp price and usage oscillation.
            values = np.bincount(
                pool_indices, counts * (prices * np.exp(shortage / _USE_RATE))[lengths]
            )
            growth = np.exp(np.minimum(_USE_RATE * np.log(values), 1))
            weights = np.minimum(weights * growth, 2 * max_usage)
        active_indices = np.flatnonzero(weights >= _EXIT_SHARE * max_usage)
        usage = {pool[i]: float(weights[i]) for i in active_indices}
    return Relaxation(usage, lower_bound)


def solve_pricing_problem(
    prices: np.ndarray, demand: np.ndarray
) -> tuple[list[Configuration], float]:
    """Return the best configuration containing each demanded length, and the best value overall.

    All lengths share one bounded knapsack table, which holds the optimum for every smaller capacity.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand).tolist()
    best_values, steps = np.zeros(capacity + 1), []
    for length in reversed(lengths):
        available = min(int(demand[length]), capacity // length)
        count = 1
        while available:
            count = min(count, available)
            size = length * count
            new_values = best_values[:-size] + prices[length] * count
            improves = np.append(
                np.zeros(size, bool), new_values > best_values[size:] + 1e-12
            )
            best_values[improves] = new_values[improves[size:]]
            steps.append((length, count, improves))
            available, count = available - count, 2 * count

    candidates = [Counter({length: 1}) for length in lengths]
    free_space = capacity - np.array(lengths)
    for length, count, improves in reversed(steps):
        for i in np.flatnonzero(improves[free_space]).tolist():
            candidates[i][length] = min(
                candidates[i][length] + count, int(demand[length])
            )
            free_space[i] -= length * count
    return [_to_configuration(candidate) for candidate in candidates], float(
        best_values[-1]
    )


def _to_configuration(counts: Counter[int]) -> Configuration:
    return tuple(sorted(counts.items(), reverse=True))


def best_fit_decreasing(
    demand: np.ndarray, initial_plan: Counter | None = None
) -> Counter[Configuration]:
    """Pack each piece, longest first, into the fullest sequence it fits, extending `initial_plan`.

    Identical sequences are processed as a group, so runtime does not depend on their count.
    """
    capacity = len(demand) - 1

    def build_group(
        configuration: Configuration, num_sequences: int
    ) -> tuple[int, Configuration, int]:
        free_space = capacity - sum(length * count for length, count in configuration)
        return free_space, configuration, num_sequences

    groups = sorted(
        build_group(*entry)
        for entry in [*(initial_plan or {}).items(), ((), int(demand.sum()))]
    )
    for length in reversed(np.flatnonzero(demand).tolist()):
        remaining = int(demand[length])
        while remaining:
            free_space, configuration, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            pieces_per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // pieces_per_sequence)
            extended = _to_configuration(
                Counter(dict(configuration)) + Counter({length: pieces_per_sequence})
            )
            insort(groups, build_group(extended, num_filled))
            if num_filled < num_sequences:
                insort(groups, build_group(configuration, num_sequences - num_filled))
            remaining -= num_filled * pieces_per_sequence

    plan = Counter()
    for _, configuration, num_sequences in groups:
        if configuration:
            plan[configuration] += num_sequences
    return plan
