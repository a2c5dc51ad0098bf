"""Cutting-stock solver for a length histogram, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each length go into one bin. The problem size depends only on the number of
distinct lengths, not on the number of items.
"""

import logging

import numpy as np

log = logging.getLogger(__name__)

_TOLERANCE = 1e-9
# Relative optimality gap: pricing stops once no plan could save more than this fraction of the bins.
_GAP = 5e-4
_MAX_PRICINGS = 2_000
_PIVOTS_PER_CANDIDATE = 4


def merge_lengths(
    lengths: np.ndarray, demand: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a histogram of ascending lengths into at most ``max_classes`` classes, each sized to its longest item.

    Each step merges the adjacent classes that add the least padding, so frequent lengths stay exact.
    """
    while len(lengths) > max_classes:
        idx = (demand[:-1] * np.diff(lengths)).argmin()
        lengths = np.delete(lengths, idx)
        demand = np.add.reduceat(demand, np.delete(range(len(demand)), idx + 1))
    return lengths, demand


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that together pack exactly ``demand[i]`` items of ``lengths[i]``.

    The LP solution is rounded down, then up where enough items remain. The leftover items, a few per length,
    are packed longest first.
    """
    patterns, amounts = solve_relaxation(lengths, demand, capacity)
    plan, remaining = [], demand.astype(np.int64)

    def add_pattern(pattern: np.ndarray, max_bins: float) -> None:
        bins = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if bins > 0:
            plan.append((pattern, bins))
            remaining[:] -= bins * pattern

    for pattern, amount in zip(patterns, amounts):
        add_pattern(pattern, amount)
    for pattern in patterns[
        np.argsort(-(amounts % 1), kind="stable")[
            : np.count_nonzero(amounts % 1 >= 0.5)
        ]
    ]:
        add_pattern(pattern, 1)
    while remaining.any():
        add_pattern(_longest_first(lengths, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for the fewest bins, returning patterns (one per row) and their fractional amounts.

    Uses the revised simplex method: the duals price the items, and a knapsack subproblem finds patterns whose value
    exceeds one bin. Every intermediate basis meets the demand, so stopping before convergence only adds padding.
    In that case the remaining optimality gap is logged.
    """
    patterns = np.diag(capacity // lengths)
    basis_inverse = np.diag(1 / (capacity // lengths))
    # Perturb the demand slightly to prevent cycling at degenerate vertices.
    amounts = basis_inverse @ (
        demand + 1e-6 * np.random.default_rng(0).random(len(lengths))
    )
    candidates = _greedy_patterns(lengths, demand, capacity)
    for _ in range(_MAX_PRICINGS):
        for _ in range(_PIVOTS_PER_CANDIDATE * len(candidates)):
            values = candidates @ basis_inverse.sum(axis=0)
            if values.max() <= 1 + _GAP:
                break
            _pivot(candidates[values.argmax()], patterns, basis_inverse, amounts)
        prices = basis_inverse.sum(axis=0)
        candidates = best_patterns(lengths, prices, capacity)
        # Any plan needs at least (total length / capacity) bins, and at least (total price / best pattern value).
        lower_bound = max(
            lengths @ demand / capacity,
            amounts.sum() / (candidates @ prices).max(initial=1),
        )
        if amounts.sum() <= (1 + _GAP) * lower_bound:
            break
    else:
        log.warning(
            "pricing stopped with up to %.3f%% more bins than needed",
            100 * (amounts.sum() / lower_bound - 1),
        )
    return patterns, amounts


def best_patterns(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each length, using a single knapsack DP over bin capacity."""
    # Negative capacities wrap around to the -inf padding at the end, so items that do not fit are never selected.
    best_value = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    last_item = np.full(capacity + 1, -1)
    for size, residuals in enumerate(
        np.arange(capacity + 1)[:, None] - lengths if len(lengths) else []
    ):
        values = prices + best_value[residuals]
        if values[item := values.argmax()] > 0:
            best_value[size], last_item[size] = values[item], item
    patterns = np.eye(len(lengths))
    free_space = capacity - lengths
    while (active := np.flatnonzero(last_item[free_space] >= 0)).size:
        items = last_item[free_space[active]]
        patterns[active, items] += 1
        free_space[active] -= lengths[items]
    return patterns


def _pivot(
    entering: np.ndarray,
    patterns: np.ndarray,
    basis_inverse: np.ndarray,
    amounts: np.ndarray,
) -> None:
    """Pivot a pattern into the basis in place, replacing the one chosen by the minimum ratio test."""
    direction = basis_inverse @ entering
    eligible = np.flatnonzero(direction > _TOLERANCE)
    leaving = eligible[(amounts[eligible] / direction[eligible]).argmin()]
    step = amounts[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    amounts -= step * direction
    basis_inverse -= np.outer(direction, pivot_row)
    patterns[leaving], amounts[leaving], basis_inverse[leaving] = (
        entering,
        step,
        pivot_row,
    )


def _greedy_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the patterns of a fractional longest-first packing, a warm start that avoids most pricing rounds."""
    patterns, remaining = [], demand.astype(float)
    while remaining.any():
        pattern = _longest_first(lengths, capacity * (remaining > 0), capacity)
        max_bins = np.divide(
            remaining, pattern, out=np.full(len(remaining), np.inf), where=pattern > 0
        )
        remaining = np.maximum(remaining - max_bins.min() * pattern, 0) * (
            max_bins > max_bins.min()
        )
        patterns.append(pattern)
    return np.array(patterns, float)


def _longest_first(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    pending = np.flatnonzero(remaining)
    for item in pending[np.argsort(-lengths[pending])]:
        pattern[item] = min(remaining[item], capacity // lengths[item])
        capacity -= pattern[item] * lengths[item]
    return pattern
