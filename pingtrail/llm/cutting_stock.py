"""Cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each size go into one bin. A linear program (LP) chooses how often to use
each pattern. It starts with one greedy pattern per size and generates improving patterns by solving a knapsack
problem over the dual prices. Time and memory depend on the capacity, not on the number of items.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP has converged when it is provably within this relative gap of the optimum, or within half a bin.
_OPTIMALITY_GAP = 2e-4
_EPSILON = 1e-9


class Pattern(NamedTuple):
    """The item sizes in one bin, in descending order, and the number of bins that use this pattern."""

    sizes: tuple[int, ...]
    n_bins: int


def plan_patterns(demand: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly ``demand[size]`` items of each size into a near-minimal number of bins."""
    if not all(0 < size <= capacity for size in demand):
        raise ValueError(f"sizes must be between 1 and the capacity of {capacity}")
    if not demand:
        return []
    sizes, remaining = np.array(sorted(demand.items(), reverse=True)).T
    patterns = []

    def add_pattern(counts: np.ndarray, max_bins: float) -> None:
        n_bins = int(min(max_bins, (remaining[counts > 0] // counts[counts > 0]).min()))
        if n_bins > 0:
            remaining[:] -= n_bins * counts
            patterns.append(Pattern(tuple(np.repeat(sizes, counts).tolist()), n_bins))

    columns, amounts = _solve_relaxation(sizes, remaining, capacity)
    floored = np.floor(amounts + 1e-4)
    for counts, amount in zip(columns, floored):
        add_pattern(counts, amount)
    # Rounding down leaves less than one bin per pattern. Round up where enough items remain, then fill greedily.
    for column in np.argsort(floored - amounts, kind="stable"):
        add_pattern(columns[column], round(amounts[column] - floored[column]))
    while remaining.any():
        add_pattern(
            np.fromiter(_fill_greedily(sizes, remaining, capacity), int), np.inf
        )
    return patterns


def _solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex. Return the final basis patterns, one per row, and their amounts."""
    # Perturb the demand slightly to prevent cycling between degenerate bases.
    basis, amounts = _build_initial_basis(
        sizes, demand + np.random.default_rng(0).uniform(0, 1e-5, len(sizes)), capacity
    )
    inverse = np.linalg.inv(basis.T)
    while True:
        dual_prices = inverse.sum(axis=0)
        candidates = _price_patterns(sizes, dual_prices, capacity)
        lower_bound = max(
            amounts.sum() / (candidates @ dual_prices).max(), sizes @ demand / capacity
        )
        if amounts.sum() - lower_bound <= max(_OPTIMALITY_GAP * lower_bound, 0.5):
            return basis, amounts
        while (gains := candidates @ dual_prices - 1).max() > _OPTIMALITY_GAP / 2:
            entering = candidates[gains.argmax()]
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            leaving = eligible_rows[
                (amounts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = amounts[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**1.5)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            amounts = np.maximum(amounts - step * direction, 0)
            dual_prices -= gains.max() * pivot_row
            basis[leaving], inverse[leaving], amounts[leaving] = (
                entering,
                pivot_row,
                step,
            )


def _build_initial_basis(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build greedy patterns, using each until one of its sizes is exhausted so that they are linearly independent."""
    basis, amounts = [], []
    available = np.full(len(sizes), capacity)
    while available.any():
        counts = np.fromiter(_fill_greedily(sizes, available, capacity), int)
        max_uses = np.divide(
            remaining, counts, out=np.full(len(sizes), np.inf), where=counts > 0
        )
        available[max_uses.argmin()] = 0
        remaining = np.maximum(remaining - max_uses.min() * counts, 0)
        basis.append(counts)
        amounts.append(max_uses.min())
    return np.array(basis), np.array(amounts)


def _price_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    values = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in range(sizes.min(), capacity + 1):
        totals = np.where(
            sizes <= sub_capacity, values[sub_capacity - sizes] + dual_prices, 0
        )
        item = totals.argmax()
        if totals[item] > 0:
            values[sub_capacity], counts[sub_capacity] = (
                totals[item],
                counts[sub_capacity - sizes[item]],
            )
            counts[sub_capacity, item] += 1
    return counts[capacity - sizes] + np.eye(len(sizes))


def _fill_greedily(
    sizes: np.ndarray, available: np.ndarray, remaining_capacity: int
) -> Iterator[int]:
    for size, n_available in zip(sizes.tolist(), available.tolist()):
        count = min(n_available, remaining_capacity // size)
        remaining_capacity -= count * size
        yield count
