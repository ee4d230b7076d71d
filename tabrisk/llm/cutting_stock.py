"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many pieces of each length are packed into one sequence. The linear program minimises the
number of sequences whose patterns add up to the histogram. It has one row per length and too many columns to
enumerate, so a knapsack subproblem over its dual prices generates improving columns. The problem size depends only
on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

_KNAPSACKS_PER_ROUND = 6
_COLUMNS_PER_KNAPSACK = 48
_MAX_STALLED_ROUNDS = 4
_EPSILON = 1e-7


@dataclass(frozen=True)
class LPRelaxation:
    """A solution to the LP relaxation.

    ``patterns`` has one column per pattern, and ``uses`` holds each pattern's fractional usage count. No plan needs
    fewer sequences than ``lower_bound``.
    """

    patterns: np.ndarray
    uses: np.ndarray
    lower_bound: float


def plan_patterns(
    histogram: dict[int, int], capacity: int
) -> dict[tuple[int, ...], int]:
    """Map patterns, as tuples of descending lengths, to integer usage counts that match ``histogram`` exactly.

    The relaxation's counts are rounded down, then up where enough pieces remain, largest fractional part first. The
    residual demand is less than one use of each pattern and is packed greedily.
    """
    if not histogram:
        return {}
    lengths, remaining = np.array(sorted(histogram.items(), reverse=True), np.int64).T
    if not 0 < lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    plan = Counter()

    def apply_pattern(pattern: np.ndarray, max_uses: float) -> None:
        if uses := int(
            min(max_uses, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan[tuple(np.repeat(lengths, pattern).tolist())] += uses
            remaining[:] -= uses * pattern

    relaxation = solve_relaxation(lengths, remaining, capacity)
    fractional_uses, integer_uses = np.modf(relaxation.uses + 1e-3)
    for pattern, uses in zip(relaxation.patterns.T, integer_uses):
        apply_pattern(pattern, uses)
    for pattern_idx in np.argsort(-fractional_uses)[
        : np.count_nonzero(fractional_uses >= 0.5)
    ]:
        apply_pattern(relaxation.patterns[:, pattern_idx], 1)
    while remaining.any():
        apply_pattern(_greedy_pattern(lengths, remaining, capacity), np.inf)
    return dict(plan)


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = 1e-4,
    max_rounds: int = 100,
) -> LPRelaxation:
    """Solve the LP relaxation for descending ``lengths`` to within a relative gap of ``tolerance``, or half a sequence.

    Also stops when the total improvement over several rounds is below that threshold, or after ``max_rounds``. Every
    round's basis is feasible, so stopping early can add padding but never drops a piece.
    """
    rng = np.random.default_rng(0)
    # Perturb the demands so that the simplex method does not stall on degenerate pivots.
    demand = demand + rng.uniform(1e-5, 1e-4, len(demand))
    basis = _initial_basis(lengths, demand, capacity)
    lower_bound = float(lengths @ demand) / capacity
    objectives = [np.inf] * _MAX_STALLED_ROUNDS
    for round_idx in range(max_rounds + 1):
        basis_inv = np.linalg.inv(basis)
        uses = (basis_inv @ demand).clip(min=0)
        dual_prices = basis_inv.sum(axis=0)
        columns = _generate_columns(lengths, dual_prices, capacity, rng)
        objectives.append(uses.sum())
        lower_bound = max(
            lower_bound, objectives[-1] / (dual_prices @ columns).max(initial=1)
        )
        gap = objectives[-1] - lower_bound
        improvement = objectives[-1 - _MAX_STALLED_ROUNDS] - objectives[-1]
        if (
            min(gap, improvement) <= max(tolerance * lower_bound, 0.5)
            or round_idx == max_rounds
        ):
            break
        basis = _optimise_basis(basis, columns, basis_inv @ columns, uses)
    return LPRelaxation(basis, uses, lower_bound)


def _greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    while len(
        candidates := np.flatnonzero((pattern < available) & (lengths <= capacity))
    ):
        pattern[candidates[0]] = min(
            available[candidates[0]], capacity // lengths[candidates[0]]
        )
        capacity -= pattern[candidates[0]] * lengths[candidates[0]]
    return pattern


def _initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis from greedy patterns.

    Each pattern is used until one length is exhausted, which makes the matrix triangular and therefore a valid basis.
    """
    remaining = demand.copy()
    available = np.full(len(lengths), capacity)
    patterns = []
    while available.any():
        patterns.append(pattern := _greedy_pattern(lengths, available, capacity))
        rows = np.flatnonzero(pattern)
        limiting_row = rows[(remaining[rows] / pattern[rows]).argmin()]
        remaining -= pattern * remaining[limiting_row] / pattern[limiting_row]
        available[limiting_row] = 0
    return np.column_stack(patterns)


def _generate_columns(
    lengths: np.ndarray,
    dual_prices: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Solve the pricing subproblem and return patterns with negative reduced cost (dual value above one).

    Each pattern is one piece plus the highest-value packing of the remaining capacity, found by a knapsack dynamic
    program. The first knapsack may use every length, so it finds the best pattern overall. The others use a random
    10% of the lengths; otherwise all patterns would compete for the same few high-priced lengths.
    """
    item_values = np.where(
        rng.random((_KNAPSACKS_PER_ROUND, len(lengths))) < 0.1, dual_prices, -np.inf
    )
    item_values[0] = dual_prices
    best_value = np.zeros((len(item_values), capacity + 1))
    best_item = np.full((len(item_values), capacity + 1), -1)
    for remaining in range(lengths[-1], capacity + 1):
        first_fit = np.searchsorted(-lengths, -remaining)
        totals = item_values[:, first_fit:] + best_value.take(
            remaining - lengths[first_fit:], axis=1
        )
        best_value[:, remaining] = totals.max(axis=1, initial=0)
        best_item[:, remaining] = np.where(
            best_value[:, remaining] > 0, first_fit + totals.argmax(axis=1), -1
        )

    pattern_values = dual_prices + best_value[:, capacity - lengths]
    rank = np.argsort(-pattern_values, kind="stable").argsort()
    knapsack_idx, rows = np.nonzero(
        (rank < _COLUMNS_PER_KNAPSACK) & (pattern_values > 1 + _EPSILON)
    )
    columns = np.zeros((len(lengths), len(rows)), np.int64)
    remaining = np.full(len(rows), capacity)
    while len(active := np.flatnonzero(rows >= 0)):
        columns[rows[active], active] += 1
        remaining[active] -= lengths[rows[active]]
        rows = best_item[knapsack_idx, remaining]
    return columns


def _optimise_basis(
    basis: np.ndarray, columns: np.ndarray, tableau: np.ndarray, uses: np.ndarray
) -> np.ndarray:
    """Find the best basis among the patterns in ``basis`` and ``columns`` using steepest-edge simplex pivots."""
    basic, nonbasic = np.split(
        np.arange(basis.shape[1] + columns.shape[1]), [basis.shape[1]]
    )
    gains = tableau.sum(axis=0) - 1
    edge_weights = (tableau**2).sum(axis=0) + 1
    for _ in range(4 * len(nonbasic)):
        entering = (gains / np.sqrt(edge_weights.clip(min=1))).argmax()
        if gains[entering] <= _EPSILON:
            break
        rows = np.flatnonzero(np.abs(tableau[:, entering]) > _EPSILON**1.5)
        old = tableau[rows]
        direction = old[:, entering]
        pivot = np.where(direction > _EPSILON, uses[rows] / direction, np.inf).argmin()
        leaving = rows[pivot]
        step = uses[rows[pivot]] / direction[pivot]
        pivot_row = old[pivot] / direction[pivot]
        new = old - np.outer(direction, pivot_row)
        new[:, entering] = -direction / direction[pivot]
        new[pivot] = pivot_row
        new[pivot, entering] = 1 / direction[pivot]
        tableau[rows] = new
        gains += new.sum(axis=0) - old.sum(axis=0)
        edge_weights += np.einsum("ij,ij->j", new, new) - np.einsum(
            "ij,ij->j", old, old
        )
        uses[rows] = (uses[rows] - step * direction).clip(min=0)
        uses[leaving] = step
        basic[leaving], nonbasic[entering] = nonbasic[entering], basic[leaving]
    return np.hstack([basis, columns])[:, basic]
