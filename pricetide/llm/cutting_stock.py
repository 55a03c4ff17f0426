"""Cutting stock solver using column generation (Gilmore and Gomory, 1961) on a size histogram.

Running time depends only on the capacity, not on the number of items.
"""

from collections import Counter

import numpy as np

_TOLERANCE = 1e-7


def solve_cutting_stock(
    demand: dict[int, int],
    capacity: int,
    gap: float = 2e-4,
    max_pricing_rounds: int = 300,
) -> dict[tuple[int, ...], int]:
    """Return a usage count for each cutting pattern, such that every item is packed exactly once.

    ``demand`` maps each size from 1 to ``capacity`` to its item count. The linear program stops
    once it is provably within the relative optimality ``gap``. If it reaches ``max_pricing_rounds``
    first, the plan still covers every item but may use more bins.
    """
    if not demand:
        return {}
    sizes = np.array(sorted(demand, reverse=True))
    counts = np.array([demand[size] for size in sizes])
    patterns, usage = solve_lp_relaxation(
        sizes, counts, capacity, gap, max_pricing_rounds
    )
    plan = Counter()
    for pattern, n_bins in _round_lp_solution(patterns, usage, sizes, counts, capacity):
        plan[tuple(np.repeat(sizes, pattern).tolist())] += int(n_bins)
    return {pattern: n_bins for pattern, n_bins in plan.items() if n_bins}


def solve_lp_relaxation(
    sizes: np.ndarray,
    counts: np.ndarray,
    capacity: int,
    gap: float,
    max_pricing_rounds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the revised simplex method. Return the basic patterns as rows, and their fractional usage."""
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb each count by a distinct small amount to avoid ratio test ties and prevent cycling.
    perturbed_counts = counts + 1e-4 * np.sqrt(np.linspace(1, 2, len(sizes)))
    usage = perturbed_counts / basis.diagonal()
    lower_bound = sizes @ perturbed_counts / capacity
    for _ in range(max_pricing_rounds):
        duals = basis_inverse.sum(axis=0)
        candidates = _generate_candidate_patterns(sizes, duals, capacity)
        lower_bound = max(
            lower_bound, usage.sum() / (candidates * duals).sum(axis=1).max()
        )
        if usage.sum() <= lower_bound * (1 + gap):
            break
        _pivot_in(candidates, basis, basis_inverse, usage)
    return basis, usage


def _generate_candidate_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return each size's highest-value patterns with up to 1, 2, 3 and unlimited additional items.

    Each layer of the knapsack table allows one more item. Patterns with few items give large
    simplex steps, and the final unbounded layer proves when no improving pattern exists.
    """
    capacities = np.arange(capacity + 1)
    unit_patterns = np.eye(len(sizes), dtype=np.int16)
    remaining = np.maximum(capacities[:, None] - sizes, 0)
    item_values = np.where(capacities[:, None] >= sizes, duals, -np.inf)
    best_values = np.zeros(len(capacities))
    best_patterns = np.zeros(remaining.shape, np.int16)
    candidates = []

    def update_knapsack(cap: int | np.ndarray) -> None:
        values = item_values[cap] + best_values[remaining[cap]]
        best_item = values.argmax(axis=-1)
        max_value = values.max(axis=-1)
        improved = np.expand_dims(max_value > best_values[cap], -1)
        best_patterns[cap] = np.where(
            improved,
            best_patterns[remaining[cap, best_item]] + unit_patterns[best_item],
            best_patterns[cap],
        )
        best_values[cap] = np.maximum(max_value, best_values[cap])

    for layer in ([capacities], [capacities], [capacities], capacities):
        for cap in layer:
            update_knapsack(cap)
        candidates.append(best_patterns[capacity - sizes] + unit_patterns)
    return np.concatenate(candidates)


def _pivot_in(
    candidates: np.ndarray,
    basis: np.ndarray,
    basis_inverse: np.ndarray,
    usage: np.ndarray,
) -> None:
    """Pivot candidate patterns into the basis, in place, while any has a negative reduced cost."""
    pattern_indices, size_indices = np.nonzero(candidates)
    quantities = candidates[pattern_indices, size_indices]
    n_items = candidates.sum(axis=1)
    for _ in basis:
        improvement = (
            np.bincount(
                pattern_indices, quantities * basis_inverse.sum(axis=0)[size_indices]
            )
            - 1
        )
        if improvement.max() <= _TOLERANCE:
            return
        entering = candidates[((improvement - _TOLERANCE) / n_items**2).argmax()]
        direction = (basis_inverse[:, entering > 0] * entering[entering > 0]).sum(
            axis=1
        )
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            (usage[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
        usage -= step * direction
        basis[leaving], basis_inverse[leaving], usage[leaving] = (
            entering,
            pivot_row,
            step,
        )


def _round_lp_solution(
    patterns: np.ndarray,
    usage: np.ndarray,
    sizes: np.ndarray,
    counts: np.ndarray,
    capacity: int,
):
    """Round usage down, then up where demand allows, and pack the rest by first-fit decreasing."""
    remaining = counts.copy()

    def apply_pattern(pattern: np.ndarray, n_bins: float) -> tuple[np.ndarray, int]:
        in_pattern = pattern > 0
        n_bins = max(
            0, int(min(n_bins, (remaining[in_pattern] // pattern[in_pattern]).min()))
        )
        remaining[in_pattern] -= n_bins * pattern[in_pattern]
        return pattern, n_bins

    floored_usage = np.floor(usage + 1e-6)
    yield from map(apply_pattern, patterns, floored_usage)
    for i in np.argsort(floored_usage - usage, kind="stable"):
        yield apply_pattern(patterns[i], 1)
    while remaining.any():
        pattern, free_capacity = np.zeros_like(remaining), capacity
        for i in np.flatnonzero(remaining):
            pattern[i] = min(remaining[i], free_capacity // sizes[i])
            free_capacity -= pattern[i] * sizes[i]
        yield apply_pattern(pattern, np.inf)
