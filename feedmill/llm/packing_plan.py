"""Plan sequence packing using only the histogram of piece lengths (Krell et al., 2021).

Runtime and plan size depend on the window size, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# The lengths of a sequence's pieces, in order.
Pattern = tuple[int, ...]

# Lengths are rounded up into this many buckets for the solver. At depth 3, 22,102 combinations fill a window.
_NUM_SIZE_BUCKETS = 512
_MAX_PACKING_DEPTH = 3
_TOLERANCE = 1e-9


def plan_sequences(
    histogram: Mapping[int, int], window: int
) -> list[tuple[Pattern, int]]:
    """Return `(pattern, count)` pairs that use every piece exactly once, with at most `window` tokens per pattern."""
    remaining = Counter(histogram)
    return _best_fit_residuals(
        take_solved_patterns(remaining, window), remaining, window
    )


def take_solved_patterns(
    remaining: Counter[int], window: int
) -> list[tuple[Pattern, int]]:
    """Solve for the counts of depth-limited combinations, round them, and subtract their pieces from `remaining`."""
    bucket_width = -(-window // _NUM_SIZE_BUCKETS)
    n_buckets = window // bucket_width
    lengths_by_bucket = defaultdict(list)
    for length in sorted(+remaining):
        lengths_by_bucket[min(-(-length // bucket_width), n_buckets)].append(length)
    bucket_counts = np.array(
        [
            sum(remaining[length] for length in lengths_by_bucket[bucket])
            for bucket in range(n_buckets + 1)
        ],
        float,
    )
    combinations = np.array(
        list(_combinations(n_buckets, _MAX_PACKING_DEPTH, n_buckets))
    )
    combinations = combinations[
        ((bucket_counts[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    # Weight residuals by length, since short leftover pieces are easy to place.
    repeats = nonnegative_least_squares(
        combinations, bucket_counts, np.arange(n_buckets + 1) / n_buckets
    )

    plan = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        buckets = [bucket for bucket in combinations[index].tolist() if bucket]
        n_needed = round(repeats[index])
        while n_needed and (
            pattern := _next_pattern(buckets, lengths_by_bucket, remaining)
        ):
            count = min(
                n_needed,
                *(remaining[length] // pattern.count(length) for length in pattern),
            )
            for length in pattern:
                remaining[length] -= count
            plan.append((pattern, count))
            n_needed -= count
    return plan


def nonnegative_least_squares(
    columns: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the x >= 0 that minimises `sum(weights * (A @ x - target) ** 2)` (Lawson-Hanson active set method).

    `A[i, j]` is the number of times row index i occurs in `columns[j]`. The inverse Gram matrix is updated
    incrementally as columns enter and leave the active set, so no system is solved from scratch.
    """

    def weighted_rmatvec(
        values: np.ndarray, column_indices: np.ndarray | slice
    ) -> np.ndarray:
        return sum((weights * values)[rows] for rows in columns[column_indices].T)

    active = np.zeros(0, int)
    solution = np.zeros(0)
    inverse = np.zeros((0, 0))
    for _ in range(20 * len(target) if len(columns) else 0):
        fitted = np.bincount(
            columns[active].ravel(), np.repeat(solution, columns.shape[1]), len(target)
        )
        neg_gradient = weighted_rmatvec(target - fitted, slice(None))
        neg_gradient[active] = 0
        entering = int(neg_gradient.argmax())
        column = np.bincount(columns[entering], minlength=len(target))
        gram_column = weighted_rmatvec(column, active)
        update_vector = np.append(inverse @ gram_column, -1)
        schur_complement = weights @ column**2 - gram_column @ update_vector[:-1]
        if (
            neg_gradient[entering] <= _TOLERANCE * target.max()
            or schur_complement <= _TOLERANCE
        ):
            break
        inverse = np.pad(inverse, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active = np.append(active, entering)
        solution = np.append(solution, 0)

        while (unconstrained := inverse @ weighted_rmatvec(target, active)).min(
            initial=0
        ) < 0:
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = solution[negative] / (
                solution[negative] - unconstrained[negative]
            )
            leaving = negative[step_sizes.argmin()]
            solution = np.maximum(
                solution + step_sizes.min() * (unconstrained - solution), 0
            )
            inverse -= np.outer(
                inverse[leaving], inverse[leaving] / inverse[leaving, leaving]
            )
            inverse = np.delete(np.delete(inverse, leaving, 0), leaving, 1)
            active = np.delete(active, leaving)
            solution = np.delete(solution, leaving)
        solution = unconstrained
    return np.bincount(active, solution, len(columns))


def _combinations(total: int, depth: int, max_size: int) -> Iterator[Pattern]:
    """Yield all non-increasing tuples of `depth` sizes that sum to `total`. Size 0 marks an unused slot."""
    if depth == 1:
        yield (total,)
        return
    for first in range(-(-total // depth), min(total, max_size) + 1):
        for rest in _combinations(total - first, depth - 1, first):
            yield first, *rest


def _next_pattern(
    buckets: list[int],
    lengths_by_bucket: Mapping[int, list[int]],
    remaining: Counter[int],
) -> Pattern:
    """Build a pattern from the longest remaining piece in each bucket, or return `()` if a bucket is exhausted."""
    pattern: Pattern = ()
    for bucket in buckets:
        available = [
            length
            for length in lengths_by_bucket[bucket]
            if remaining[length] > pattern.count(length)
        ]
        if not available:
            return ()
        pattern += (available[-1],)
    return pattern


def _best_fit_residuals(
    plan: list[tuple[Pattern, int]], remaining: Counter[int], window: int
) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing over groups of identical sequences. Each remaining length adds at most two groups."""
    groups_by_capacity: list[list[tuple[Pattern, int]]] = [
        [] for _ in range(window + 1)
    ]

    def add_group(pattern: Pattern, count: int) -> None:
        if count:
            groups_by_capacity[window - sum(pattern)].append((pattern, count))

    for group in plan:
        add_group(*group)
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if groups_by_capacity[capacity]
                ),
                window,
            )
            pattern, count = (
                groups_by_capacity[capacity].pop()
                if capacity < window
                else ((), n_pieces)
            )
            per_sequence = min(capacity // length, n_pieces)
            n_filled = min(count, n_pieces // per_sequence)
            add_group(pattern + (length,) * per_sequence, n_filled)
            if pattern:
                add_group(pattern, count - n_filled)
            n_pieces -= n_filled * per_sequence
    return [group for groups in groups_by_capacity for group in groups]
