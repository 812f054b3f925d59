"""Plan sequence packing from a histogram of piece lengths using non-negative least squares (NNLS).

The problem size depends only on the window, not on the corpus size.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, with `runs` as its (length, piece count) pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that use exactly `histogram[n]` pieces of each length n; the last index is the window size.

    Combinations of up to three lengths that fill the window are repeated to match the histogram
    as closely as possible. Pieces remaining after rounding are packed greedily.
    """
    combinations = find_exact_fit_combinations(histogram)
    remaining = histogram.astype(np.int64)
    patterns = []
    repeats = solve_nnls_repeats(combinations, histogram)
    for idx in sorted(np.flatnonzero(repeats), key=lambda idx: -repeats[idx]):
        lengths, counts = np.unique(
            combinations[idx][combinations[idx] > 0], return_counts=True
        )
        if num_sequences := int(
            min(round(repeats[idx]), (remaining[lengths] // counts).min())
        ):
            remaining[lengths] -= num_sequences * counts
            patterns.append(
                PackingPattern(
                    tuple(zip(lengths.tolist(), counts.tolist())), num_sequences
                )
            )
    return patterns + pack_best_fit_decreasing(remaining)


def find_exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all sorted triples of observed lengths that sum to the window, with 0 marking an empty slot."""
    window = len(histogram) - 1
    lengths = np.union1d([0], np.flatnonzero(histogram))
    short, middle = map(
        np.ravel,
        np.meshgrid(lengths[3 * lengths <= window], lengths[2 * lengths <= window]),
    )
    long = window - short - middle
    return np.column_stack([short, middle, long])[
        (short <= middle) & (middle <= long) & (histogram[long] > 0)
    ]


def count_pieces_used(
    combinations: np.ndarray, repeats: np.ndarray, window: int
) -> np.ndarray:
    """Return the histogram of piece lengths used by the combinations at the given repeat counts."""
    used = np.bincount(combinations.ravel(), np.repeat(repeats, 3), window + 1)
    used[0] = 0
    return used


def solve_nnls_repeats(
    combinations: np.ndarray, histogram: np.ndarray, tolerance: float = 0.25
) -> np.ndarray:
    """Find non-negative repeat counts that best fit `count_pieces_used` to the histogram (Lawson-Hanson).

    The solution uses no more combinations than there are lengths, so rounding error is small. The
    inverse Gram matrix is updated as combinations enter and leave the active set. Iteration stops
    once the residual summed over each combination's lengths is below `tolerance`.
    """
    window = len(histogram) - 1
    lengths_by_slot = np.ascontiguousarray(combinations.T)
    gram_inv = np.zeros((window, window))
    active_indices = np.zeros(window, int)
    repeats = np.zeros(window)
    n_active = 0
    for _ in range(8 * window if len(combinations) else 0):
        active = combinations[active_indices[:n_active]]
        neg_gradient = (
            (histogram - count_pieces_used(active, repeats[:n_active], window))
            .take(lengths_by_slot)
            .sum(axis=0)
        )
        entering = neg_gradient.argmax()
        column = count_pieces_used(combinations[entering], np.ones(1), window)
        inner_products = column[active].sum(axis=1)
        direction = np.append(-gram_inv[:n_active, :n_active] @ inner_products, 1.0)
        schur_complement = column @ column + inner_products @ direction[:-1]
        if (
            neg_gradient[entering] < tolerance
            or schur_complement < 1e-9
            or n_active == window
        ):
            break

        (
            gram_inv[n_active],
            gram_inv[:, n_active],
            active_indices[n_active],
            repeats[n_active],
        ) = (0, 0, entering, 0)
        n_active += 1
        gram_inv[:n_active, :n_active] += np.outer(
            direction, direction / schur_complement
        )
        unconstrained = (
            repeats[:n_active] + direction * neg_gradient[entering] / schur_complement
        )
        while (negative := np.flatnonzero(unconstrained < 0)).size:
            # Step towards the unconstrained solution until a repeat count reaches 0, then drop it from the active set.
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            leaving = negative[step_sizes.argmin()]
            repeats[:n_active] = np.maximum(
                repeats[:n_active]
                + step_sizes.min() * (unconstrained - repeats[:n_active]),
                0,
            )
            multipliers = gram_inv[leaving, :n_active] / gram_inv[leaving, leaving]
            unconstrained -= multipliers * unconstrained[leaving]
            gram_inv[:n_active, :n_active] -= np.outer(
                multipliers, gram_inv[leaving, :n_active]
            )
            n_active -= 1
            for values in (
                gram_inv,
                gram_inv.T,
                active_indices,
                repeats,
                unconstrained,
            ):
                values[leaving] = values[n_active]
            unconstrained = unconstrained[:n_active]
        repeats[:n_active] = unconstrained
    return np.bincount(active_indices[:n_active], repeats[:n_active], len(combinations))


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces longest first into the fullest sequence that fits them, updating identical sequences in bulk."""
    window = len(histogram) - 1
    bins_by_capacity: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            idx = bisect_left(bins_by_capacity, (length,))
            capacity, (runs, available) = (
                bins_by_capacity.pop(idx)
                if idx < len(bins_by_capacity)
                else (window, PackingPattern((), remaining))
            )
            per_sequence = min(capacity // length, remaining)
            used = min(available, remaining // per_sequence)
            insort(
                bins_by_capacity,
                (
                    capacity - per_sequence * length,
                    PackingPattern((*runs, (length, per_sequence)), used),
                ),
            )
            if runs and used < available:
                insort(
                    bins_by_capacity, (capacity, PackingPattern(runs, available - used))
                )
            remaining -= used * per_sequence
    return [pattern for _, pattern in bins_by_capacity]
