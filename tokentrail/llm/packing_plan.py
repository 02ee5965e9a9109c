"""Compute a sequence packing plan from a histogram of piece lengths.

Implements the non-negative least squares packing of Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). Time and memory depend on the window size, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many classes, with at most `MAX_PACKING_DEPTH` per combination.
NUM_LENGTH_CLASSES = 256
MAX_PACKING_DEPTH = 3


class Layout(NamedTuple):
    """A packing pattern shared by `repeats` windows, as ordered (length, copies) pairs."""

    free: int
    repeats: int
    contents: tuple[tuple[int, int], ...]


def enumerate_combinations(total: int, depth: int) -> np.ndarray:
    """Return all non-increasing rows of `depth` non-negative integers that sum to `total`."""
    rows = np.full((1, 1), total)
    remaining = np.array([total])
    for slots in range(depth, 0, -1):
        min_values = -(-remaining // slots)
        num_choices = np.minimum(rows[:, -1], remaining) - min_values + 1
        parent_idx = np.repeat(np.arange(len(rows)), num_choices)
        values = (min_values - np.cumsum(num_choices) + num_choices)[
            parent_idx
        ] + np.arange(len(parent_idx))
        rows = np.column_stack([rows[parent_idx], values])
        remaining = remaining[parent_idx] - values
    return rows[:, 1:]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find repeats `x >= 0` minimizing `|A x - histogram|` by the Lawson-Hanson active-set method.

    Column j of `A` counts the classes in `combinations[j]`. Class 0 marks an unused slot and is
    excluded from the fit.
    """
    scale = max(histogram.max(), 1)
    target = histogram[1:] / scale
    slots = np.ascontiguousarray(combinations.T)
    active = np.zeros(0, int)
    weights = np.zeros(0)
    columns = np.zeros((0, len(target)))
    for _ in range(4 * len(target)):
        residual = np.concatenate([[0.0], target - weights @ columns])
        gain = sum(residual[slot] for slot in slots)
        best = gain.argmax()
        if gain[best] < 1e-6:
            break
        active = np.append(active, best)
        weights = np.append(weights, 0.0)
        columns = np.vstack(
            [columns, np.bincount(combinations[best], minlength=len(histogram))[1:]]
        )
        while True:
            normal_matrix = columns @ columns.T + 1e-10 * np.eye(len(active))
            unconstrained = np.linalg.solve(normal_matrix, columns @ target)
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                weights = unconstrained
                break
            step_sizes = weights[infeasible] / (
                weights[infeasible] - unconstrained[infeasible]
            )
            weights = np.maximum(
                weights + step_sizes.min() * (unconstrained - weights), 0
            )
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            weights = weights[keep_mask]
            columns = columns[keep_mask]
    return np.bincount(active, weights * scale, len(combinations))


def _allocate_windows(
    classes: list[range], repeats: int, available: list[int], window: int
) -> Iterator[Layout]:
    """Fill up to `repeats` windows of a combination, consuming `available` pieces longest first."""
    while repeats:
        contents = Counter()
        for lengths in classes:
            length = next(
                (size for size in lengths if available[size] > contents[size]), None
            )
            if length is None:
                return
            contents[length] += 1
        num_windows = min(
            repeats,
            *(available[length] // copies for length, copies in contents.items()),
        )
        for length, copies in contents.items():
            available[length] -= num_windows * copies
        repeats -= num_windows
        yield Layout(
            window - sum(contents.elements()), num_windows, tuple(contents.items())
        )


def _pack_best_fit(
    layouts: list[Layout], available: list[int], window: int
) -> list[Layout]:
    """Pack the `available` pieces using best-fit decreasing, adding new windows as needed."""
    layouts = sorted(layouts)
    for length in range(window, 0, -1):
        remaining = available[length]
        while remaining:
            idx = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(idx)
                if idx < len(layouts)
                else Layout(window, remaining, ())
            )
            copies = min(best_fit.free // length, remaining)
            num_windows = min(best_fit.repeats, remaining // copies)
            remaining -= num_windows * copies
            contents = (*best_fit.contents, (length, copies))
            insort(
                layouts, Layout(best_fit.free - copies * length, num_windows, contents)
            )
            if best_fit.contents and num_windows < best_fit.repeats:
                insort(
                    layouts, best_fit._replace(repeats=best_fit.repeats - num_windows)
                )
    return layouts


def plan_windows(
    histogram: dict[int, int],
    window: int,
    classes: int = NUM_LENGTH_CLASSES,
    depth: int = MAX_PACKING_DEPTH,
) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in the length `histogram`."""
    class_width = -(-window // classes)
    classes = window // class_width
    available = [histogram.get(length, 0) for length in range(window + 1)]
    class_lengths = [
        range(idx * class_width, max(idx - 1, 0) * class_width, -1)
        for idx in range(classes + 1)
    ]
    class_counts = np.array(
        [sum(available[length] for length in lengths) for lengths in class_lengths]
    )
    # Pieces that fill a whole window need no planning, and their count would dominate the fit.
    class_counts[-1] = 0

    combinations = enumerate_combinations(classes, depth)
    repeats = np.rint(solve_repeats(combinations, class_counts)).astype(np.int64)
    layouts = []
    for combination_idx in sorted(
        np.flatnonzero(repeats), key=lambda row: -combinations[row, 0]
    ):
        length_ranges = [
            class_lengths[idx] for idx in combinations[combination_idx] if idx
        ]
        layouts += _allocate_windows(
            length_ranges, int(repeats[combination_idx]), available, window
        )
    return _pack_best_fit(layouts, available, window)
