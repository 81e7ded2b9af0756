"""Bin packing of items into sequences, planned from a histogram of item lengths.

Items of equal length are interchangeable, so each decision is made once for all of them. Runtime
and plan size depend on the sequence capacity, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern: the ordered item `lengths` and the number of `sequences` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_layouts(counts: np.ndarray) -> list[Layout]:
    """Plan layouts for `counts[n]` items of each length n, with capacity `len(counts) - 1`."""
    fixed, remaining = reduce_by_dominance(counts)
    return fixed + best_fit_decreasing(remaining)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Layout], np.ndarray]:
    """Return layouts guaranteed to be in some optimal packing, and the remaining item counts.

    Implements the reduction of Martello and Toth (1990). A set of items A dominates a set B if B
    can be partitioned into subsets that each fit within a different item of A. A set of up to three
    items is fixed if it dominates every other set containing a given item. Removing items only
    reduces the alternatives, so the set is fixed as many times as it can be formed, which may make
    other sets dominant.
    """
    remaining = counts.copy()
    fixed = []
    prev_num_fixed = None
    while prev_num_fixed != len(fixed):
        prev_num_fixed = len(fixed)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                dominant_set := _find_dominant_set(remaining, length)
            ):
                num_sequences = min(
                    remaining[item] // dominant_set.count(item) for item in dominant_set
                )
                np.subtract.at(remaining, list(dominant_set), num_sequences)
                fixed.append(Layout(dominant_set, int(num_sequences)))
    return fixed, remaining


def best_fit_decreasing(counts: np.ndarray) -> list[Layout]:
    """Pack each item, longest first, into the fullest sequence that has room for it."""
    capacity = len(counts) - 1
    bins: list[tuple[int, Layout]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit_index = bisect_left(bins, (length,))
            fits_existing = best_fit_index < len(bins)
            free_space, layout = (
                bins.pop(best_fit_index)
                if fits_existing
                else (capacity, Layout((), remaining))
            )
            # A sequence that receives an item remains the best fit until it cannot hold another.
            items_per_sequence = min(free_space // length, remaining)
            num_filled = min(layout.sequences, remaining // items_per_sequence)
            remaining -= num_filled * items_per_sequence
            new_layout = Layout(
                layout.lengths + (length,) * items_per_sequence, num_filled
            )
            insort(bins, (free_space - items_per_sequence * length, new_layout))
            if fits_existing and num_filled < layout.sequences:
                insort(
                    bins,
                    (free_space, Layout(layout.lengths, layout.sequences - num_filled)),
                )
    return [layout for _, layout in bins]


def _find_dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return a dominant set among those containing an item of `length`, or None if not found."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    if other_counts[free_space]:
        return length, free_space
    # The rules below need at most three items of each length.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return (length,)
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    longest = int(candidates[-1])
    paired_indices = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    paired_lengths = np.append(0, candidates)[paired_indices]
    if (candidates + paired_lengths).max() == longest:
        return length, longest
    if paired_lengths[-1] == paired_lengths.max():
        return length, longest, int(paired_lengths[-1])
    return None
