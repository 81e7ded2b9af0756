"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

Each shingle seeds a Poisson process over weight and time that is identical across texts. A text
accepts the points below its weight for that shingle. Each point maps to one signature slot, which
keeps the earliest accepted point. Two texts match in a slot if and only if the earliest point
accepted by either is accepted by both, so the match probability is their weighted Jaccard index.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachtally.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from reachtally.llm.texts import Texts


@dataclass(frozen=True)
class Bags:
    """Each text's distinct `shingles` (sorted hashes) and `weights`, delimited by `offsets`."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "Bags":
        """Count the shingles of `width` lowercased words in each text.

        A text with fewer words, including an empty one, produces a single shingle.
        """
        words = Texts.of(pc.utf8_lower(texts)).words()
        sizes = np.maximum(words.counts, width)
        padded = np.insert(
            words.hashes, np.repeat(words.offsets[1:], sizes - words.counts), 0
        )
        counts = sizes - width + 1
        shingles = window_hashes(
            padded, concat_ranges(sizes_to_offsets(sizes)[:-1], counts), width
        )
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = np.diff(run_starts, append=len(shingles))
        return cls(shingles[run_starts], weights, np.searchsorted(run_starts, offsets))

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return sizes_to_segment_ids(np.diff(self.offsets))

    @property
    def sizes(self) -> np.ndarray:
        """Each bag's total weight."""
        return segment_sums(self.weights, self.offsets)

    def digests(self) -> np.ndarray:
        """Return two 64-bit hashes of each bag's full contents."""
        entries = mix64(self.shingles + mix64(self.weights.view(np.uint64)))
        halves = [
            np.add.reduceat(half, self.offsets[:-1])
            for half in (entries, mix64(entries))
        ]
        return np.column_stack(halves)

    def overlap(self, left_bag: int, right_bag: int) -> int:
        """Return the total weight of the multiset intersection of two bags."""
        left, right = (
            slice(*self.offsets[bag : bag + 2]) for bag in (left_bag, right_bag)
        )
        indices = np.searchsorted(self.shingles[right][:-1], self.shingles[left])
        min_weights = np.minimum(self.weights[left], self.weights[right][indices])
        return min_weights[self.shingles[right][indices] == self.shingles[left]].sum()


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` 32-bit values for each bag.

    Each shingle's process is split into independent ones over the weight ranges (0, 1], (1, 2],
    (2, 4] and so on, and random bits assign each point an integer weight in its range. A weight w
    therefore needs only log w processes, and at least half of their points are accepted. A process
    emits points in time order and stops once it passes the latest time in the text's slots.
    """
    num_levels = np.frexp(bags.weights - 1)[1] + 1
    shingle_idx = sizes_to_segment_ids(num_levels)
    level = concat_ranges(0, num_levels)
    lower_bounds = 1 << level >> 1
    widths = np.maximum(lower_bounds, 1)
    thresholds = bags.weights[shingle_idx] - lower_bounds
    seeds = mix64(bags.shingles[shingle_idx] + level.view(np.uint64))
    bag_idx, last_times = bags.owners[shingle_idx], np.zeros(
        len(shingle_idx), np.float32
    )

    # Each slot packs a point's arrival time into the high 32 bits and its hash into the low 32.
    empty_slot = np.uint64(np.float32(np.inf).view(np.uint32)) << 32
    min_points = np.full((len(bags.offsets) - 1, num_slots), empty_slot)
    num_draws = 0
    while len(seeds):
        steps = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)[
            :, None
        ]
        num_draws += len(steps)
        random_bits = mix64(seeds + steps * GOLDEN_GAMMA)
        interarrival_times = (
            -np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53) / widths
        )
        times = last_times + np.cumsum(interarrival_times, axis=0, dtype=np.float32)
        random_bits = mix64(random_bits)
        points = times.view(np.uint32).astype(np.uint64) << 32 | random_bits >> 32
        points[(random_bits >> 32).view(np.int64) & (widths - 1) >= thresholds] = (
            empty_slot
        )
        slot = (random_bits & 2**32 - 1).view(np.int64) * num_slots >> 32
        np.minimum.at(
            min_points.ravel(), (bag_idx * num_slots + slot).ravel(), points.ravel()
        )

        max_times = (min_points.max(1) >> 32).astype(np.uint32).view(np.float32)
        active = np.flatnonzero(times[-1] <= max_times[bag_idx])
        seeds, bag_idx, widths, thresholds, last_times = (
            column[active] for column in (seeds, bag_idx, widths, thresholds, times[-1])
        )
    return min_points.astype(np.uint32)
