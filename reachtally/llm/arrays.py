"""NumPy helpers shared by the executor-side code of several operators."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of `width` consecutive `hashes` at each index in `starts`."""
    multiplier = mix64(np.array([seed + 1], np.uint64)) | 1
    result = np.zeros(len(starts), np.uint64)
    for step in range(width):
        result ^= hashes[step:][starts]
        result *= multiplier
        result ^= result >> 32
    return result


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer `values` between consecutive `offsets`. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. `starts` and `ends` must be ascending."""
    is_start = run_start_mask(group_ids)
    is_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)], group_ids[is_start]


class KeyGroups:
    """Sort-based grouping by `keys` and optional `secondary_keys`.

    Group ids are assigned in ascending key order.
    """

    def __init__(
        self, keys: np.ndarray, secondary_keys: np.ndarray | None = None
    ) -> None:
        self._order = np.argsort(keys)
        is_start = run_start_mask(keys[self._order])
        if (
            secondary_keys is not None
            and (run_start_mask(secondary_keys[self._order]) & ~is_start).any()
        ):
            self._order = np.lexsort((secondary_keys, keys))
            is_start |= run_start_mask(secondary_keys[self._order])
        self._starts = np.flatnonzero(is_start)
        self.sizes = np.diff(self._starts, append=len(keys))

    def pick(self, values: np.ndarray) -> np.ndarray:
        """Return one arbitrary value from each group."""
        return values.take(self._order[self._starts], axis=0)

    def reduce(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate each group's values with `reducer`."""
        return reducer.reduceat(values[self._order], self._starts)

    def numbers(self) -> np.ndarray:
        """Return the group id of each element."""
        group_ids = np.empty_like(self._order)
        group_ids[self._order] = sizes_to_segment_ids(self.sizes)
        return group_ids
