"""Build Burrows-Wheeler transforms (BWT) of string collections and merge them without re-sorting.

The merge uses the interleave refinement of Holt and McMillan (2014). Longest common prefix (LCP)
lengths are a by-product, as in Egidi and Manzini (2017): the LCP of two adjacent rows is the number
of symbols already refined when a boundary first appears between them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reachtally.llm.arrays import run_start_mask, sizes_to_offsets

END_SYMBOL = 0


@dataclass(frozen=True)
class Transform:
    """A BWT and its suffix array: the preceding symbol and start position of each sorted suffix."""

    symbols: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, offset: int = 0) -> "Transform":
        """Build the BWT of `END_SYMBOL`-terminated strings, with positions starting at `offset`."""
        positions = np.arange(len(text))
        ends = np.flatnonzero(text == END_SYMBOL)
        sizes = np.diff(ends, prepend=-1)
        suffix_ends = np.repeat(ends, sizes)
        ranks = text.astype(np.int64)
        order = positions
        depth = 1
        while depth < sizes.max():
            bits = _bits(ranks.max())
            ranks_per_key = (63 - _bits(len(text) - 1)) // bits
            if ranks_per_key < 2:
                raise ValueError("a shard can hold two million symbols at most")
            keys = ranks.copy()
            for step in range(1, ranks_per_key):
                keys <<= bits
                keys |= ranks[np.minimum(positions + step * depth, suffix_ends)]
            order, keys = _stable_argsort(keys)
            ranks[order] = np.cumsum(run_start_mask(keys)) - 1
            depth *= ranks_per_key
        return cls(text[order - 1], order + offset)

    def last_to_first(self) -> np.ndarray:
        """Return the LF mapping from each row to the row of the suffix one symbol longer."""
        lf_mapping = np.empty(len(self.symbols), np.int64)
        lf_mapping[np.argsort(self.symbols, kind="stable")] = np.arange(len(lf_mapping))
        return lf_mapping


def merge_shards(
    shards: Sequence[Transform], depth: int, stride: int | None = None
) -> tuple[Transform, np.ndarray]:
    """Interleave the shards' rows until they are sorted by their first `depth` symbols.

    The interleave starts as the concatenated shards. Each pass reads the rows in interleave order
    and stably sorts them by their preceding symbols, extending the sorted prefix by that many.
    A pass handles `stride` symbols, by default as many as fit in a machine word.

    Returns the merged transform and the LCP array: each row's common prefix length with the
    previous row, rounded down to a pass boundary. Matching continues past `END_SYMBOL`, so a value
    is only meaningful up to the end of the row's own string.
    """
    symbols = np.concatenate([shard.symbols for shard in shards])
    positions = np.concatenate([shard.positions for shard in shards])
    offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])
    lf_mapping = np.concatenate(
        [shard.last_to_first() + offset for shard, offset in zip(shards, offsets)]
    )
    stride = min(
        stride or depth, (63 - _bits(len(symbols) - 1)) // _bits(symbols.max())
    )
    widths = [min(stride, depth - start) for start in range(0, depth, stride)]
    lookup_tables = {
        width: _preceding_symbols(symbols, lf_mapping, width) for width in set(widths)
    }

    interleave = np.arange(len(symbols))
    interval_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.int32)
    for width in widths:
        packed_symbols, target_rows = lookup_tables[width]
        order, sorted_keys = _stable_argsort(packed_symbols[interleave])
        interleave = target_rows[interleave][order]
        is_boundary = run_start_mask(sorted_keys) | run_start_mask(interval_ids[order])
        interval_ids = np.cumsum(is_boundary, dtype=np.int32)
        lcp += ~is_boundary * np.int32(width)
    return Transform(symbols[interleave], positions[interleave]), lcp


def _preceding_symbols(
    symbols: np.ndarray, lf_mapping: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `width` preceding symbols, bit-packed, and the row where they start."""
    bits = _bits(symbols.max())
    packed_symbols = symbols.astype(np.int64)
    target_rows = lf_mapping
    for step in range(1, width):
        packed_symbols |= symbols[target_rows].astype(np.int64) << step * bits
        target_rows = lf_mapping[target_rows]
    return packed_symbols, target_rows


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort `keys` in ascending order, and the sorted keys."""
    bits = _bits(len(keys) - 1)
    packed = keys << bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (2**bits - 1), packed >> bits


def _bits(max_value: int) -> int:
    return max(1, int(max_value).bit_length())
