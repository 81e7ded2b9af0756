"""Store a batch of texts in a single byte array for vectorised processing."""

import string
from collections.abc import Iterable, Iterator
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
    concat_ranges,
    segment_sums,
)

# Map each byte to a character class. A word is a run of bytes of the same non-zero class.
WHITESPACE_SPLIT_TABLE = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
PUNCTUATION_SPLIT_TABLE = bytes(
    2 if chr(byte) in string.punctuation else WHITESPACE_SPLIT_TABLE[byte]
    for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Byte spans and hashes of the words in a batch, with the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """Byte strings concatenated in `data` and delimited by `offsets`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create from an Arrow string or binary column, treating nulls as empty."""
        values = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        column = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return column.cast(pa.binary())

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return a copy without the given byte spans, which must be sorted and not cross texts."""
        bounds = np.column_stack((starts, ends)).ravel()
        run_lengths = np.diff(bounds, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        n_removed = segment_sums(ends - starts, np.searchsorted(starts, self.offsets))
        return Texts(self.data[keep_mask], sizes_to_offsets(self.sizes - n_removed))

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def words(self, split_table: bytes = WHITESPACE_SPLIT_TABLE) -> Words:
        """Split all texts into words using the character classes in `split_table`."""
        char_classes = np.frombuffer(
            self.data.tobytes().translate(split_table), np.uint8
        )
        is_boundary = np.append(run_start_mask(char_classes), True)
        is_boundary[self.offsets] = True
        in_word = char_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return Words(
            starts,
            ends,
            self.hashes(starts, ends),
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
        chunks, sizes = self.eight_bytes(), ends - starts
        result = mix64(
            chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_idx = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_idx] - 1) // 8
        offsets = concat_ranges(1, n_tail_chunks) * 8
        masks = _LOW_BYTE_MASKS[
            np.minimum(np.repeat(sizes[long_idx], n_tail_chunks) - offsets, 8)
        ]
        tail_hashes = mix64(
            chunks[np.repeat(starts[long_idx], n_tail_chunks) + offsets] & masks
        )
        tail_hashes = mix64(tail_hashes + offsets.view(np.uint64) * GOLDEN_GAMMA)
        result[long_idx] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(result)


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list per `offsets` segment, relative to the segment's start."""
    list_offsets = np.searchsorted(starts, offsets)
    origins = np.repeat(offsets[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets, spans)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = 2**20,
    rows: int = 1024,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `rows` rows and about `size` bytes of `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = sizes_to_offsets(np.maximum(sizes, size // rows))[:-1] // size
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused Arrow pool memory so that idle workers do not retain it in later stages."""
    pa.default_memory_pool().release_unused()
