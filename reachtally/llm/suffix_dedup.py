"""Deduplicate byte strings across documents by merging Burrows-Wheeler transforms (BWTs).

A corpus-wide BWT would need a shuffle for every merge pass. Instead, texts are split into
overlapping fragments whose windows share a minimiser, the smallest k-gram hash in a window (Roberts
et al., 2004). Identical windows have the same minimiser and are routed to the same bucket, and
fragments with a unique minimiser are not shuffled. Each bucket builds BWTs over small shards of its
distinct fragments, merges them, and finds duplicates as intervals of BWT rows.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from reachtally.llm.arrays import (
    GOLDEN_GAMMA,
    KeyGroups,
    run_start_mask,
    merge_spans,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from reachtally.llm.blocks import BLOCK_BYTES, Request, TextBlocks
from reachtally.llm.bwt import END_SYMBOL, Transform, merge_shards
from reachtally.llm.texts import Texts, build_span_lists

_RESULT_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)
# Buckets are sub-partitioned by minimiser bits into lanes, so each merge fits in the CPU cache.
_LANE_BYTES = 2**16
_MAX_LANES = 128
_SHARD_SYMBOLS = 16_000
_CHUNK_BYTES = 2**15
# A bucket returns one bitmask per fragment, with one bit per window.
_FRAGMENT_WINDOWS = 32


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    skew_threshold: int = 10_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of `min_length` bytes that occurs in a document with a smaller `doc_id`.

    Matching is exact and uses the UTF-8 bytes of the original input. Matches never span documents,
    and duplicates within a single document are kept. To avoid overloading a bucket, the windows of
    a minimiser with at least `skew_threshold` fragments are partitioned by their own hashes; this
    does not change the result.

    Returns one row per document: `doc_id`, the `kept` bytes, `n_bytes`, `n_removed` and the maximal
    `removed` byte spans. A span may split a multi-byte character. Null texts are treated as empty,
    and rows with the same id are not deduplicated against each other.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    blocks = TextBlocks.of(docs, block_bytes)
    finder = _DuplicateBytesFinder(min_length, skew_threshold)
    # Short keys are safe for minimisers: a collision only adds candidate fragments to compare.
    counts = blocks.pool(finder.count_minimisers, [np.add], key_bytes=4)
    duplicate_masks = blocks.consult(
        finder.offer_fragments, finder.find_repeats, counts
    )
    return blocks.apply(finder.cut, _RESULT_SCHEMA, counts, duplicate_masks)


@dataclass(frozen=True)
class _BlockFragments:
    """A block's distinct fragments; `places` maps each window in `starts` to a fragment window."""

    request: Request
    starts: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class _DuplicateBytesFinder:
    """Per-block and per-bucket passes that deduplicate windows of `length` bytes."""

    length: int
    crowded_from: int

    def count_minimisers(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct minimisers and their fragment counts."""
        _, _, minimisers = self._fragments(Texts.of(block["text"]))
        groups = KeyGroups(minimisers)
        return groups.pick(minimisers), groups.sizes

    def offer_fragments(self, block: pa.Table, counts: np.ndarray) -> Request:
        """Return the distinct candidate fragments with their size, minimum `doc_id` and lane."""
        return self._offer(block, counts).request

    def find_repeats(self, data: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Return a bitmask per fragment in a bucket, marking windows seen in earlier documents."""
        sizes, doc_ids, lane_keys = metadata.T
        fragments, min_doc_ids, inverse = _deduplicate_fragments(
            Texts(data, sizes_to_offsets(sizes)), doc_ids
        )
        lanes = np.empty(len(min_doc_ids), np.int64)
        lanes[inverse] = lane_keys % (len(fragments.data) // _LANE_BYTES + 1)
        strings = fragments.to_arrow()
        counts = fragments.sizes - self.length + 1
        window_min_ids = np.empty(counts.sum(), np.int64)
        offsets = sizes_to_offsets(counts)
        for indices in (np.flatnonzero(lanes == lane) for lane in np.unique(lanes)):
            min_ids = self._earliest_holders(
                Texts.of(strings.take(indices)), min_doc_ids[indices]
            )
            window_min_ids[concat_ranges(offsets[indices], counts[indices])] = min_ids

        n_windows = sizes - self.length + 1
        is_duplicate = window_min_ids[self._places(fragments, inverse)] < np.repeat(
            doc_ids, n_windows
        )
        return np.add.reduceat(
            is_duplicate << concat_ranges(0, n_windows),
            sizes_to_offsets(n_windows)[:-1],
        )

    def cut(
        self, block: pa.Table, counts: np.ndarray, duplicate_masks: np.ndarray
    ) -> pa.Table:
        """Remove windows that occur in an earlier document from the block's documents."""
        texts = Texts.of(block["text"])
        candidates = self._offer(block, counts)
        sizes, min_doc_ids, _ = candidates.request.numbers.T
        n_windows = sizes - self.length + 1
        is_duplicate = (
            np.repeat(duplicate_masks, n_windows) >> concat_ranges(0, n_windows) & 1
            == 1
        )[candidates.places]
        doc_idx = sizes_to_segment_ids(
            np.diff(np.searchsorted(candidates.starts, texts.offsets))
        )
        is_duplicate |= (
            block["doc_id"].to_numpy()[doc_idx]
            > np.repeat(min_doc_ids, n_windows)[candidates.places]
        )

        starts = candidates.starts[is_duplicate]
        starts, ends, _ = merge_spans(
            starts, starts + self.length, doc_idx[is_duplicate]
        )
        deduped = texts.without(starts, ends)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "kept": deduped.to_arrow(),
                "n_bytes": texts.sizes,
                "n_removed": texts.sizes - deduped.sizes,
                "removed": build_span_lists(starts, ends, texts.offsets),
            }
        )

    def _earliest_holders(self, fragments: Texts, doc_ids: np.ndarray) -> np.ndarray:
        """Return the minimum `doc_id` in each window's interval of the merged BWT."""
        alphabet = np.cumsum(np.bincount(fragments.data) > 0).astype(np.uint16)
        text = np.insert(alphabet[fragments.data], fragments.offsets[1:], END_SYMBOL)
        starts = sizes_to_offsets(fragments.sizes + 1)[:-1]
        shard_bounds = [*starts[run_start_mask(starts // _SHARD_SYMBOLS)], len(text)]
        shards = [
            Transform.of(text[start:end], start)
            for start, end in pairwise(shard_bounds)
        ]
        merged, lcp = merge_shards(shards, self.length)

        intervals = np.flatnonzero(lcp < self.length)
        suffix_doc_ids = np.repeat(doc_ids, fragments.sizes + 1)
        min_ids = np.minimum.reduceat(suffix_doc_ids[merged.positions], intervals)
        suffix_doc_ids[merged.positions] = np.repeat(
            min_ids, np.diff(intervals, append=len(text))
        )
        return suffix_doc_ids[concat_ranges(starts, fragments.sizes - self.length + 1)]

    def _offer(self, block: pa.Table, counts: np.ndarray) -> _BlockFragments:
        texts = Texts.of(block["text"])
        starts, n_windows, minimisers = self._fragments(texts)
        frequency = counts[KeyGroups(minimisers).numbers()]
        starts, n_windows, minimisers, frequency = (
            column[frequency > 1]
            for column in (starts, n_windows, minimisers, frequency)
        )
        doc_ids = block["doc_id"].to_numpy()[
            np.searchsorted(texts.offsets, starts, "right") - 1
        ]
        fragments, doc_ids, inverse = _deduplicate_fragments(
            self._slices(texts, starts, n_windows), doc_ids
        )
        source_idx = np.empty(len(doc_ids), np.int64)
        source_idx[inverse] = np.arange(len(inverse))
        request, window_idx = self._route(
            fragments,
            doc_ids,
            minimisers[source_idx],
            frequency[source_idx] >= self.crowded_from,
        )
        return _BlockFragments(
            request,
            concat_ranges(starts, n_windows),
            window_idx[self._places(fragments, inverse)],
        )

    def _route(
        self,
        fragments: Texts,
        doc_ids: np.ndarray,
        minimisers: np.ndarray,
        is_skewed: np.ndarray,
    ) -> tuple[Request, np.ndarray]:
        """Return the request and each window's index in it, splitting skewed fragments by window."""
        n_windows = fragments.sizes - self.length + 1
        n_pieces = np.where(is_skewed, n_windows, 1)
        parent = sizes_to_segment_ids(n_pieces)
        starts = concat_ranges(fragments.offsets[:-1], n_pieces)
        partition_keys = minimisers[parent]
        is_split = is_skewed[parent]
        partition_keys[is_split] = fragments.hashes(
            starts[is_split], starts[is_split] + self.length
        )

        order = np.argsort(partition_keys, kind="stable")
        pieces = self._slices(
            fragments, starts[order], (n_windows // n_pieces)[parent[order]]
        )
        pieces, doc_ids, inverse = _deduplicate_fragments(
            pieces, doc_ids[parent[order]]
        )
        piece_keys = np.empty(len(doc_ids), np.uint64)
        piece_idx = np.empty_like(inverse)
        piece_keys[inverse], piece_idx[order] = partition_keys[order], inverse
        lane_keys = (piece_keys % _MAX_LANES).view(np.int64)
        request = Request(
            piece_keys, pieces, np.column_stack((pieces.sizes, doc_ids, lane_keys))
        )
        return request, self._places(pieces, piece_idx)

    def _places(self, fragments: Texts, indices: np.ndarray) -> np.ndarray:
        """Return the flat window indices of the fragments selected by `indices`."""
        n_windows = fragments.sizes - self.length + 1
        return concat_ranges(sizes_to_offsets(n_windows)[indices], n_windows[indices])

    def _slices(self, texts: Texts, starts: np.ndarray, n_windows: np.ndarray) -> Texts:
        """Extract the bytes covered by `n_windows` consecutive windows from each start offset."""
        sizes = n_windows + self.length - 1
        max_size = _FRAGMENT_WINDOWS + self.length - 1
        rows = sliding_window_view(
            np.append(texts.data, np.zeros(max_size, np.uint8)), max_size
        )
        return Texts(
            rows[starts][np.arange(max_size) < sizes[:, None]], sizes_to_offsets(sizes)
        )

    def _fragments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and minimiser of each fragment."""
        run_starts, minimisers = _minimiser_runs(texts, self.length)
        doc_idx = np.flatnonzero(texts.sizes >= self.length)
        doc_starts = texts.offsets[doc_idx]
        limits = texts.offsets[doc_idx + 1] - self.length + 1
        first_run = np.searchsorted(run_starts, doc_starts, "right") - 1
        n_runs = np.searchsorted(run_starts, limits) - first_run
        run_idx = concat_ranges(first_run, n_runs)
        starts = np.maximum(run_starts[run_idx], np.repeat(doc_starts, n_runs))
        ends = np.minimum(
            np.append(run_starts, len(texts.data))[run_idx + 1],
            np.repeat(limits, n_runs),
        )

        n_fragments = (ends - starts - 1) // _FRAGMENT_WINDOWS + 1
        starts = (
            np.repeat(starts, n_fragments)
            + concat_ranges(0, n_fragments) * _FRAGMENT_WINDOWS
        )
        n_windows = np.minimum(np.repeat(ends, n_fragments) - starts, _FRAGMENT_WINDOWS)
        return starts, n_windows, np.repeat(minimisers[run_idx], n_fragments)


def _deduplicate_fragments(
    fragments: Texts, doc_ids: np.ndarray
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return distinct fragments in first-seen order, their minimum doc ids, and inverse indices."""
    encoded = fragments.to_arrow().dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.int64)
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return Texts.of(encoded.dictionary), min_doc_ids, inverse


def _minimiser_runs(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and value of each run of equal minimisers across the whole buffer."""
    # Shorter k-grams would match by chance, and longer ones would produce more fragments.
    width = max(1, length * 9 // 16)
    kgrams_per_window = length - width + 1
    uint64_view = texts.eight_bytes()
    n_windows = len(texts.data) - length + 1
    starts = [np.empty(0, np.int64)]
    minimisers = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _CHUNK_BYTES):
        n_kgrams = min(_CHUNK_BYTES, n_windows - chunk_start) + kgrams_per_window - 1
        chunk = uint64_view[chunk_start : chunk_start + n_kgrams + width - 1].copy()
        hashes = np.zeros(n_kgrams, np.uint64)
        for offset in range(0, width, 8):
            hashes ^= hashes >> 32
            hashes ^= (
                chunk[offset : offset + n_kgrams] & 256 ** min(8, width - offset) - 1
            )
            hashes *= GOLDEN_GAMMA
        span = 1
        while span < kgrams_per_window:
            step = min(span, kgrams_per_window - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        run_starts = np.flatnonzero(run_start_mask(hashes))
        starts.append(run_starts + chunk_start)
        minimisers.append(hashes[run_starts])
    starts = np.concatenate(starts)
    minimisers = np.concatenate(minimisers)
    is_run_start = run_start_mask(minimisers)
    return starts[is_run_start], mix64(minimisers[is_run_start])
