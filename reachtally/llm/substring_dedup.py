"""Remove duplicate word sequences using difference-cover anchors.

A difference cover modulo a period contains a pair of residues for every possible difference. For
any two match positions, a common shift of less than one period therefore puts both on cover
positions (Burkhardt and Kaerkkaeinen, 2003). Short anchors are hashed only at cover positions, and
only duplicate anchors are extended to the full windows that contain them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachtally.llm.arrays import (
    KeyGroups,
    merge_spans,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from reachtally.llm.blocks import BLOCK_BYTES, TextBlocks
from reachtally.llm.texts import Texts, Words, build_span_lists

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    period: int = 13,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and are not normalised. Windows are compared by 128-bit
    hashes, always against the original input. An occurrence is earlier if it has a smaller `doc_id`
    or starts earlier in the same document. A larger `period` produces fewer but shorter anchors,
    which match by chance more often; it never changes the result.

    Returns one row per document: `doc_id`, the remaining `text`, `n_words`, `n_removed`, the
    `removed` word index spans, and a `carried` struct with any columns listed in `carry`. Each span
    is removed with its trailing whitespace; all other bytes are preserved. Null texts and texts
    shorter than one window are unchanged. Rows with duplicate ids are ordered by text.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    extra_columns = (
        [F.struct(*(f"`{name}`" for name in carry)).alias("carried")] if carry else []
    )
    blocks = TextBlocks.of(docs, block_bytes, *extra_columns)
    finder = _DuplicatePassageFinder(window, period, difference_cover(period))
    # Short keys are safe for anchors: a collision only adds candidate windows to compare.
    anchor_counts = blocks.pool(finder.count_anchors, [np.add], key_bytes=4)
    min_doc_ids = blocks.pool(
        finder.claim_windows, [np.minimum], anchor_counts, key_bytes=16
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    if carry:
        schema.add("carried", blocks.rows.schema["carried"].dataType)
    return blocks.apply(finder.cut, schema, anchor_counts, min_doc_ids)


def difference_cover(period: int) -> tuple[int, ...]:
    """Greedily build a small set of residues whose differences cover all values modulo `period`."""
    cover, missing = [0], set(range(1, period))

    def get_differences(residue: int) -> set[int]:
        return {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while missing:
        best = max(
            range(period), key=lambda residue: len(get_differences(residue) & missing)
        )
        missing -= get_differences(best)
        cover.append(best)
    return tuple(sorted(cover))


@dataclass(frozen=True)
class _DuplicatePassageFinder:
    """The three per-block passes. Each recomputes the hashes that earlier results refer to."""

    window: int
    period: int
    cover: tuple[int, ...]

    def count_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct anchor hashes and their counts."""
        _, _, hashes = self._anchors(Texts.of(block["text"]).words())
        groups = KeyGroups(hashes)
        return groups.pick(hashes), groups.sizes

    def claim_windows(
        self, block: pa.Table, anchor_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct candidate window hashes and the minimum `doc_id` of each."""
        _, doc_idx, hashes = self._extend(
            Texts.of(block["text"]).words(), anchor_counts
        )
        groups = KeyGroups(*hashes.T)
        return groups.pick(hashes), groups.reduce(
            np.minimum, block["doc_id"].to_numpy()[doc_idx]
        )

    def cut(
        self, block: pa.Table, anchor_counts: np.ndarray, min_doc_ids: np.ndarray
    ) -> pa.Table:
        """Remove windows that have an earlier occurrence from the block's documents."""
        texts = Texts.of(block["text"])
        words = texts.words()
        starts, doc_idx, hashes = self._extend(words, anchor_counts)
        groups = KeyGroups(*hashes.T)
        group_ids = groups.numbers()
        is_duplicate = starts > groups.reduce(np.minimum, starts)[group_ids]
        is_duplicate |= block["doc_id"].to_numpy()[doc_idx] > min_doc_ids[group_ids]

        starts = starts[is_duplicate]
        doc_idx = doc_idx[is_duplicate]
        starts, ends, doc_idx = merge_spans(starts, starts + self.window, doc_idx)
        byte_ends = np.append(words.starts, len(texts.data))[ends]
        deduped = texts.without(
            words.starts[starts], np.minimum(byte_ends, texts.offsets[doc_idx + 1])
        )
        columns = {
            "doc_id": block["doc_id"],
            "text": pc.if_else(
                block["text"].is_valid(), deduped.to_arrow().view(pa.string()), None
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(
                ends - starts, np.searchsorted(starts, words.offsets)
            ),
            "removed": build_span_lists(starts, ends, words.offsets),
        }
        if "carried" in block.column_names:
            columns["carried"] = block["carried"]
        return pa.table(columns)

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, document index and hash of each anchor."""
        width = self.window - self.period + 1
        n_positions = np.where(words.counts >= self.window, words.counts - width + 1, 0)
        full_periods, remainder = np.divmod(n_positions, self.period)
        counts = full_periods * len(self.cover) + np.searchsorted(self.cover, remainder)
        period_idx, cover_idx = np.divmod(concat_ranges(0, counts), len(self.cover))
        doc_idx = sizes_to_segment_ids(counts)
        starts = (
            words.offsets[doc_idx]
            + period_idx * self.period
            + np.array(self.cover)[cover_idx]
        )
        return starts, doc_idx, window_hashes(words.hashes, starts, width)

    def _extend(
        self, words: Words, anchor_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, document index and hash pair of each window with a duplicate anchor."""
        anchors, doc_idx, hashes = self._anchors(words)
        is_duplicate = anchor_counts[KeyGroups(hashes).numbers()] > 1
        anchors = anchors[is_duplicate]
        doc_idx = doc_idx[is_duplicate]
        min_starts = np.maximum(anchors - self.period + 1, words.offsets[doc_idx])
        max_starts = np.minimum(anchors, words.offsets[doc_idx + 1] - self.window)
        min_starts, ends, doc_idx = merge_spans(min_starts, max_starts + 1, doc_idx)
        starts = concat_ranges(min_starts, ends - min_starts)
        hashes = [
            window_hashes(words.hashes, starts, self.window, seed) for seed in (1, 2)
        ]
        return starts, np.repeat(doc_idx, ends - min_starts), np.column_stack(hashes)
