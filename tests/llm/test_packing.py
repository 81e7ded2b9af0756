"""Test sequence packing: dominance reduction, best-fit decreasing and token round trips."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reachtally.llm.layouts import (
    best_fit_decreasing,
    plan_layouts,
    reduce_by_dominance,
)
from reachtally.llm.packing import assemble_sequences, pack_pieces, compute_slice_counts
from reachtally.llm.queries import TOKENIZER, packed_sequences, read_table
from reachtally.llm.tokens import (
    _WordEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import make_dataframe, make_documents_with_duplicates


def length_histogram(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(lengths, minlength=capacity + 1)


def optimal_sequence_count(counts: np.ndarray) -> int:
    lengths = np.repeat(np.arange(len(counts)), counts).tolist()
    capacity = len(counts) - 1

    @cache
    def solve(remaining: tuple[int, ...], free_space: int) -> int:
        candidates = (
            (
                solve(rest, free_space - length)
                if length <= free_space
                else 1 + solve(rest, capacity - length)
            )
            for i, length in enumerate(remaining)
            for rest in [remaining[:i] + remaining[i + 1 :]]
        )
        return min(candidates, default=0)

    return solve(tuple(lengths), 0)


def assert_contiguous(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("lengths", "fixed"),
    [
        ([100, 70, 30], {(100,), (70, 30)}),
        ([95, 10, 10, 10, 10], {(95,)}),
        ([60, 35, 15, 15, 15, 15], {(60, 35)}),
        ([60, 20, 18, 17, 17, 17, 17], {(60, 20, 18)}),
        ([50, 20, 10, 10, 10], set()),
    ],
)
def test_dominant_sets_are_fixed(lengths, fixed):
    layouts, _ = reduce_by_dominance(length_histogram(lengths, 100))
    assert {layout.lengths for layout in layouts} == fixed


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, layout_sizes = random.Random(1), Counter()
    for _ in range(400):
        counts = length_histogram(
            rng.choices(range(rng.randint(3, 9), rng.randint(14, 31)), k=9), 30
        )
        fixed, remaining = reduce_by_dominance(counts)
        layout_sizes.update(len(layout.lengths) for layout in fixed)
        n_fixed = sum(layout.sequences for layout in fixed)
        assert n_fixed + optimal_sequence_count(remaining) == optimal_sequence_count(
            counts
        )
    assert min(layout_sizes[size] for size in (1, 2, 3)) > 20


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        lengths, residuals = rng.choices(rng.sample(range(1, 61), 8), k=150), []
        for length in sorted(lengths, reverse=True):
            candidates = [residual for residual in residuals if residual >= length]
            residual = (
                residuals.pop(residuals.index(min(candidates))) if candidates else 60
            )
            residuals.append(residual - length)
        layouts = best_fit_decreasing(length_histogram(lengths, 60))
        planned = [
            layout.lengths for layout in layouts for _ in range(layout.sequences)
        ]
        assert sorted(60 - sum(sequence) for sequence in planned) == sorted(residuals)
        assert sorted(length for sequence in planned for length in sequence) == sorted(
            lengths
        )


def test_plan_stays_small_for_huge_piece_counts():
    counts = np.append(0, np.random.default_rng(3).geometric(1e-10 * np.arange(1, 513)))
    layouts = plan_layouts(counts)
    assert len(layouts) < 3 * 512
    assert (
        sum(len(layout.lengths) * layout.sequences for layout in layouts)
        == counts.sum()
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_tokens_round_trip_through_packed_sequences(spark, name, by_word):
    rows = [
        row for row in make_documents_with_duplicates(1) if len(row[1] or "") < 20_000
    ]
    rows.append((1000, "ΟΔΟΣ İ é ́ it 's 12,5 x\x1cy <|endoftext|> <|ENDOFTEXT|>"))
    rows.append(
        (1001, "Word, WORD... it' It's été. Été, a.b x\u00a0y Straße!? ǅ. word")
    )
    pieces_df = tokenize_into_pieces(
        make_dataframe(spark, [*rows, (None, "x")]),
        resolve_tokenizer_path(name),
        256,
        1,
        by_word,
    )
    actual = defaultdict(dict)
    for sequence in assemble_sequences(pack_pieces(pieces_df, 256)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 256
        for offset, doc_id, piece, length in sequence.pieces:
            actual[doc_id][piece * 256] = ids[offset : offset + length]

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    expected = {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[doc_id] = {
            start: ids[start : start + 256] for start in range(0, len(ids), 256)
        }
    assert actual == expected


@pytest.mark.parametrize("letters", ["abS", "aBéÉßs語", "aİΣ\u0301\u0958\u2126"])
def test_per_word_encoding_matches_full_text_encoding(letters, monkeypatch):
    monkeypatch.setattr("reachtally.llm.tokens._REMEMBERED_BYTES", 100_000)
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    parts = [*letters * 4, *".,'|<>=1 \n\u00a0\u0338", " ", " ", "<|endoftext|>", "'ll"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2_000)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    batches = (
        pa.array(texts[start : start + 200]) for start in range(0, len(texts), 200)
    )
    assert (
        pa.concat_arrays(list(map(_WordEncoder(tokenizer), batches))).to_pylist()
        == expected
    )


def test_packs_every_row_with_duplicates_and_skewed_lengths(spark):
    rows = [
        (doc_id // 2, 0, 3 if doc_id % 3 else 7, "x", "y") for doc_id in range(3_000)
    ]
    pieces_df = spark.createDataFrame(
        rows, ["doc_id", "piece", "length", "row", "rank"]
    )
    packed = pack_pieces(pieces_df, 13).collect()
    assert Counter(tuple(piece)[:5] for piece in packed) == Counter(rows)
    assert assert_contiguous(packed, 13) == 1_000
    with pytest.raises(ValueError, match="1000 pieces"):
        pack_pieces(pieces_df, 6)


@pytest.mark.parametrize("scale", [10**3, 10**6, 10**9])
def test_slice_size_is_bounded_at_any_scale(spark, scale):
    counts = length_histogram([4096] + [100] * 30 + [1] * 30, 4096) * scale
    rows_per_slice = counts / compute_slice_counts(spark, counts)
    assert (rows_per_slice * np.arange(len(counts))).max() <= min(
        2**22, 4096 * scale / 4
    )
    assert rows_per_slice.max() <= 2**18


def test_sample_packing_is_near_optimal(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).collect()
    assert (
        assert_contiguous(pieces, 4096)
        <= sum(piece.length for piece in pieces) / 4096 + 2
    )

    longest = (
        read_table(spark, sample_dir, "documents")
        .orderBy("n_chars", ascending=False)
        .first()
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    ids = np.array(
        [*tokenizer.encode(longest.text, add_special_tokens=False).ids, 1], "<u4"
    )
    assert {
        piece.start: piece.ids_crc32
        for piece in pieces
        if piece.doc_id == longest.doc_id
    } == {
        start: zlib.crc32(ids[start : start + 4096])
        for start in range(0, len(ids), 4096)
    }
