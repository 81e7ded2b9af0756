"""Test BWT merging against sorted suffixes, and byte-level deduplication against a sliding-window scan."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest

from reachtally.llm.bwt import END_SYMBOL, Transform, merge_shards
from reachtally.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import make_dataframe, make_documents_with_duplicates


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + length], doc_id)
                < doc_id
            ):
                removed[start : start + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        result.append(
            (
                doc_id,
                remaining_bytes,
                len(text),
                removed.sum(),
                list(map(tuple, spans.tolist())),
            )
        )
    return sorted(result)


def random_strings(seed: int) -> np.ndarray:
    rng = random.Random(seed)
    strings = [
        rng.choices([1, 2, 256], [6, 2, 1], k=rng.randrange(25)) for _ in range(40)
    ]
    return np.array(
        [symbol for string in strings * 2 for symbol in (*string, END_SYMBOL)],
        np.uint16,
    )


def suffix(text: np.ndarray, position: int) -> list[int]:
    rest = text[position:].tolist()
    return rest[: rest.index(END_SYMBOL)]


@pytest.mark.parametrize("seed", range(5))
def test_shard_has_valid_suffix_array_and_lf_mapping(seed):
    text = random_strings(seed)
    shard = Transform.of(text)
    assert shard.positions.tolist() == sorted(
        range(len(text)), key=lambda i: suffix(text, i)
    )
    non_sentinel = shard.symbols != END_SYMBOL
    assert (shard.positions[shard.last_to_first()] == shard.positions - 1)[
        non_sentinel
    ].all()


@pytest.mark.parametrize(("depth", "stride"), [(25, 1), (6, 1), (12, 4), (10, 4)])
def test_merge_sorts_suffixes_and_returns_lcp_array(depth, stride):
    text = random_strings(depth)
    boundaries = [0, *(np.flatnonzero(text == END_SYMBOL)[[3, 4, 30, 55, -1]] + 1)]
    shards = [
        Transform.of(text[start:end], start) for start, end in pairwise(boundaries)
    ]
    merged, lcp_array = merge_shards(shards, depth, stride)

    assert sorted(merged.positions) == list(range(len(text)))
    assert (merged.symbols == text[merged.positions - 1]).all()
    prefixes = [suffix(text, position)[:depth] for position in merged.positions]
    assert prefixes == sorted(prefixes)
    for (previous, current), reported_lcp in zip(pairwise(prefixes), lcp_array[1:]):
        exact_lcp = len(os.path.commonprefix([previous, current]))
        if previous != current or exact_lcp == depth:
            assert reported_lcp == (
                depth if exact_lcp == depth else exact_lcp // stride * stride
            )


@pytest.mark.parametrize(
    ("length", "crowded_from"), [(50, 10_000), (50, 20), (7, 50), (120, 2)]
)
def test_removed_spans_match_brute_force(spark, length, crowded_from):
    rows = make_documents_with_duplicates(seed=length + crowded_from)
    rows += [rows[30], (rows[31][0], rows[32][1])]
    docs_df = make_dataframe(spark, [*rows, (None, rows[40][1])])
    deduped_df = remove_repeated_bytes(
        docs_df, length, crowded_from, block_bytes=100_000
    )
    assert sorted(map(tuple, deduped_df.collect())) == brute_force(rows, length)


def test_match_never_spans_documents_but_may_split_multibyte_character(spark):
    rows = [(1, "abc"), (2, "def"), (3, "bcde"), (4, "wxyé wxyé"), (5, "wxyè")]
    deduped_df = remove_repeated_bytes(make_dataframe(spark, rows), 4).select(
        "doc_id", "kept"
    )
    assert dict(deduped_df.collect()) == {
        doc_id: text.encode() for doc_id, text in rows
    } | {5: b"\xa8"}
