"""Test word-level substring deduplication against a brute-force sliding-window scan."""

import random
import re

import pytest

from reachtally.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpus import make_dataframe, random_text, make_documents_with_duplicates

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0], (row[1] or "").encode())):
        words, removed = WORD_PATTERN.findall(text or ""), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        result.append(
            (doc_id, len(words), len(removed), sorted(removed), remaining_words)
        )
    return sorted(result)


@pytest.mark.parametrize("period", [*range(1, 40), 133])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.5 * period**0.5 + 1


@pytest.mark.parametrize(("window", "period"), [(20, 13), (20, 20), (5, 3)])
def test_removed_spans_match_brute_force(spark, window, period):
    rows = make_documents_with_duplicates(seed=period)
    rows += [rows[30], (rows[31][0], rows[32][1])]
    docs_df = make_dataframe(spark, [*rows, (None, rows[40][1])])
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [position for span in row.removed for position in range(*span)],
            WORD_PATTERN.findall(row.text or ""),
        )
        for row in remove_repeated_passages(
            docs_df, window, period, block_bytes=40_000
        ).collect()
    ]
    assert sorted(actual) == brute_force(rows, window)


def test_window_length_duplicate_is_detected_at_every_alignment(spark):
    rng, rows = random.Random(1), []
    for first_offset in range(13):
        for second_offset in range(13):
            shared_passage = random_text(rng, 20)
            for offset in (first_offset, second_offset):
                unique_words = [
                    f"w{len(rows)}-{position}" for position in range(offset + 1)
                ]
                rows.append(
                    (
                        len(rows),
                        " ".join([*unique_words[1:], shared_passage, unique_words[0]]),
                    )
                )
    actual = (
        remove_repeated_passages(make_dataframe(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert dict(actual) == {doc_id: 20 * (doc_id % 2) for doc_id, _ in rows}


def test_preserves_whitespace_and_passthrough_columns(spark):
    rows = [
        (1, " a b\tc\n", "en"),
        (2, "x\n\na  b c \ty ", "de"),
        (3, None),
        (4, "a b c", ""),
    ]
    deduped_df = remove_repeated_passages(
        make_dataframe(spark, rows), 3, 2, carry=["lang", "block"]
    )
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text", "carried.*").collect())
    ) == [
        (1, " a b\tc\n", "en", "extra"),
        (2, "x\n\ny ", "de", "extra"),
        (3, None, None, "extra"),
        (4, "", "", "extra"),
    ]
