"""Test positional-index phrase search against a full scan, and check benchmark overlap."""

import random
from collections import Counter

import pytest

from reachtally.llm.decontamination import benchmark_overlap
from reachtally.llm.positional_index import PositionalIndex
from tests.llm.corpus import make_dataframe


def brute_force(
    texts: list[list[str]], phrases: list[list[str]], slop: int
) -> list[tuple]:
    word_counts = Counter(word for words in texts for word in words)
    result = []
    shifts = sorted(range(-slop, slop + 1), key=abs)
    for phrase_id, phrase in enumerate(phrases):
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: word_counts[phrase[offset]]
        )
        for doc_id, words in enumerate(texts):
            word_at = dict(enumerate(words))
            for anchor in (
                pos for pos, word in word_at.items() if word == phrase[rarest_offset]
            ):
                matches = [
                    next(
                        (
                            (expected_pos + shift, abs(shift))
                            for shift in shifts
                            if word_at.get(expected_pos + shift) == word
                        ),
                        0,
                    )
                    for expected_pos, word in enumerate(phrase, anchor - rarest_offset)
                ]
                if all(matches):
                    positions, distances = zip(*matches)
                    result.append(
                        (
                            phrase_id,
                            doc_id,
                            min(positions),
                            max(positions) + 1,
                            sum(distances),
                        )
                    )
    return sorted(result)


@pytest.mark.parametrize(("slop", "filter_words"), [(0, 2**17), (2, 1)])
def test_phrase_search_matches_brute_force(
    spark, output_dir, monkeypatch, slop, filter_words
):
    monkeypatch.setattr("reachtally.llm.ids.FILTER_WORDS", filter_words)
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdef", [9, 7, 4, 2, 1, 1], k=rng.randrange(60))
        for _ in range(80)
    ]
    phrases = [rng.choices("abcdefg", k=size) for size in (1, 2, 3, 4, 5) * 6] + [
        ["a"] * 4
    ]
    PositionalIndex.build(
        make_dataframe(spark, list(enumerate(map(" ".join, texts)))), output_dir
    )
    phrases_df = spark.createDataFrame(
        list(enumerate([*phrases, [], None])), "phrase_id long, words array<string>"
    )
    actual = PositionalIndex.open(spark, output_dir).search(phrases_df, slop).collect()
    assert sorted(map(tuple, actual)) == brute_force(texts, phrases, slop)


def test_benchmark_overlap_matches_hand_computed_values(spark):
    docs = [
        (1, "ONE two,three_four five; x one two three"),
        (2, "two three x four"),
        (3, "Été x été"),
        (4, None),
        (5, "no id here"),
        (5, "no id here"),
        (None, "one two three"),
    ]
    items = [
        (7, "one two three four five"),
        (10, "Two, three!"),
        (10, "Two, three!"),
        (2, "été"),
    ]
    items += [(None, "no id"), (8, "..."), (9, None)]
    index = PositionalIndex.build(make_dataframe(spark, docs))
    overlap_df = benchmark_overlap(
        index, make_dataframe(spark, items, "benchmark"), window=3
    )
    assert sorted(map(tuple, overlap_df.collect())) == [
        (1, 9, 8, [(0, 5), (6, 9)], [7, 10]),
        (2, 4, 2, [(0, 2)], [10]),
        (3, 3, 1, [(2, 3)], [2]),
        (4, 0, 0, [], []),
        (5, 3, 2, [(0, 2)], []),
    ]
