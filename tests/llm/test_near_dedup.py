"""Test MinHash estimates of weighted Jaccard similarity, and clusters against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reachtally.llm import near_dedup
from reachtally.llm.arrays import mix64, sizes_to_offsets
from reachtally.llm.bag_minhash import Bags, compute_signatures
from reachtally.llm.near_dedup import cluster_near_duplicates
from tests.llm.corpus import (
    replace_random_words,
    make_dataframe,
    random_text,
    make_documents_with_duplicates,
)


def brute_force(rows: list[tuple]) -> dict[int, int]:
    bags = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    hashes = {
        doc_id: {
            hash((shingle, occurrence))
            for shingle, count in bag.items()
            for occurrence in range(count)
        }
        for doc_id, bag in bags.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left_id, right_id in combinations(bags, 2):
        intersection_size = len(hashes[left_id] & hashes[right_id])
        if 5 * intersection_size >= 4 * (
            len(hashes[left_id]) + len(hashes[right_id]) - intersection_size
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def make_bags(*weights: list[int]) -> Bags:
    shingles = [mix64(np.flatnonzero(bag).astype(np.uint64)) for bag in weights]
    nonzero_weights = [weight for bag in weights for weight in bag if weight]
    return Bags(
        np.concatenate(shingles),
        np.array(nonzero_weights),
        sizes_to_offsets(list(map(len, shingles))),
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([5], [7]),
        ([1_000, 3], [600, 400]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        (list(range(50)), list(range(50, 0, -1))),
        ([3, 0], [0, 3]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    signatures = compute_signatures(make_bags(one, other), 8_192)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = pa.array([text for _, text in make_documents_with_duplicates(1)[:30]])
    unbatched = [
        compute_signatures(Bags.of(texts[i : i + 1], 5), 64)[0]
        for i in range(len(texts))
    ]
    assert (compute_signatures(Bags.of(texts, 5), 64) == unbatched).all()


def test_clusters_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(6):
        # Groups with similarities above and below the threshold, then a chain of cumulative edits.
        base = random_text(rng, rng.randrange(80, 200))
        texts += [
            replace_random_words(rng, base, rng.randrange(1, 5)) for _ in range(20)
        ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 1))
    words = random_text(rng, 104).split()
    texts += [" ".join(words), " ".join(words[:84]).upper(), " ".join(words[21:])]
    texts += ["a b c d e " * repeats for repeats in (10, 12, 30)] + [
        "a b",
        "A  b",
        "a b c",
    ]
    rows = make_documents_with_duplicates(3) + list(enumerate(texts, 1_000))

    actual = cluster_near_duplicates(
        make_dataframe(spark, [*rows, *rows[::9], (None, texts[0])])
    ).collect()
    expected = brute_force(rows)
    assert sorted(map(tuple, actual)) == sorted(expected.items())
    at_threshold, below_threshold = (expected[doc_id] for doc_id, _ in rows[-8:-6])
    assert at_threshold == rows[-9][0] != below_threshold


@pytest.fixture
def compared(monkeypatch):
    """Record how many distinct candidate pairs each verification call fetches and compares."""
    pair_counts = []
    original_verified = near_dedup._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return pair_counts


def test_similar_documents_below_threshold_need_few_comparisons(spark, compared):
    rng = random.Random(5)
    base = random_text(rng, 400)
    rows = [(doc_id, replace_random_words(rng, base, 8)) for doc_id in range(500)]
    assert dict(
        cluster_near_duplicates(make_dataframe(spark, rows)).collect()
    ) == brute_force(rows)
    assert sum(compared) < 25 * len(rows)


def test_large_clusters_with_shared_passage_need_few_comparisons(spark, compared):
    rng = random.Random(4)
    passage = random_text(rng, 165)
    bases = [f"{passage} {random_text(rng, 35)}" for _ in range(2)]
    texts = [
        text
        for base in bases
        for text in [base, *(replace_random_words(rng, base, 1) for _ in range(499))]
    ]
    texts += [f"{passage} {random_text(rng, 35)}" for _ in range(500)]
    clusters = cluster_near_duplicates(
        make_dataframe(spark, list(enumerate(texts)))
    ).collect()

    assert dict(clusters) == {
        i: i if i >= 1_000 else i // 500 * 500 for i in range(1_500)
    }
    assert sum(compared) < 8 * len(texts)
