"""Test cross-entropy losses against pure-Python target and background n-gram models."""

import math
import random
import re
import string
from collections import Counter

import pytest

from reachtally.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import make_dataframe, random_text, make_documents_with_duplicates

PUNCTUATION = re.escape(string.punctuation)
TOKEN_PATTERN = re.compile(f"[{PUNCTUATION}]+|[^{PUNCTUATION}{string.whitespace}]+")
START, END, UNKNOWN = " start", " end", " unknown"


def brute_force(
    rows: list[tuple], target_ids: set[int], order: int, prior: float
) -> list[tuple]:
    docs = [
        (doc_id, [*TOKEN_PATTERN.findall((text or "").lower()), END])
        for doc_id, text in rows
    ]
    token_counts = Counter(
        token for doc_id, tokens in docs if doc_id in target_ids for token in tokens
    )
    vocab = {END} | {token for token, count in token_counts.items() if count >= 2}

    def extract_ngrams(tokens: list[str]) -> list[list[tuple]]:
        padded = [START] * order + [
            token if token in vocab else UNKNOWN for token in tokens
        ]
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - size : end]) for size in range(1, order + 1)]
            for end in ends
        ]

    def count_ngrams(tokens: list[str]) -> Counter:
        ngrams = [
            ngram for token_ngrams in extract_ngrams(tokens) for ngram in token_ngrams
        ]
        return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)

    def compute_loss(tokens: list[str], counts: Counter, held_out: Counter) -> float:
        bits = 0
        for unigram, *higher_order in extract_ngrams(tokens):
            prob = (counts[unigram] + (unigram[0] in (END, UNKNOWN))) / (
                counts[(None,)] + 2
            )
            for ngram in higher_order:
                ngram_count, context_count = (
                    counts[key] - held_out[key] for key in (ngram, (*ngram[:-1], None))
                )
                prob = (ngram_count + prior * prob) / (context_count + prior)
            bits -= math.log2(prob)
        return bits / len(tokens)

    target_counts = Counter()
    background_counts = Counter()
    for doc_id, tokens in docs:
        background_counts.update(count_ngrams(tokens))
        target_counts.update(count_ngrams(tokens) if doc_id in target_ids else ())
    return sorted(
        (
            doc_id,
            len(tokens) - 1,
            compute_loss(
                tokens,
                target_counts,
                count_ngrams(tokens) if doc_id in target_ids else Counter(),
            ),
            compute_loss(tokens, background_counts, count_ngrams(tokens)),
        )
        for doc_id, tokens in docs
    )


@pytest.mark.parametrize(
    ("order", "target_share"), [(2, 0.3), (3, 0.5), (1, 0.3), (2, 0)]
)
def test_losses_match_brute_force(spark, order, target_share):
    rng = random.Random(order)
    rows = [
        *make_documents_with_duplicates(order),
        (500, "Ab, AB... ab!"),
        (500, "Ab, AB... ab!"),
    ]
    target_rows = [(doc_id,) for doc_id, _ in rows if rng.random() < target_share]
    scored_df = cross_entropy_difference(
        make_dataframe(spark, [*rows, (None, "ab ab")]),
        make_dataframe(spark, [*target_rows, *target_rows, (None,), (999,)]),
        order,
        prior=5.0,
        block_bytes=50_000,
    )
    actual = scored_df.select(
        "doc_id", "n_tokens", "target_loss", "background_loss"
    ).collect()
    expected = brute_force(rows, {doc_id for (doc_id,) in target_rows}, order, 5.0)
    assert sorted(map(tuple, actual)) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_unlabelled_in_domain_texts_score_lowest(spark):
    rng = random.Random(2)
    vocabs = [random_text(rng, 30, alphabet).split() for alphabet in ("abc", "xyz")]
    rows = [
        (doc_id, " ".join(rng.choices(vocabs[doc_id % 2], k=80)))
        for doc_id in range(60)
    ]
    scored_df = cross_entropy_difference(
        make_dataframe(spark, rows), make_dataframe(spark, rows[:20:2])
    )
    ranked = scored_df.filter("NOT in_target").orderBy("score").collect()
    assert [row.doc_id % 2 for row in ranked] == [0] * 20 + [1] * 30
    assert ranked[19].score < 0 < ranked[20].score
