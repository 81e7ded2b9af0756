"""Language identification that estimates the proportion of each language in a document.

A text is split into short spans, each assumed to be monolingual. Byte n-gram models give the
likelihood of every span in every language, and expectation-maximization (EM) estimates the mixture
proportions. A language is added only if its likelihood gain exceeds a penalty (after Lui, Lau and
Baldwin, 2014). A uniform model, labeled `und`, accounts for text that fits no trained language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from reachtally.llm.sizing import configure_for_long_texts
from reachtally.llm.texts import Texts, split_batches

UNDETERMINED = "und"

_NGRAM_ORDER = 3
_FEATURE_BITS = 17
_NUM_FEATURES = 2**_FEATURE_BITS
_SMOOTHING_WEIGHT = 0.01
_SPAN_BYTES = 32
_ITERATIONS = 10
# Digits, punctuation and line breaks are not language-specific, so map them to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, accepted boolean, "
    "mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities of every hashed byte trigram for each of the `languages`."""

    languages: tuple[str, ...]
    log_chances: np.ndarray


def train_language_profiles(
    docs: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train trigram profiles on the full text of documents with non-null `text` and `lang`.

    Each profile takes 0.5 MB regardless of the amount of training text.

    Raises:
        ValueError: if the language count exceeds `max_languages`, which caps the broadcast size.
    """
    configure_for_long_texts(docs.sparkSession)
    labeled_docs = docs.select("lang", "text").dropna()
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    counts = (
        labeled_docs.mapInArrow(_count_features, "lang string, feature int, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    count_matrix = np.zeros((len(languages), _NUM_FEATURES))
    lang_indices = pc.index_in(counts["lang"], languages).to_numpy()
    count_matrix[lang_indices, counts["feature"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    probs = (1 - _SMOOTHING_WEIGHT) * count_matrix / count_matrix.sum(
        1, keepdims=True
    ) + _SMOOTHING_WEIGHT / _NUM_FEATURES
    whitespace_features, _ = _extract_features(pa.array([""]))
    probs[:, whitespace_features] = 1 / _NUM_FEATURES
    return LanguageProfiles(
        tuple(languages.to_pylist()), np.log(probs).astype(np.float32)
    )


def detect_language(
    spark: SparkSession,
    text: Column | str,
    profiles: LanguageProfiles,
    penalty: float = 8.0,
    max_unexplained: float = 0.5,
) -> Column:
    """Detect the languages of each full text independently and return a struct column.

    - `mixture`: the selected languages and their shares, largest first. Each language incurs a
      log-likelihood cost of `penalty` plus half the log of the number of spans.
    - `lang_pred`: the trained language with the largest share, with ties broken alphabetically.
    - `score`: the expected share of the text in that language, from 0 to 1.
    - `accepted`: whether a language was detected and the `und` share is at most `max_unexplained`.

    A text that is null or has no letters gets `und`, a score of 0 and an empty mixture, and is not
    accepted. The same applies to every text if `profiles` has no languages.
    """
    configure_for_long_texts(spark)
    profiles_bc = spark.sparkContext.broadcast(
        (profiles.languages, profiles.log_chances)
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def infer(texts: pa.Array) -> pa.Array:
        local_profiles = LanguageProfiles(*profiles_bc.value)
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _predict_languages(
                    batch["text"], local_profiles, penalty, max_unexplained
                )
                for batch in batches
            ]
        )

    return infer(text)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigrams of the lowercased, space-padded texts and the per-text offsets."""
    padding = " " * (_NGRAM_ORDER - 1)
    padded = Texts.of(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts).fill_null(""), "")
    )
    letters = padded.data.tobytes().translate(_LETTERS_ONLY) + padding.encode()
    normalized = Texts(np.frombuffer(letters, np.uint8), padded.offsets)
    features = normalized.eight_bytes()[: len(padded.data)] & 256**_NGRAM_ORDER - 1
    features *= GOLDEN_GAMMA
    features >>= 64 - _FEATURE_BITS
    return features.view(np.int64), padded.offsets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in split_batches(batches, size=2**21, rows=8192):
        for lang in batch["lang"].unique().to_pylist():
            features, _ = _extract_features(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            totals[lang] = totals.get(lang, 0) + np.bincount(
                features, minlength=_NUM_FEATURES
            )
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "feature": seen, "count": counts[seen]}
        )


@dataclass(frozen=True)
class _Spans:
    """The likelihood of each span (columns) in each language (rows), and each text's span count."""

    likelihoods: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, profiles: LanguageProfiles) -> "_Spans":
        """Split texts into spans and score them per language, with the uniform model last."""
        features, offsets = _extract_features(texts)
        sizes = np.diff(offsets)
        counts = np.maximum(sizes // _SPAN_BYTES, 1)
        text_indices = sizes_to_segment_ids(counts)
        starts = (
            offsets[text_indices]
            + concat_ranges(0, counts) * sizes[text_indices] // counts[text_indices]
        )
        log_probs = [
            np.add.reduceat(profile.take(features), starts)
            for profile in profiles.log_chances
        ]
        log_probs = np.vstack(
            [*log_probs, np.diff(starts, append=len(features)) * -np.log(_NUM_FEATURES)]
        )
        # Trigrams overlap, so divide by the n-gram order to count each byte only once.
        return cls(np.exp((log_probs - log_probs.max(0)) / _NGRAM_ORDER), counts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average `values` over each text's spans."""
        return (
            np.add.reduceat(values, sizes_to_offsets(self.counts)[:-1], axis=-1)
            / self.counts
        )

    def expected_shares(self, shares: np.ndarray) -> np.ndarray:
        """Run one EM step from `shares` and return the updated mixture proportions."""
        weighted = self.likelihoods * np.repeat(shares, self.counts, axis=1)
        return self.mean(weighted / weighted.sum(0))

    def fit(self) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return each text's mixture proportions and log-likelihood."""
        num_languages = len(self.likelihoods)
        shares = np.full((num_languages, len(self.counts)), 1 / num_languages)
        for _ in range(_ITERATIONS if num_languages > 1 else 0):
            shares = self.expected_shares(shares)
        mixture_likelihoods = (
            self.likelihoods * np.repeat(shares, self.counts, axis=1)
        ).sum(0)
        return shares, self.mean(np.log(mixture_likelihoods)) * self.counts

    def only(self, text_indices: np.ndarray, lang_indices: np.ndarray) -> "_Spans":
        """Select the given texts' spans, restricting each text to its column of `lang_indices`."""
        counts = self.counts[text_indices]
        span_indices = concat_ranges(
            sizes_to_offsets(self.counts)[text_indices], counts
        )
        return _Spans(
            self.likelihoods[np.repeat(lang_indices, counts, axis=1), span_indices],
            counts,
        )


def _choose_mixtures(spans: _Spans, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture proportions for its best language subset and for all languages."""
    full_shares, upper_bound = spans.fit()
    ranking = np.argsort(-full_shares, axis=0, kind="stable")
    cost = penalty + np.log(spans.counts) / 2
    best_shares = np.zeros_like(full_shares)
    best_scores = np.full(len(cost), -np.inf)
    for size in range(1, len(ranking) + 1):
        # The full mixture bounds the likelihood of any subset, so most texts stop at one language.
        active = np.flatnonzero(upper_bound - size * cost > best_scores)
        if not len(active):
            break
        shares, log_likelihood = spans.only(active, ranking[:size, active]).fit()
        scores = log_likelihood - size * cost[active]
        improved = scores > best_scores[active]
        active = active[improved]
        best_shares[ranking[:size, active], active], best_scores[active] = (
            shares[:, improved],
            scores[improved],
        )
    return best_shares, full_shares


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float, max_unexplained: float
) -> pa.StructArray:
    spans = _Spans.of(texts, profiles)
    shares, full_shares = _choose_mixtures(spans, penalty)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
        profiles.languages
    )

    candidate_shares = np.where(shares[:-1].any(0), shares, full_shares)
    candidate_shares[-1] = -1
    top_lang = np.where(
        is_classifiable, candidate_shares.argmax(0), len(profiles.languages)
    )
    # Weight each span's prior by the number of other spans, so very short texts stay uncertain.
    expected = spans.expected_shares(shares * (spans.counts - 1) + 1 / len(shares))

    ranking = np.argsort(-shares.T, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares.T, ranking, axis=1)
    in_mixture = (sorted_shares > 0) & is_classifiable[:, None]
    components = pa.StructArray.from_arrays(
        [labels.take(ranking[in_mixture]), sorted_shares[in_mixture]], ["lang", "share"]
    )
    columns = {
        "lang_pred": labels.take(top_lang),
        "score": np.minimum(expected[top_lang, np.arange(len(top_lang))], 1)
        * is_classifiable,
        "accepted": is_classifiable & (shares[-1] <= max_unexplained),
        "mixture": pa.ListArray.from_arrays(
            sizes_to_offsets(in_mixture.sum(1)), components
        ),
    }
    return pa.record_batch(columns).to_struct_array()
