"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and one on the whole corpus. They share the same
order, smoothing and vocabulary, so the difference in their losses measures domain similarity rather
than text length or rarity. The vocabulary and counts stay distributed: each block of documents
looks up only the n-grams it contains.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reachtally.llm.arrays import (
    GOLDEN_GAMMA,
    KeyGroups,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from reachtally.llm.blocks import BLOCK_BYTES, TextBlocks
from reachtally.llm.texts import PUNCTUATION_SPLIT_TABLE, Texts

_RESULT_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, "
    "target_loss double, background_loss double, score double"
)
_START, _END, _UNKNOWN, _ANY = np.arange(1, 5, dtype=np.uint64) * GOLDEN_GAMMA


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior: float = 200.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document's similarity to those in `target_ids`, relative to the whole corpus.

    Tokens are lowercased alphanumeric runs, runs of ASCII punctuation, and an end-of-text token.
    The vocabulary contains tokens that occur at least `min_count` times in the target, and both
    models treat any other token as unknown. The probability of an n-gram is
    `(count + prior * lower-order probability) / (context count + prior)`. For orders above one,
    a document's own n-grams are excluded from the counts (leave-one-out) to prevent memorization.

    Returns one row per document: `doc_id`, `in_target`, `n_tokens` (excluding the end token),
    `target_loss` and `background_loss` in bits per token, and their difference as `score`. Lower
    scores are closer to the target. A null or empty text is scored on its end token alone. Rows
    with duplicate ids are counted and scored separately. With no target, every token is unknown.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise ValueError("order, min_count and prior must be positive")
    blocks = TextBlocks.of(docs, block_bytes)
    scorer = _CrossEntropyScorer(order, min_count, prior)
    target = blocks.deal(target_ids)
    vocab_counts = blocks.pool(
        scorer.count_target_tokens, [np.add], target, key_bytes=6
    )
    ngram_counts = blocks.pool(
        scorer.count_ngrams, [np.add, np.add], target, vocab_counts, key_bytes=6
    )
    return blocks.apply(
        scorer.score, _RESULT_SCHEMA, target, vocab_counts, ngram_counts
    )


class _BlockTokens:
    """A block's tokens, dictionary-encoded as indices into the sorted `distinct` hashes."""

    def __init__(self, block: pa.Table, target_ids: np.ndarray) -> None:
        words = Texts.of(pc.utf8_lower(block["text"])).words(PUNCTUATION_SPLIT_TABLE)
        hashes = np.insert(words.hashes, words.offsets[1:], _END)
        groups = KeyGroups(hashes)
        self.distinct = groups.pick(hashes)
        self.numbers = groups.numbers()
        self.sizes = words.counts + 1
        self.firsts = sizes_to_offsets(self.sizes)[:-1]
        self.text_in_target = np.isin(block["doc_id"].to_numpy(), target_ids)
        self.in_target = np.repeat(self.text_in_target, self.sizes)

    def tally(self, ids: np.ndarray, num_distinct: int) -> np.ndarray:
        """Count the occurrences of each id in the target documents and in the whole block."""
        subsets = (ids[self.in_target], ids)
        return np.column_stack(
            [np.bincount(subset, minlength=num_distinct) for subset in subsets]
        )

    def repeats_in_text(self, ids: np.ndarray) -> np.ndarray:
        """For each token position, count the occurrences of its id within the same document."""
        packed = np.sort(ids << 32 | np.arange(len(ids)))
        positions = packed & (2**32 - 1)
        run_starts = np.flatnonzero(
            run_start_mask(packed >> 32)
            | run_start_mask(sizes_to_segment_ids(self.sizes)[positions])
        )
        run_lengths = np.diff(run_starts, append=len(ids))
        counts = np.empty(len(ids), np.int32)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts


@dataclass(frozen=True)
class _CrossEntropyScorer:
    """The three passes over a block: count target tokens, count n-grams and score documents."""

    order: int
    min_count: int
    prior: float

    def count_target_tokens(
        self, block: pa.Table, target_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct tokens and their counts in its target documents."""
        tokens = _BlockTokens(block, target_ids)
        return tokens.distinct, tokens.tally(tokens.numbers, len(tokens.distinct))[:, 0]

    def count_ngrams(
        self, block: pa.Table, target_ids: np.ndarray, vocab_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct n-grams of every order and their counts for both models."""
        tokens = _BlockTokens(block, target_ids)
        ngrams_by_order = list(self._ngrams(tokens, vocab_counts))
        hashes = np.concatenate([distinct for distinct, _ in ngrams_by_order])
        counts = np.vstack(
            [tokens.tally(ids, len(distinct)) for distinct, ids in ngrams_by_order]
        )
        sort_indices = np.argsort(hashes, kind="stable")
        return hashes[sort_indices], counts.take(sort_indices, axis=0)

    def score(
        self,
        block: pa.Table,
        target_ids: np.ndarray,
        vocab_counts: np.ndarray,
        ngram_counts: np.ndarray,
    ) -> pa.Table:
        """Compute the target loss, background loss and score of each document in the block."""
        tokens = _BlockTokens(block, target_ids)
        distinct, ngram_ids = zip(*self._ngrams(tokens, vocab_counts))
        sort_indices = np.argsort(np.concatenate(distinct), kind="stable")
        # Add-one smoothing for the end and unknown tokens, the only ones the target may lack.
        is_special = np.isin(distinct[1], [_END, _UNKNOWN])
        in_doc_counts = [tokens.repeats_in_text(ids) for ids in ngram_ids[1:]]
        losses = []
        for model_index, in_training_set in enumerate((tokens.in_target, True)):
            counts = np.empty(len(sort_indices))
            counts[sort_indices] = ngram_counts[model_index::2]
            total, *counts = np.split(
                counts, np.cumsum([len(hashes) for hashes in distinct[:-1]])
            )
            unigram_probs = ((counts[0] + is_special) / (total + 2))[ngram_ids[1]]
            leave_one_out_counts = (
                count[ids] - in_doc_count * in_training_set
                for count, ids, in_doc_count in zip(
                    counts, ngram_ids[1:], in_doc_counts
                )
            )
            losses.append(self._loss(tokens, unigram_probs, leave_one_out_counts))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "in_target": tokens.text_in_target,
                "n_tokens": tokens.sizes - 1,
                "target_loss": losses[0],
                "background_loss": losses[1],
                "score": losses[0] - losses[1],
            }
        )

    def _loss(
        self, tokens: _BlockTokens, probs: np.ndarray, counts: Iterator[np.ndarray]
    ) -> np.ndarray:
        """Compute each document's bits per token from unigram probabilities and n-gram counts."""
        lower_order_count = next(counts)
        num_docs = lower_order_count[tokens.firsts + tokens.sizes - 1]
        for count in counts:
            context_count = np.roll(lower_order_count, 1)
            context_count[tokens.firsts] = num_docs
            probs = (count + self.prior * probs) / (context_count + self.prior)
            lower_order_count = count
        return -np.add.reduceat(np.log2(probs), tokens.firsts) / tokens.sizes

    def _ngrams(
        self, tokens: _BlockTokens, vocab_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per order from 0, the distinct n-grams and the index of the one at each token.

        An n-gram is assigned to the position of its last token.
        """
        yield np.array([_ANY]), np.broadcast_to(0, len(tokens.numbers))
        in_vocab = (vocab_counts >= self.min_count) | (tokens.distinct == _END)
        unigrams, id_mapping = np.unique(
            np.where(in_vocab, tokens.distinct, _UNKNOWN), return_inverse=True
        )
        token_ids = id_mapping[tokens.numbers]
        yield unigrams, token_ids
        ngrams = unigrams[token_ids]
        for order in range(2, self.order + 1):
            context = np.roll(ngrams, 1)
            context[tokens.firsts] = _START ^ np.uint64(order)
            ngrams = mix64(mix64(context) + unigrams[token_ids])
            groups = KeyGroups(ngrams)
            yield groups.pick(ngrams), groups.numbers()
