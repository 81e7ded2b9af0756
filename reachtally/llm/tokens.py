"""Tokenize documents and split their token ids into pieces of bounded length."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reachtally.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from reachtally.llm.ids import filter_valid_ids
from reachtally.llm.sizing import configure_for_long_texts
from reachtally.llm.texts import Texts, release_memory, split_batches

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 6 * 2**20
_WORDS_PER_CALL = 64
_REMEMBERED_BYTES = 2**25
_PLAIN_WORD_PATTERN = r"^\pL+[[:punct:]]*$"
_PUNCTUATION_BOUNDARY_PATTERN = r"([a-z])([[:punct:]])"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(directory, name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of at most `max_length` ids.

    `by_word` encodes each distinct word once per task, which is several times faster. It is only
    correct for a BPE tokenizer that lowercases, drops whitespace, splits letters from punctuation
    and uses an end-of-word suffix.

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset, its `length`, and its
    `ids` as little-endian uint32 values. Only a document's last piece can be shorter. A null or
    empty text yields only `eos_id`, and rows with duplicate ids are tokenized independently.
    """
    configure_for_long_texts(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = _WordEncoder(tokenizer) if by_word else partial(_encode, tokenizer)
        for batch in _coalesce_batches(split_batches(batches)):
            ids = encode(batch["text"].fill_null(""))
            yield from split_batches(
                [_split_into_pieces(batch["doc_id"], ids, max_length, eos_id)], "ids"
            )
            release_memory()

    return (
        filter_valid_ids(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_partition, _PIECES_SCHEMA)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to a few megabytes each, large enough that most words repeat in a batch."""
    for batch in batches:
        buffered, size = [batch], batch.nbytes
        while size < _BATCH_BYTES and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            size += batch.nbytes
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    arrays = [pa.array([], pa.list_(pa.uint32()))]
    for batch in split_batches(
        [pa.record_batch({"text": texts})], size=2**16, rows=512
    ):
        encoded = tokenizer.encode_batch_fast(
            batch["text"].to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encoded]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        arrays.append(
            pa.ListArray.from_arrays(offsets, np.fromiter(chain(*ids), np.uint32))
        )
    return pa.concat_arrays(arrays)


class _WordEncoder:
    """Encodes texts using a cache of token ids for each distinct word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "only a tokenizer that marks the ends of words can encode by word"
            )
        self._tokenizer = tokenizer
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, token_id in tokenizer.get_vocab().items():
            self._ends_word[token_id] = token.endswith(suffix)
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_distinct_words(texts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Normalise and encode words; merging variants like `Word,` and `word.` saves a third."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        normalised = pc.replace_substring_regex(
            pc.ascii_lower(words), _PUNCTUATION_BOUNDARY_PATTERN, r"\1 \2"
        )
        return _encode_by_distinct_words(
            pc.if_else(is_plain, normalised, words), self._look_up
        )

    def _forget(self) -> None:
        self._forms = pa.array([], pa.string())
        self._ids = _encode(self._tokenizer, self._forms)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct normalised words, using a bounded cache across batches."""
        if self._forms.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_misses = words.filter(pc.invert(pc.is_in(words, self._forms)))
        self._forms = pa.concat_arrays([self._forms, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_forms(cache_misses)])
        return self._ids.take(pc.index_in(words, self._forms))

    def _encode_forms(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        non_alpha_ids = _encode(self._tokenizer, words.filter(~is_alpha))
        ids = pa.concat_arrays(
            [non_alpha_ids, self._encode_together(words.filter(is_alpha))]
        )
        return ids.take(np.argsort(np.argsort(is_alpha, kind="stable"), kind="stable"))

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode joined words to amortise the dominant call overhead, then split at word ends."""
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
        ids = _encode(self._tokenizer, joined).flatten().to_numpy()
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return _encode(self._tokenizer, words)
        return pa.ListArray.from_arrays(np.append(0, ends), ids)


def _encode_by_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once and concatenate the token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    text_offsets = words.offsets
    words = words.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    sizes = np.diff(offsets) + 1
    n_pieces = (sizes - 1) // max_length + 1
    doc_idx = sizes_to_segment_ids(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    lengths = np.minimum(sizes[doc_idx] - piece_idx * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": Texts(
                ids_with_eos.view(np.uint8), sizes_to_offsets(lengths) * 4
            ).to_arrow(),
        }
    )
