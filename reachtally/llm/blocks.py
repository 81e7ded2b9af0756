"""Join blocks of documents to corpus-wide n-gram statistics.

Exploding a corpus into one row per n-gram, aggregating and joining back shuffles many times its
size, and frequent n-grams cause skew. Instead, documents are hash-partitioned into blocks. A block
emits each of its distinct keys once, packed into arrays with one row per hash bucket. Spark groups
those rows by bucket and cogroups the replies with the block, preserving request order. Neither
positions nor duplicate keys are shuffled, and the hottest key costs one entry per block.

Block assignment depends only on document ids, so a lost task can safely be recomputed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachtally.llm.arrays import KeyGroups, run_start_mask, sizes_to_offsets
from reachtally.llm.ids import filter_valid_ids
from reachtally.llm.sizing import (
    configure_for_long_texts,
    group_round_robin,
    compute_partition_count,
)
from reachtally.llm.texts import Texts, release_memory
from reachtally.sources.workspace import materialise

BLOCK_BYTES = 6 * 2**20

_REQUEST_SCHEMA = "block int, bucket int, items long, keys binary, numbers binary"
_REPLY_SCHEMA = "block int, bucket int, numbers binary"
# Per-row overhead added to each document's size, which caps the row count when texts are empty.
_ROW_BYTES = 32
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class Request:
    """A block's lookup request, with a key and a row of integer `numbers` per item.

    `routes` holds ascending 64-bit partitioning hashes. Items with equal hashes share a bucket.
    """

    routes: np.ndarray
    keys: Texts
    numbers: np.ndarray


@dataclass(frozen=True)
class TextBlocks:
    """Documents hash-partitioned into `count` blocks.

    Per-block callbacks receive the block as an Arrow table sorted by `doc_id` and `text`,
    followed by that block's decoded values from each DataFrame in `prior_replies`.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int, *extra_columns: Column | str
    ) -> "TextBlocks":
        """Partition `doc_id`, `text` and any `extra_columns` into blocks of about `block_bytes`."""
        configure_for_long_texts(docs.sparkSession)
        valid_docs = filter_valid_ids(docs).select("doc_id", "text", *extra_columns)
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        total_bytes = valid_docs.agg(F.sum(row_bytes)).first()[0] or 0
        num_blocks = compute_partition_count(
            docs.sparkSession, total_bytes, block_bytes
        )
        return cls(
            valid_docs.withColumn("block", _hash_doc_id_to_block(num_blocks)),
            num_blocks,
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *prior_replies: DataFrame,
    ) -> DataFrame:
        """Apply `func` to each block and return the combined output rows."""
        rounds = range(len(prior_replies))

        def process_block(block: pa.Table, replies: pa.Table | None) -> pa.Table:
            sorted_block = block.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            round_replies = (
                replies.filter(pc.equal(replies["turn"], i)) for i in rounds
            )
            prior_values = (
                _decode_varints(reply.sort_by("bucket")["numbers"])
                for reply in round_replies
            )
            result = func(sorted_block, *prior_values)
            release_memory()
            rows_per_batch = len(result) * _BATCH_BYTES // (result.nbytes + 1) + 1
            return pa.Table.from_batches(
                result.to_batches(rows_per_batch), result.schema
            )

        blocks = group_round_robin(self.rows.toDF(*self.rows.columns), "block")
        if not prior_replies:
            return blocks.applyInArrow(lambda block: process_block(block, None), schema)
        tagged_replies = (prior_replies[i].withColumn("turn", F.lit(i)) for i in rounds)
        replies = reduce(lambda acc, df: acc.union(df), tagged_replies)
        return blocks.cogroup(group_round_robin(replies, "block")).applyInArrow(
            process_block, schema
        )

    def consult(
        self,
        request_fn: Callable[..., Request],
        reply_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        *prior_replies: DataFrame,
    ) -> DataFrame:
        """Shuffle each block's request into hash buckets and return the replies.

        `reply_fn` receives the key bytes and value rows of all items in a bucket, and must return
        the same number of values for every item. The bucket count equals the block count.
        """
        num_buckets = self.count

        def partition_request(block: pa.Table, *prior_values: np.ndarray) -> pa.Table:
            request = request_fn(block, *prior_values)
            bucket_ids = ((request.routes >> 32) * np.uint64(num_buckets) >> 32).astype(
                np.int32
            )
            offsets = np.append(
                np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)
            )
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(offsets) - 1),
                    "bucket": bucket_ids[offsets[:-1]],
                    "items": np.diff(offsets),
                    "keys": Texts(
                        request.keys.data, request.keys.offsets[offsets]
                    ).to_arrow(),
                    "numbers": _encode_varints(request.numbers, offsets),
                }
            )

        def process_bucket(bucket: pa.Table) -> pa.Table:
            offsets = sizes_to_offsets(bucket["items"].to_numpy())
            values = _decode_varints(bucket["numbers"]).reshape(offsets[-1], -1)
            encoded = _encode_varints(
                reply_fn(Texts.of(bucket["keys"]).data, values), offsets
            )
            return bucket.select(["block", "bucket"]).append_column("numbers", encoded)

        requests = self.apply(partition_request, _REQUEST_SCHEMA, *prior_replies)
        return group_round_robin(requests, "bucket").applyInArrow(
            process_bucket, _REPLY_SCHEMA
        )

    def pool(
        self,
        map_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        reducers: Sequence[np.ufunc],
        *prior_replies: DataFrame,
        key_bytes: int,
    ) -> DataFrame:
        """Aggregate values by key across blocks, replying to each block with its keys' results.

        `map_fn` returns distinct ascending hashes, as one or two 64-bit columns, and one value
        column per function in `reducers`. Within a bucket, hashes are compared by their first
        `key_bytes` bytes. Buckets hold about a million keys regardless of corpus size, so the
        collision probability per key is about `2**(20 - 8 * key_bytes)`.
        """

        def build_request(block: pa.Table, *prior_values: np.ndarray) -> Request:
            hashes, values = map_fn(block, *prior_values)
            hashes = np.column_stack([hashes])
            offsets = np.arange(len(hashes) + 1) * key_bytes
            keys = Texts(hashes.view(np.uint8)[:, :key_bytes].ravel(), offsets)
            return Request(hashes[:, 0], keys, values)

        def aggregate_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
            hashes = np.zeros((len(values), 1 if key_bytes <= 8 else 2), np.uint64)
            hashes.view(np.uint8)[:, :key_bytes] = keys.reshape(-1, key_bytes)
            groups = KeyGroups(*hashes.T)
            aggregates = [
                groups.reduce(ufunc, column)
                for ufunc, column in zip(reducers, values.T)
            ]
            return np.column_stack(aggregates).take(groups.numbers(), axis=0)

        return self.consult(build_request, aggregate_by_key, *prior_replies)

    def deal(self, ids: DataFrame) -> DataFrame:
        """Group the `doc_id` values in `ids` by their block and return them as replies."""

        def encode_doc_ids(block: pa.Table) -> pa.Table:
            encoded = _encode_varints(
                block["doc_id"].to_numpy(), np.array([0, len(block)])
            )
            block_id = block["block"][:1]
            return pa.table({"block": block_id, "bucket": block_id, "numbers": encoded})

        matched = self.rows.select("doc_id", "block").join(
            ids.select("doc_id"), "doc_id", "semi"
        )
        return materialise(
            matched.groupBy("block").applyInArrow(encode_doc_ids, _REPLY_SCHEMA)
        )


def _hash_doc_id_to_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")


def _encode_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode the rows between consecutive `row_offsets` as LEB128, since most values are small."""
    remaining = values.astype(np.int64, copy=False).ravel().view(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 2**bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    values_per_row = values.shape[1] if values.ndim == 2 else 1
    return Texts(data, byte_offsets[row_offsets * values_per_row]).to_arrow()


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by `_encode_varints` into a flat integer array."""
    data = Texts.of(column).data
    starts = np.flatnonzero(np.roll(data < 128, 1))
    current_bytes = data[starts]
    values = (current_bytes & 127).astype(np.int64)
    pending = np.flatnonzero(current_bytes > 127)
    byte_idx = 1
    while len(pending):
        current_bytes = data[starts[pending] + byte_idx]
        values[pending] |= (current_bytes & 127).astype(np.int64) << 7 * byte_idx
        pending = pending[current_bytes > 127]
        byte_idx = byte_idx + 1
    return values
