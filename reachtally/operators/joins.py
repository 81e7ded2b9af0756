"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size of the `bloom_lookup_join` filter in 64-bit words, regardless of key count.
_FILTER_WORDS = 2**18


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` table with one row per key, allowing Spark to split hot keys.

    Adaptive query execution splits a skewed join partition only if the join has its own shuffles.
    A plain join would share its partitioning with an upstream or downstream aggregation on the same
    keys, leaving a hot key in a single task. Adding the key hash to the join keys prevents this.
    Spark still broadcasts a side whose size is below the broadcast threshold.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    left = rows.select("*", key_hash)
    right = lookup.select("*", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def bloom_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left `lookup_join` optimised for a low match rate.

    Rows ruled out by a size-bounded, broadcast Bloom filter skip the shuffle. All other rows are
    joined, so false positives do not affect the result. Both inputs are read more than once.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), bits.bitwiseAND(63).cast("int")
        )
        for bits in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    joined = lookup_join(
        rows.join(bloom_filter, may_match, "left_semi"), lookup, keys, "left"
    )
    return joined.unionByName(
        rows.join(bloom_filter, may_match, "left_anti"), allowMissingColumns=True
    )
