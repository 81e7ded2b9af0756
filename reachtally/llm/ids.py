"""Row filtering by id, using size-bounded broadcasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 200_000
FILTER_WORDS = 2**17


def filter_valid_ids(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and cast the id column to long."""
    row_id = F.col(id_column)
    return rows.filter(row_id.isNotNull()).withColumn(id_column, row_id.cast("long"))


def exclude_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is neither null nor in `rejected`.

    Documents are shuffled only if `rejected` has more than `MAX_BROADCAST_IDS` rows. `rejected` is
    evaluated twice, so materialize it first if it is expensive to compute.
    """
    docs = filter_valid_ids(docs)
    ids = rejected.select("doc_id")
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def thinned_to(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` with a Bloom filter on the single column of `keys`, without shuffling them.

    The broadcast filter has at most `FILTER_WORDS` 64-bit words, regardless of the number of keys.
    Its false positive rate is 5% at one million keys and nearly 100% at 20 million.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (52, 58)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (F.col("filter_word") == word_index) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
