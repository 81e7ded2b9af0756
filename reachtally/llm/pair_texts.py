"""Join document pairs to their texts, salting the join keys to handle skew.

A pair of ids takes a few bytes but expands to two full texts. Adaptive query execution detects skew
from a join's input size, so it would leave millions of pairs for one document in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachtally.operators.joins import lookup_join
from reachtally.sources.workspace import materialise

_ID_COLUMNS = ("doc_id", "other_id")


def join_pair_texts(
    pairs: DataFrame, texts: DataFrame, lot_pairs: int = 64
) -> DataFrame:
    """Return each (`doc_id`, `other_id`) pair with its `text` and `other_text`.

    `texts` must have one (`doc_id`, `text`) row per document. A document's pairs are split into
    salt buckets of about `lot_pairs` rows, and its text is replicated once per bucket. Pairs with
    an id missing from `texts` are dropped.
    """
    pairs = materialise(pairs.select(*_ID_COLUMNS))
    doc_ids = pairs.select(F.explode(F.array(*_ID_COLUMNS)).alias("doc_id"))
    salt_counts = doc_ids.groupBy("doc_id").agg(
        F.ceil(F.count("*") / lot_pairs).alias("lots")
    )
    hot_keys = materialise(salt_counts.filter(F.col("lots") > 1))
    num_salts = F.coalesce("lots", F.lit(1))
    for id_col, salt_col in zip(_ID_COLUMNS, ("lot", "other_lot")):
        pairs = lookup_join(pairs, hot_keys.toDF(id_col, "lots"), [id_col], "left")
        pairs = pairs.withColumn(
            salt_col, F.pmod(F.xxhash64(*_ID_COLUMNS), num_salts)
        ).drop("lots")
    salted_texts = texts.join(hot_keys, "doc_id", "left").select(
        "doc_id", F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lot"), "text"
    )
    return (
        pairs.join(salted_texts, ["doc_id", "lot"])
        .join(
            salted_texts.toDF("other_id", "other_lot", "other_text"),
            ["other_id", "other_lot"],
        )
        .select(*_ID_COLUMNS, "text", "other_text")
    )
