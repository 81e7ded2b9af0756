"""Test that each pair is joined to both texts and that skewed join keys are spread across tasks."""

from collections import Counter

from pyspark.sql import functions as F

from reachtally.llm.pair_texts import join_pair_texts
from tests.support import settings

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_skewed_join_key_is_spread_across_tasks(spark):
    texts = {
        doc_id: f"text {doc_id}" if doc_id % 7 else None for doc_id in range(1, 3_000)
    }
    pairs = [(doc_id, 1) for doc_id in range(3, 3_000)]
    pairs += [(2, doc_id) for doc_id in range(3, 500)] + [(8, 9), (8, 9)]
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = join_pair_texts(
            spark.createDataFrame(
                [*pairs, (1, 9_999), (None, 1)], "doc_id long, other_id long"
            ),
            spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
            lot_pairs=16,
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = Counter(
        (doc_id, other_id, texts[doc_id], texts[other_id]) for doc_id, other_id in pairs
    )
    assert Counter(tuple(row)[:4] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(pairs) / 4
