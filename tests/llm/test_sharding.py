"""Test that shards stay balanced under key skew and that every range fits in a single task."""

import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reachtally.llm.queries import balanced_shards, read_table
from reachtally.llm.sharding import (
    assign_shards,
    compute_range_boundaries,
    find_range_index,
    write_shards,
)
from tests.llm.corpus import (
    make_dataframe,
    random_text,
    make_documents_with_duplicates,
    write_corpus,
)


def shard_sizes(assignments: list) -> list[int]:
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_only_hot_key_is_split_across_shards(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(30)) for _ in range(2_000)] * 2
    texts += ["a third of all rows " * 8] * 2_000 + [None, ""] * 20
    rows = list(enumerate(texts, -5))
    result_df = balanced_shards(
        spark, write_corpus(tmp_path, documents=[*rows, (None, "x")])
    )
    assignments = result_df.collect()

    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sorted(row[:4] for row in assignments) == [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes")
        for doc_id, content in contents
    ]
    sizes = shard_sizes(assignments)
    tolerance = 2 * max(row.size for row in assignments)
    assert len(sizes) == 16 and all(
        abs(size - sum(sizes) / 16) <= tolerance for size in sizes
    )
    shard_counts = Counter(
        crc for crc, _ in {(row.text_crc32, row.shard) for row in assignments}
    )
    assert [crc for crc in shard_counts if shard_counts[crc] > 1] == [
        zlib.crc32(contents[4_000][1])
    ]


def test_oversized_ranges_are_split_again(spark, monkeypatch):
    # A single sample per range makes the initial boundaries very uneven.
    monkeypatch.setattr("reachtally.llm.sharding._SAMPLES_PER_RANGE", 1)
    sort_keys = [
        (doc_id % 3 and doc_id * 7_919 % 1_000, doc_id) for doc_id in range(3_000)
    ]
    records_df = spark.createDataFrame(
        [(key, 1) for key in sort_keys],
        "place struct<key: long, doc_id: long>, weight long",
    )
    boundaries = compute_range_boundaries(
        records_df.coalesce(2).cache(), range_weight=50
    )
    actual = dict(records_df.select("place", find_range_index(boundaries)).collect())
    assert actual == {key: bisect_right(boundaries, key) for key in sort_keys}
    assert max(Counter(actual.values()).values()) <= 100


def test_shards_are_range_partitioned_with_edge_case_and_duplicate_rows(spark):
    docs_df = make_dataframe(
        spark, make_documents_with_duplicates(2) + [(7, "same row " * 100)] * 200
    )
    length = F.length("text")
    assignments = assign_shards(
        docs_df, 5, key=length, size=length, key_used=length
    ).collect()
    sorted_rows = sorted(assignments, key=lambda row: (row.shard, row.slot))
    sort_keys = [(row.key_used or 0, row.doc_id) for row in sorted_rows]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == docs_df.count()
    assert len(shard_sizes(assignments)) <= 5


def test_documents_are_written_to_assigned_shard_and_slot(
    spark, sample_dir, output_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    assignments_df = balanced_shards(spark, sample_dir)
    write_shards(docs_df, assignments_df, output_dir)
    written_df = spark.read.parquet(output_dir)
    assert sorted(
        written_df.select("doc_id", F.crc32("text"), "shard", "slot").collect()
    ) == sorted(
        assignments_df.select("doc_id", "text_crc32", "shard", "slot").collect()
    )
