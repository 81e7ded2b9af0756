"""Range-partition records into equal-sized shards, using only Spark built-ins.

Boundaries from a size-weighted sample split the keys into ranges that each fit one task. The ranges
are then measured, and oversized ones are resampled and split again. Exact range sizes give each
record's byte offset in key order, so shard boundaries are not subject to sampling error. Only the
range boundaries are collected to the driver.
"""

import json
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachtally.llm.ids import filter_valid_ids
from reachtally.llm.sizing import compute_partition_count
from reachtally.sources.workspace import materialise

RangeBoundary = tuple[int, int]

_RANGES_PER_SHARD = 16
_SAMPLES_PER_RANGE = 16
_MAX_RANGE_FACTOR = 2
# Per-row overhead in bytes, which limits the row count in a range of empty texts.
_ROW_BYTES = 64
# A boundary with this id sorts before all records with the same key.
_UNSPLIT_KEY_SENTINEL = -(2**63)


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    range_bytes: int = 2**30,
    max_ranges: int = 2**17,
    **extra_cols: Column,
) -> DataFrame:
    """Assign each record to one of `num_shards` ranges of the 64-bit `key`, balanced by `size`.

    Records with the same key stay together unless they exceed one range (`range_bytes`, capped at
    1/16 of a shard), in which case the key is split by `doc_id`. A shard's size differs from the
    mean by at most the largest record or unsplit key. Ranges grow if there would be more than
    `max_ranges`, which limits the sample size and the number of boundaries.

    Returns `doc_id`, `size`, the `extra_cols`, a zero-based `shard`, and `slot`, the zero-based
    position within the shard ordered by key and id. A null key is treated as 0, a size that is null
    or below 1 is treated as 1, and duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(size.cast("long"), F.lit(1))
    output_cols = [
        F.col("doc_id"),
        size.alias("size"),
        *(extra_cols[name].alias(name) for name in extra_cols),
    ]
    records = materialise(
        filter_valid_ids(records).select(
            F.struct(
                F.coalesce(key.cast("long"), F.lit(0)).alias("key"), "doc_id"
            ).alias("place"),
            (size + _ROW_BYTES).alias("weight"),
            F.struct(*output_cols).alias("row"),
        )
    )
    totals = records.agg(F.sum("row.size"), F.sum("weight")).first()
    total_size, total_weight = (value or 1 for value in totals)
    num_ranges = max(
        compute_partition_count(records.sparkSession, total_weight, range_bytes),
        _RANGES_PER_SHARD * num_shards,
    )
    boundaries = compute_range_boundaries(
        records, ceil(total_weight / min(num_ranges, max_ranges))
    )
    ranked = materialise(
        _rank_and_assign_shards(records, boundaries, num_shards / total_size)
    )
    shard_starts = ranked.groupBy("shard").agg(F.min("number").alias("first"))
    slot = F.col("number") - F.col("first")
    return ranked.join(F.broadcast(shard_starts), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents with their `slot` to the new directory `path`, partitioned by `shard`.

    Each file holds consecutive slots in order, and a large shard is written by many tasks. Rows
    with a duplicate id are all written at the first slot assigned to that id.
    """
    first_slots = assignments.groupBy("doc_id").agg(
        F.min(F.struct("shard", "slot")).alias("seat")
    )
    rows = docs.drop("shard", "slot").join(
        first_slots.select("doc_id", "seat.*"), "doc_id"
    )
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def compute_range_boundaries(
    records: DataFrame, range_weight: int
) -> list[RangeBoundary]:
    """Return sorted `place` boundaries giving each range a total `weight` near `range_weight`.

    No range exceeds twice that weight unless all its records have the same `place`.
    """
    boundaries: list[RangeBoundary] = []
    to_split = records.withColumn("range", F.lit(0))
    for attempt in count():
        new_boundaries = _sample_boundaries(to_split, range_weight, attempt)
        boundaries = sorted({*boundaries, *map(tuple, new_boundaries.collect())})
        with_range = records.withColumn("range", find_range_index(boundaries))
        is_oversized = F.sum("weight") > _MAX_RANGE_FACTOR * range_weight
        is_splittable = F.min("place") < F.max("place")
        split_flags = with_range.groupBy("range").agg(
            (is_oversized & is_splittable).alias("is_due")
        )
        oversized_ranges = [row.range for row in split_flags.filter("is_due").collect()]
        if not oversized_ranges:
            return boundaries
        to_split = with_range.filter(F.col("range").isin(oversized_ranges))


def find_range_index(boundaries: list[RangeBoundary]) -> Column:
    """Count the boundaries at or before the record's `place` using binary search."""
    boundary_array = _boundaries_literal(boundaries)
    steps = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(boundary_array, index + step - 1) <= F.col("place")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _boundaries_literal(boundaries: list[RangeBoundary]) -> Column:
    """Encode the boundaries as a single literal, which is far cheaper to plan than one each."""
    boundaries_json = json.dumps(
        [{"key": key, "doc_id": doc_id} for key, doc_id in boundaries]
    )
    return F.from_json(F.lit(boundaries_json), "array<struct<key: long, doc_id: long>>")


def _sample_boundaries(
    records: DataFrame, range_weight: int, attempt: int
) -> DataFrame:
    """Pick boundaries where a weighted sample of each `range` crosses a `range_weight` multiple."""
    step = ceil(range_weight / _SAMPLES_PER_RANGE)
    sample = (
        records.filter(
            F.pmod(F.xxhash64(F.lit(attempt), "place"), F.lit(step)) < F.col("weight")
        )
        .groupBy("range", "place")
        .agg(F.sum(F.greatest("weight", F.lit(step))).alias("weight"))
    )
    range_window = Window.partitionBy("range").orderBy("place")
    sample = sample.withColumns(
        {
            "part": F.floor(
                (F.sum("weight").over(range_window) - F.col("weight")) / range_weight
            ),
            "key_weight": F.sum("weight").over(
                Window.partitionBy("range", "place.key")
            ),
        }
    )
    is_boundary = (F.col("part") > F.lag("part").over(range_window)) | (
        F.col("weight") >= range_weight
    )
    doc_id = F.when(
        F.col("key_weight") > range_weight, F.col("place.doc_id")
    ).otherwise(_UNSPLIT_KEY_SENTINEL)
    return (
        sample.withColumn("opens", is_boundary)
        .filter("opens")
        .select("place.key", doc_id)
    )


def _rank_and_assign_shards(
    records: DataFrame, boundaries: list[RangeBoundary], shards_per_byte: float
) -> DataFrame:
    """Return each `row` with its `number` in key order and the `shard` of its key's midpoint."""
    with_range = records.select(
        "place", "row", "row.size", find_range_index(boundaries).alias("range")
    )
    sizes = with_range.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    offset_window = Window.orderBy("range")
    range_offsets = sizes.withColumns(
        {
            name: F.sum(name).over(offset_window) - F.col(name)
            for name in ("bytes", "rows")
        }
    )

    range_window = Window.partitionBy("range").orderBy("place")
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = with_range.join(F.broadcast(range_offsets), "range").withColumns(
        {
            "number": F.col("rows") + F.row_number().over(range_window),
            "end": F.col("bytes") + F.sum("size").over(running_window),
        }
    )
    bounds = (
        F.get(_boundaries_literal(boundaries), F.col("range") + shift)
        for shift in (-1, 0)
    )
    split_at_lower, split_at_upper = (
        (bound["key"] == F.col("place.key"))
        & (bound["doc_id"] != _UNSPLIT_KEY_SENTINEL)
        for bound in bounds
    )
    start = F.col("end") - F.col("size")
    key_window = Window.partitionBy("range", "place.key")
    key_midpoint = (F.min(start).over(key_window) + F.max("end").over(key_window)) / 2
    midpoint = F.when(
        split_at_lower | split_at_upper, (start + F.col("end")) / 2
    ).otherwise(key_midpoint)
    shard = F.floor(midpoint * shards_per_byte).cast("int")
    return spans.select("row", "number", shard.alias("shard"))
