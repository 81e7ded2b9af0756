"""Pack document pieces into as few training sequences as possible.

Spark counts the pieces of each length, `layouts` builds a global packing plan from that histogram,
and each piece looks up its placement by its rank among pieces of the same length. The result is as
tight as packing on a single machine, regardless of how the input is partitioned.
"""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.llm.layouts import Layout, plan_layouts
from reachtally.llm.sizing import compute_partition_count
from reachtally.sources.workspace import materialise

_TOKENS_PER_TASK = 2**24
# Per-row overhead in tokens, which limits the row count in a slice of very short pieces.
_ROW_OVERHEAD_TOKENS = 16
_SLICES_PER_TASK = 4
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and `length`; other columns are preserved. A sequence holds
    at most `capacity` tokens, without gaps. Pieces of equal length are assigned in order of a hash
    of their ids, and duplicate rows each get their own placement.

    Raises:
        ValueError: if a length is null or not between 1 and `capacity`.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length between 1 and {capacity}"
        )

    # The plan is small enough to broadcast: a few layouts per length, each with fewer than
    # sqrt(2 * capacity) distinct lengths.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_placements(plan_layouts(counts)))
    )
    local_rank = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("each")
    return (
        _rank_within_length(pieces, counts)
        .join(placements, "length")
        .filter((local_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (F.col("first_sequence") + F.floor(local_rank / per_sequence)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + local_rank % per_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token `ids` and `pieces` metadata."""
    metadata_cols = ("offset", "doc_id", "piece", "length")
    pieces = F.sort_array(F.collect_list(F.struct(*metadata_cols, "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def compute_slice_counts(spark: SparkSession, counts: np.ndarray) -> np.ndarray:
    """Return the number of slices used to rank the `counts[n]` pieces of each length n.

    Rows include their token ids, so slices are balanced by token count rather than row count.
    """
    tokens = counts * (np.arange(len(counts)) + _ROW_OVERHEAD_TOKENS)
    total_tokens = int(tokens.sum())
    num_slices = (
        compute_partition_count(spark, total_tokens, _TOKENS_PER_TASK)
        * _SLICES_PER_TASK
    )
    return tokens // (total_tokens // num_slices + 1) + 1


def _rank_within_length(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return each piece as `row`, with its `length` and zero-based `rank` within that length.

    Frequent lengths are ranked per slice, then offset by the row count of the preceding slices.
    """
    spark = pieces.sparkSession
    slice_counts = pa.table(
        {
            "length": np.arange(len(counts)),
            "slices": compute_slice_counts(spark, counts),
        }
    )
    piece_hash = F.xxhash64("row.doc_id", "row.piece")
    sliced = (
        pieces.select(F.struct("*").alias("row"), "length")
        .join(F.broadcast(spark.createDataFrame(slice_counts)), "length")
        .withColumn("slice", F.floor((piece_hash / 2.0**64 + 0.5) * F.col("slices")))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    sizes = sliced.groupBy("length", "slice").count()
    offsets = sizes.select(
        "length", "slice", (running_count - F.col("count")).alias("before")
    )
    window = Window.partitionBy("length", "slice").orderBy(
        piece_hash, "row.doc_id", "row.piece"
    )
    return sliced.join(offsets, ["length", "slice"]).select(
        "row",
        "length",
        (F.col("before") + F.row_number().over(window) - 1).alias("rank"),
    )


def _build_placements(layouts: list[Layout]) -> pa.Table:
    """Build a table of the rank range, first sequence and offset for each layout and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, run in groupby(layout.lengths):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * layout.sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += layout.sequences
    return pa.table(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
            )
        )
    )
