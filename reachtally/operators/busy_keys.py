"""Handle data skew by processing hot keys separately."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachtally.sources.workspace import materialise

# A key with more rows than this is never processed by a single task.
HOT_KEY_THRESHOLD = 20_000
# Approximate maximum rows per task when repartitioning the remaining keys.
TASK_ROWS = 400_000

Transform = Callable[[DataFrame], DataFrame]


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    regular_transform: Transform,
    hot_transform: Transform,
    busy_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply `hot_transform` to hot keys and `regular_transform` to all other keys.

    A key is hot if it has more than `busy_rows` rows. Both transforms must produce the same result
    for a given key. Hot keys are detected by a count that shuffles only key hashes, and are
    materialised so that both branches see the same list. Spark broadcasts that list if its measured
    size is below the broadcast threshold, and otherwise splits the skewed join partitions.

    The input to `regular_transform` is already partitioned by `keys`. The number of partitions is
    derived from the same count, so a larger table produces more tasks rather than larger ones.
    """
    key_hash = F.xxhash64(*keys)
    row_count = F.col("count")
    key_counts = rows.groupBy(key_hash.alias("_hash")).count()
    # Aggregate all regular keys into a single row with a null hash.
    hot_hash = F.when(row_count > busy_rows, F.col("_hash")).alias("_busy_hash")
    totals = materialise(
        key_counts.groupBy(hot_hash).agg(F.sum(row_count).alias("count"))
    )
    is_regular = F.col("_busy_hash").isNull()
    has_hot_keys, regular_count = totals.agg(
        F.bool_or(~is_regular), F.sum(F.when(is_regular, row_count))
    ).first()
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(ceil((regular_count or 0) / TASK_ROWS), min_partitions)
    if not has_hot_keys:
        return regular_transform(rows.repartition(num_partitions, *keys))
    hot_keys = totals.filter(~is_regular).select("_busy_hash")
    is_hot = key_hash == F.col("_busy_hash")
    return regular_transform(
        rows.join(hot_keys, is_hot, "left_anti").repartition(num_partitions, *keys)
    ).unionByName(hot_transform(rows.join(hot_keys, is_hot, "left_semi")))
