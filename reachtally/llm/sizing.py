"""Helpers for sizing batches and partitions and distributing work across tasks."""

from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession

# Spark's default batch sizes suit short rows. With full documents a batch takes tens of megabytes,
# including off-heap memory, which the executor never releases.
LONG_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_for_long_texts(spark: SparkSession) -> None:
    """Apply any `LONG_TEXT_SETTINGS` not already set on the session. Results are unaffected."""
    for name, value in LONG_TEXT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the partition count needed for `total_size`, at least the shuffle partition count."""
    return max(ceil(total_size / partition_size), get_shuffle_partitions(spark))


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group `df` by the integer `group_col`, assigning groups to partitions round-robin.

    Hash partitioning a few large groups would leave some tasks idle and give others several.
    """
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), group_col
    ).groupBy(group_col)
