"""Helpers for running streaming queries and writing micro-batches to stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reachtally.operators.tally import sum_by_key
from reachtally.sources.stored_table import StoredTable

# Compact a partition's small files once this many batches have appended to it.
COMPACTION_INTERVAL_BATCHES = 32


def run_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    every: str | None = None,
) -> None:
    """Pass each micro-batch of `df` and its ID to `process_batch`, checkpointing under `table`.

    Blocks until the available files are processed or, with `every`, the query fails or is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{table.path}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def increment_counts(
    table: StoredTable, keys: Sequence[str], counts: DataFrame, batch_id: int
) -> None:
    """Idempotently add a batch's counts to a table with a few rows per calendar period."""
    table.replace(sum_by_key(keys, table.together_with(counts)), batch_id)


def append_rows(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Idempotently append a batch to a partitioned table, compacting small files as needed."""
    table.append(df, batch_id)
    table.merge_small_files(COMPACTION_INTERVAL_BATCHES)
