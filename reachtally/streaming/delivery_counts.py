"""Hourly activity counts computed directly from the raw feed.

Each payload is parsed once. Counted IDs are stored in a state table partitioned by week, and each
batch reads only its own weeks. Retries are deduplicated no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import hour_start, week_ending
from reachtally.functions.outreach import is_tracked, all_not_null
from reachtally.operators.tally import union_by_name
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.deliveries import (
    is_accepted,
    parse_deliveries,
    get_rejected_deliveries,
)
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import DEFAULT_BATCH_BYTES, DELIVERIES
from reachtally.sources.workspace import materialise, resolve_output_dir
from reachtally.streaming.running import increment_counts, append_rows, run_stream

_HOURLY_KEYS = ["hour_start", "type"]
_ACTIVITY_KEYS = [*_HOURLY_KEYS, "activity_id"]


def update_hourly_counts(
    seen: StoredTable,
    counts_table: StoredTable,
    parsed: DataFrame,
    rules: Rules,
    batch_id: int,
) -> None:
    """Count a batch's accepted deliveries for tracked campaigns, then record their IDs in `seen`.

    `deliveries` includes retries. `activities` counts distinct IDs per hour and type.
    """
    valid = parsed.filter(
        is_accepted() & is_tracked(rules) & all_not_null("type")
    ).select(
        hour_start("createdat").alias("hour_start"),
        "type",
        "activity_id",
        week_ending("createdat").alias("week_ending"),
    )
    unseen = valid.distinct()
    if seen.version:
        unseen = materialise(
            unseen.join(seen.read(seen.partitions_of(valid)), _ACTIVITY_KEYS, "anti")
        )
    counts = union_by_name(
        valid.select(*_HOURLY_KEYS, F.lit(1).alias("deliveries")),
        unseen.select(*_HOURLY_KEYS, F.lit(1).alias("activities")),
    )
    increment_counts(counts_table, _HOURLY_KEYS, counts, batch_id)
    append_rows(seen, unseen, batch_id)


def stream_delivery_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count tracked activities per hour, deduplicating retries and quarantining bad deliveries."""
    output_dir = resolve_output_dir(spark, output_dir)
    quarantine = get_job_table(
        spark, output_dir, "live_quarantine", partition_by="week_ending"
    )
    seen = get_job_table(
        spark, output_dir, "seen_deliveries", partition_by="week_ending"
    )
    counts_table = get_job_table(spark, output_dir, "live_hourly_counts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        unused_columns = ("email", "leadid", "sequencestep", "detail")
        parsed = materialise(parse_deliveries(batch).drop(*unused_columns))
        rejected = get_rejected_deliveries(parsed).withColumn(
            "week_ending", week_ending("received_at")
        )
        append_rows(quarantine, rejected, batch_id)
        update_hourly_counts(seen, counts_table, parsed, rules, batch_id)

    run_stream(
        DELIVERIES.stream(spark, data_dir, batch_bytes),
        process_batch,
        counts_table,
        every,
    )
    return counts_table.read()
