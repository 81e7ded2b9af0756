"""Reported activity counts, updated incrementally to avoid recomputing them every five minutes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reachtally.operators.campaign_numbers import weekly_counts
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIVITIES, DEFAULT_BATCH_BYTES
from reachtally.streaming.running import increment_counts, run_stream


def update_weekly_counts(
    weeks: StoredTable, rules: Rules, batch: DataFrame, batch_id: int
) -> None:
    """Add a batch of activities to their weekly counts, no matter how late they arrive."""
    increment_counts(weeks, ["week_ending"], weekly_counts(batch, rules), batch_id)


def stream_weekly_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a weekly table of the four reported activity counts as rows arrive."""
    counts = get_job_table(spark, output_dir, "live_weekly_counts")
    activities = ACTIVITIES.for_reports().stream(spark, data_dir, batch_bytes)
    run_stream(activities, partial(update_weekly_counts, counts, rules), counts, every)
    return counts.read()
