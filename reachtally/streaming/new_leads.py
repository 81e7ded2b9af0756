"""Streaming weekly new-lead counts, corrected for late-arriving sends.

Each address's first send is stored in a table partitioned by week. When an earlier send supersedes
it, the old week's counts are decremented and the new week's incremented. Only the affected
partitions are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import week_ending
from reachtally.functions.outreach import all_not_null
from reachtally.plans.loads.first_send_table import apply_changes, compute_table_changes
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIVITIES, DEFAULT_BATCH_BYTES
from reachtally.sources.workspace import resolve_output_dir
from reachtally.streaming.running import increment_counts, run_stream


def compute_weekly_deltas(changes: DataFrame) -> DataFrame:
    """Convert the output of `get_first_send_changes` into signed deltas to the weekly counts."""

    def build_deltas(sent_at_col: str, new_lead_col: str, sign: int) -> DataFrame:
        return changes.filter(all_not_null(sent_at_col)).select(
            week_ending(sent_at_col).alias("week_ending"),
            F.lit(sign).alias("first_sends"),
            (F.col(new_lead_col).cast("int") * sign).alias("new_leads"),
        )

    increments = build_deltas("first_email_sent", "is_new_lead", 1)
    return increments.union(build_deltas("previous_first_sent", "was_new_lead", -1))


def update_new_leads(
    firsts: StoredTable,
    weeks: StoredTable,
    rules: Rules,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Update the weekly counts from a batch's sends, then upsert the changed first sends."""
    changes = compute_table_changes(firsts, batch, rules)
    increment_counts(weeks, ["week_ending"], compute_weekly_deltas(changes), batch_id)
    apply_changes(firsts, changes)


def stream_new_leads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain weekly new-lead counts, correcting them when an earlier send arrives late."""
    output_dir = resolve_output_dir(spark, output_dir)
    first_sends = get_job_table(
        spark, output_dir, "live_first_sends", partition_by="week_ending"
    )
    counts = get_job_table(spark, output_dir, "live_new_leads")
    activities = ACTIVITIES.for_reports().stream(spark, data_dir, batch_bytes)
    run_stream(
        activities, partial(update_new_leads, first_sends, counts, rules), counts, every
    )
    return counts.read().filter(F.col("first_sends") > 0)
