"""Sessionise each tracked campaign's sends into runs to reveal gaps longer than a day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import DAY, to_calendar_date, week_ending
from reachtally.functions.outreach import is_type
from reachtally.operators.campaign_numbers import tracked_activities
from reachtally.rules import DEFAULT_RULES, EMAIL_SENT, Rules
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIVITIES, DEFAULT_BATCH_BYTES
from reachtally.sources.workspace import cached
from reachtally.streaming.running import run_stream


def build_daily_intervals(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one interval per campaign and day, since same-day sends always share a run."""
    return (
        tracked_activities(activities, rules)
        .filter(is_type(EMAIL_SENT))
        .groupBy("campaignname", to_calendar_date("createdat").alias("day"))
        .agg(
            F.min("createdat").alias("started_at"),
            F.max("createdat").alias("ended_at"),
            F.count("*").alias("emails_sent"),
        )
        .drop("day")
    )


def merge_runs(intervals: DataFrame) -> DataFrame:
    """Merge each campaign's intervals that overlap or are at most 24 hours apart.

    Inputs are daily intervals and existing runs, so a campaign has at most two per calendar day.
    """
    window = Window.partitionBy("campaignname").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_stall", F.col("started_at") > prev_max_end + F.lit(DAY)
        )
        .withColumn("run", F.count_if("after_stall").over(window))
        .groupBy("campaignname", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("emails_sent").alias("emails_sent"),
        )
        .drop("run")
    )


def update_runs(
    runs: StoredTable, rules: Rules, batch: DataFrame, batch_id: int
) -> None:
    """Create, extend or merge stored runs using a batch's sends.

    Runs are partitioned by the week in which they end. Only partitions containing a run affected
    by the batch are rewritten.
    """
    last_week = week_ending("ended_at").alias("last_week")
    incoming = merge_runs(build_daily_intervals(batch, rules)).select("*", last_week)
    if not runs.version:
        runs.replace(incoming, batch_id)
        return
    with cached(incoming):
        existing = runs.read()
        join_cond = (
            (existing.campaignname == incoming.campaignname)
            & (existing.started_at <= incoming.ended_at + F.lit(DAY))
            & (incoming.started_at <= existing.ended_at + F.lit(DAY))
        )
        weeks = runs.partitions_of(
            existing.join(incoming, join_cond, "left_semi").union(incoming)
        )
        merged = merge_runs(runs.read(weeks).union(incoming))
        runs.replace_partitions(merged.select("*", last_week), weeks, batch_id)


def stream_campaign_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a table of each tracked campaign's sending runs, split at gaps over 24 hours."""
    runs = get_job_table(
        spark, output_dir, "live_campaign_runs", partition_by="last_week"
    )
    activities = ACTIVITIES.for_reports().stream(spark, data_dir, batch_bytes)
    run_stream(activities, partial(update_runs, runs, rules), runs, every)
    return runs.read().drop("last_week")
