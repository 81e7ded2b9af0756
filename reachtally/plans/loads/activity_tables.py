"""Cleaned tables derived from the activity log."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import week_end, to_utc, week_ending
from reachtally.operators.campaign_numbers import (
    filter_to_run_weeks,
    tracked_activities,
)
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIVITIES


def build_tracked_history(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return timestamped activities of tracked campaigns, with their UTC time and report week."""
    return tracked_activities(activities, rules).select(
        "activity_id",
        "createdat",
        to_utc("createdat", rules.local_zone).alias("createdat_utc"),
        week_ending("createdat").alias("week_ending"),
        "type",
        "email",
        "campaignname",
    )


def get_latest_loads(activities: DataFrame) -> DataFrame:
    """Return the latest loaded record per `activity_id`, with `first_loaded_at` and `copies`.

    The record's values all come from the same row. Ties on load time are broken by column values,
    so the result does not depend on row order.
    """
    value_columns = ("createdat", "type", "email", "campaignname")
    deduplicated = activities.groupBy("activity_id").agg(
        F.max(F.struct("loaded_at", *value_columns)).alias("latest"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.count("*").alias("copies"),
    )
    latest_columns = (f"latest.{name}" for name in (*value_columns, "loaded_at"))
    return deduplicated.select(
        "activity_id", *latest_columns, "first_loaded_at", "copies"
    )


def write_week_partitions(
    table: StoredTable,
    activities: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    weeks: Sequence[date],
) -> None:
    """Apply `transform` to the activities and write the result to a table partitioned by week.

    If `weeks` is given (any date within each week), only those weeks are read and overwritten.
    """
    if not weeks:
        table.replace(transform(activities))
        return
    week_ends = [week_end(day) for day in weeks]
    filtered = filter_to_run_weeks(activities, weeks).filter(
        week_ending("createdat").isin(week_ends)
    )
    table.replace_partitions(transform(filtered), week_ends)


def tracked_activity_table(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Sequence[date] = (),
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write tracked campaign history partitioned by week, so jobs can read individual weeks.

    If `weeks` is given (any date within each week), only those partitions are overwritten.
    """
    table = get_job_table(
        spark, output_dir, "tracked_activities", partition_by="week_ending"
    )
    activities = ACTIVITIES.read(spark, data_dir)
    write_week_partitions(
        table, activities, lambda df: build_tracked_history(df, rules), weeks
    )
    return table.read()


def activity_deduplication(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated activity log, since reloaded rows inflate the counts."""
    table = get_job_table(spark, output_dir, "deduplicated_activities")
    table.replace(get_latest_loads(ACTIVITIES.read(spark, data_dir)))
    return table.read()
