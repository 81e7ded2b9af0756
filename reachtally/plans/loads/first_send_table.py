"""Maintain a table of first sends so that reports avoid scanning the full history.

The table is partitioned by first-send week, so a report reads a single partition. Its metadata
records the campaign words it was built for and a load watermark. Merges resume from the watermark,
and readers apply anything loaded since. The log must be append-only: a merged send cannot be
retracted if it is later amended.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import week_ending
from reachtally.functions.outreach import all_not_null
from reachtally.operators.first_sends import get_first_send_changes, first_sends
from reachtally.operators.load_marks import LoadMark, filter_by_load_time
from reachtally.operators.upsert import upsert
from reachtally.plans.defaults import INCREMENT_START
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIVITIES
from reachtally.sources.workspace import materialise


def get_first_send_table(spark: SparkSession, output_dir: str | None) -> StoredTable:
    """Return the first-send table in `output_dir`."""
    return get_job_table(spark, output_dir, "first_sends", partition_by="week_ending")


def compute_table_changes(
    table: StoredTable, increment: DataFrame, rules: Rules
) -> DataFrame:
    """Return the first-send changes from new activities, treating a missing table as empty."""
    incoming = materialise(first_sends(increment, rules))
    if not table.version:
        return get_first_send_changes(incoming.limit(0), incoming)
    return materialise(get_first_send_changes(table.read(), incoming))


def apply_changes(table: StoredTable, changes: DataFrame) -> None:
    """Upsert `get_first_send_changes` output in one commit, rewriting only affected partitions."""
    if not table.version:
        table.replace(_to_table_schema(changes))
        return
    replaced = changes.filter(all_not_null("previous_first_sent")).select(
        "email", week_ending("previous_first_sent").alias("week_ending")
    )
    upsert(table, _to_table_schema(changes), ["email"], replaced)


def merge_first_sends(
    table: StoredTable, increment: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Merge activities into the table. Merging the same send again is a no-op."""
    apply_changes(table, compute_table_changes(table, increment, rules))


def merge_pending_loads(
    table: StoredTable, activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Merge pending loads into the table, advancing the watermark only after the merge succeeds.

    Raises:
        ValueError: if the table was built for different campaign words.
    """
    if table.notes:
        increment = _get_load_mark(table, rules).onwards(activities)
        merge_first_sends(table, increment, rules)
    else:
        increment = activities
        table.replace(_to_table_schema(first_sends(activities, rules)))
    table.note(
        campaign_words=sorted(rules.campaign_words), mark=list(LoadMark.of(increment))
    )


def load_first_sends(
    activities: DataFrame, first_sends_dir: str | None, rules: Rules
) -> DataFrame | None:
    """Read first sends by `week_ending` from `first_sends_dir`, or return None if it is not set.

    If the table lags behind the log, the pending loads are merged on read.

    Raises:
        FileNotFoundError: if the directory has no completed table.
        ValueError: if the table was built for different campaign words, or the log was rewritten.
    """
    if not first_sends_dir:
        return None
    if {"origin", "lead_token"} & set(activities.columns):
        raise ValueError(
            "stored first sends do not hold for a log with amended or erased rows"
        )
    table = get_first_send_table(activities.sparkSession, first_sends_dir)
    watermark = _get_load_mark(table, rules)
    existing = table.read()
    increment = watermark.onwards(activities)
    if LoadMark.of(increment) == watermark:
        return existing
    changes = materialise(
        get_first_send_changes(existing, materialise(first_sends(increment, rules)))
    )
    return existing.join(changes, "email", "left_anti").unionByName(
        _to_table_schema(changes)
    )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each email in `after` as `inserted`, `moved` (earlier send) or `kept` (unchanged)."""
    current = F.col("first_email_sent")
    previous = F.col("previous_first_sent")
    outcome = (
        F.when(previous.isNull(), "inserted")
        .when(current < previous, "moved")
        .otherwise("kept")
    )
    return after.join(
        before.select("email", current.alias("previous_first_sent")), "email", "left"
    ).select("email", current, previous, outcome.alias("outcome"))


def first_touch_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    increment_start: datetime = INCREMENT_START,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the sends loaded since the last merge into the stored first-send table.

    If the table does not exist, it is first built from the loads before `increment_start`. Returns
    every email address with its merge outcome.
    """
    activities = ACTIVITIES.read(spark, data_dir)
    table = get_first_send_table(spark, output_dir)
    if not table.notes:
        merge_pending_loads(
            table, filter_by_load_time(activities, end=increment_start), rules
        )
    before = table.read()
    merge_pending_loads(table, activities, rules)
    return classify_merge_outcomes(before, table.read())


def _to_table_schema(df: DataFrame) -> DataFrame:
    week = week_ending("first_email_sent").alias("week_ending")
    return df.select("email", "first_email_sent", "is_new_lead", week)


def _get_load_mark(table: StoredTable, rules: Rules) -> LoadMark:
    metadata = table.notes
    if not metadata:
        raise FileNotFoundError(
            f"no first-send table has been finished at {table.path}"
        )
    if metadata["campaign_words"] != sorted(rules.campaign_words):
        raise ValueError(
            f"{table.path} was built for the campaign words {metadata['campaign_words']}"
        )
    return LoadMark(*metadata["mark"])
