"""Derive compact latest-state, change feed and history tables from the daily full snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.outreach import all_not_null
from reachtally.operators.snapshots import build_snapshot_calendar
from reachtally.sources.stored_table import get_job_table
from reachtally.sources.tables import ACTIONS, SEQUENCES

ACTION_STATE_COLUMNS = (
    "sequence_id",
    "lead_id",
    "created_at",
    "action_type",
    "status",
    "trigger_type",
)

# Tiebreakers for an action with multiple rows in one snapshot; the highest values take precedence.
_TIEBREAK_COLUMNS = (
    "status",
    "trigger_type",
    "created_at",
    "action_type",
    "lead_id",
    "sequence_id",
)


def get_latest_states(actions: DataFrame) -> DataFrame:
    """Return each action's latest state, flagged `is_current` if it is in the latest snapshot."""
    latest_date = actions.agg(F.max("updated_date")).scalar()
    action_summary = (
        actions.filter(all_not_null("updated_date"))
        .groupBy("action_id")
        .agg(
            F.max(F.struct("updated_date", *_TIEBREAK_COLUMNS)).alias("latest"),
            F.collect_set("updated_date").alias("dates"),
        )
    )
    return action_summary.select(
        "action_id",
        *(f"latest.{name}" for name in ACTION_STATE_COLUMNS),
        F.array_min("dates").alias("first_seen"),
        F.array_max("dates").alias("last_seen"),
        F.size("dates").cast("long").alias("snapshots"),
        (F.array_max("dates") == latest_date).alias("is_current"),
    )


def diff_snapshots(actions: DataFrame) -> DataFrame:
    """Return the actions `added`, `removed` or `changed` between consecutive snapshots.

    An action with multiple rows in a snapshot is unchanged only if its set of rows is the same.
    Each distinct row is tracked across snapshots independently, so an action's rows are never
    collected into one group and the state values are shuffled only once.
    """
    calendar = build_snapshot_calendar(actions)
    snapshot_positions = F.col("shown_in")
    position = F.col("position")
    # A row affects the diff of each snapshot that contains it, and of the following snapshot.
    diff_positions = F.array_union(
        snapshot_positions, F.transform(snapshot_positions, lambda pos: pos + 1)
    )
    candidates = (
        actions.join(calendar, "updated_date")
        .groupBy("action_id", *ACTION_STATE_COLUMNS)
        .agg(F.collect_set(position).alias("shown_in"))
        .select(
            "action_id", snapshot_positions, F.explode(diff_positions).alias("position")
        )
    )
    in_current = F.array_contains(snapshot_positions, position)
    in_previous = F.array_contains(snapshot_positions, position - 1)
    change_kind = (
        F.when(~F.bool_or(in_previous), "added")
        .when(~F.bool_or(in_current), "removed")
        .when(F.bool_or(in_current != in_previous), "changed")
    )
    return (
        candidates.groupBy("position", "action_id")
        .agg(change_kind.alias("change_kind"))
        .join(calendar, "position")
        .filter(all_not_null("change_kind", "previous_date"))
        .select("updated_date", "action_id", "previous_date", "change_kind")
    )


def build_ownership_periods(sequences: DataFrame) -> DataFrame:
    """Return one row per sequence, account and run of consecutive snapshots containing the pair.

    `valid_to` is exclusive: the date of the first snapshot without the pair, or null. A day with
    no snapshot does not end a period.
    """
    key_columns = ["uuid", "twitter_oauth_id"]
    # Gaps and islands: snapshot position minus row number is constant within a consecutive run.
    island_id = F.col("position") - F.row_number().over(
        Window.partitionBy(*key_columns).orderBy("position")
    )
    return (
        sequences.filter(all_not_null("uuid"))
        .select(*key_columns, "updated_date")
        .distinct()
        .join(build_snapshot_calendar(sequences), "updated_date")
        .withColumn("run", island_id)
        .groupBy(*key_columns, "run")
        .agg(
            F.min("updated_date").alias("valid_from"),
            F.max_by("next_date", "position").alias("valid_to"),
            F.count("*").alias("snapshots"),
        )
        .drop("run")
    )


def action_latest_state(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the snapshots into a stored table with each action in its last known state."""
    table = get_job_table(spark, output_dir, "latest_actions")
    table.replace(get_latest_states(ACTIONS.read(spark, data_dir)))
    return table.read()


def action_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a daily feed of added, removed and changed actions, partitioned by snapshot date.

    If `since` is set, only changes on or after that date are recomputed and overwritten, so a
    daily run compares just two snapshots.
    """
    table = get_job_table(
        spark, output_dir, "action_changes", partition_by="updated_date"
    )
    actions = ACTIONS.read(spark, data_dir)
    if since is None:
        table.replace(diff_snapshots(actions))
    else:
        snapshot_dates = [
            date.fromisoformat(partition)
            for partition in table.partitions_of(actions)
            if partition
        ]
        previous_date = max(
            (day for day in snapshot_dates if day < since), default=since
        )
        changes = diff_snapshots(actions.filter(F.col("updated_date") >= previous_date))
        table.replace_partitions(
            changes, [day for day in snapshot_dates if day >= since]
        )
    return table.read()


def sequence_owner_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the periods in which each account owned each sequence (SCD Type 2)."""
    table = get_job_table(spark, output_dir, "sequence_owners")
    table.replace(build_ownership_periods(SEQUENCES.read(spark, data_dir)))
    return table.read()
