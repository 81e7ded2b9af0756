"""Transformations for the daily snapshots of X actions and their sequences.

Actions are only joined to sequences from the same snapshot. The sequences table grows with the
data, so it has no broadcast hint: Spark broadcasts it while it is below the broadcast threshold,
and otherwise splits the skewed partitions of hot sequences.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachtally.functions.dates import is_in_run_weeks, week_ending
from reachtally.functions.outreach import is_direct_message, is_response, all_not_null
from reachtally.operators.joins import lookup_join
from reachtally.rules import X_METRICS, Rules

SEQUENCE_KEY = ["updated_date", "sequence_id"]


def snapshot(df: DataFrame, *dates: date) -> DataFrame:
    """Filter to the snapshots taken on `dates`, with no fallback for missing snapshots."""
    return df.filter(F.col("updated_date").isin(*dates))


def select_sequence_keys(sequences: DataFrame) -> DataFrame:
    """Select each sequence's account id and join keys, named to match the actions table."""
    return sequences.select(
        "updated_date", F.col("uuid").alias("sequence_id"), "twitter_oauth_id"
    )


def filter_to_selected_accounts(
    actions: DataFrame, sequences: DataFrame, rules: Rules
) -> DataFrame:
    """Filter to actions in selected accounts' sequences; duplicate sequences cause no fan-out."""
    is_selected = F.col("twitter_oauth_id").isin(list(rules.accounts))
    selected = (
        select_sequence_keys(sequences)
        .filter(is_selected)
        .select(*SEQUENCE_KEY)
        .distinct()
    )
    return lookup_join(actions, selected, SEQUENCE_KEY, "left_semi")


def with_accounts(actions: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add `twitter_oauth_id`, with one row per action and distinct account owning its sequence."""
    owners = (
        select_sequence_keys(sequences)
        .filter(all_not_null("twitter_oauth_id"))
        .distinct()
    )
    return actions.join(owners, SEQUENCE_KEY)


def is_in_snapshot_week() -> Column:
    """Check whether an action was created in the same week as its snapshot."""
    return week_ending("created_at") == week_ending("updated_date")


def compute_lead_flags(actions: DataFrame, *keys: str) -> DataFrame:
    """Compute `messaged` and `responded` per key and `lead_id`; both are false for a null lead."""
    has_lead_id = all_not_null("lead_id")
    return actions.groupBy(*keys, "lead_id").agg(
        F.bool_or(has_lead_id & is_direct_message()).alias("messaged"),
        F.bool_or(has_lead_id & is_response()).alias("responded"),
    )


def count_lead_flags(lead_flags: DataFrame, *keys: str) -> DataFrame:
    """Count the leads per key that `compute_lead_flags` marked as messaged, responded and both."""
    return lead_flags.groupBy(*keys).agg(
        F.count_if("messaged").alias("unique_x_dms"),
        F.count_if("responded").alias("x_responses"),
        F.count_if(F.col("messaged") & F.col("responded")).alias(
            "messaged_and_responded"
        ),
    )


def count_distinct_leads(actions: DataFrame, *keys: str) -> DataFrame:
    """Compute the three exact distinct lead counts per key, shuffling the leads only once."""
    return count_lead_flags(compute_lead_flags(actions, *keys), *keys)


def compute_x_metrics(
    actions: DataFrame, sequences: DataFrame, run_dates: Sequence[date], rules: Rules
) -> DataFrame:
    """Compute the two reported X metrics by `run_date`, omitting dates with no eligible actions."""
    eligible = snapshot(actions, *run_dates).filter(
        is_in_run_weeks(run_dates, "created_at")
        & is_in_snapshot_week()
        & (is_direct_message() | is_response())
    )
    selected = filter_to_selected_accounts(
        eligible, snapshot(sequences, *run_dates), rules
    )
    return count_distinct_leads(selected, "updated_date").select(
        F.col("updated_date").alias("run_date"), *X_METRICS
    )


def build_snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return one row per snapshot date with its `position`, `previous_date` and `next_date`.

    The result is broadcast because it has at most one row per day, regardless of table size.
    """
    dates = F.col("dates")
    position = F.col("position")
    return F.broadcast(
        df.select("updated_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("updated_date")).alias("dates"))
        .select("dates", F.posexplode(dates).alias("position", "updated_date"))
        .select(
            "updated_date",
            position,
            F.get(dates, position - 1).alias("previous_date"),
            F.get(dates, position + 1).alias("next_date"),
        )
    )
