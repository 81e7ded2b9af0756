"""Per-lead outcomes of direct messages sent by the selected accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import hours_between
from reachtally.functions.outreach import is_direct_message, is_response, all_not_null
from reachtally.operators.follow_ups import get_first_follow_ups
from reachtally.operators.snapshots import filter_to_selected_accounts, snapshot
from reachtally.plans.defaults import LATEST_RUN_DATE
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.tables import ACTIONS, SEQUENCES


def summarise_message_outcomes(
    actions: DataFrame,
    sequences: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each messaged lead's first DM time, DM count and first subsequent response.

    The response may come from any selected sequence, or be flagged on the message row itself.
    """
    dms_and_responses = snapshot(actions, run_date).filter(
        is_direct_message() | is_response()
    )
    leads = get_first_follow_ups(
        filter_to_selected_accounts(
            dms_and_responses, snapshot(sequences, run_date), rules
        ),
        ["lead_id"],
        "created_at",
        starts=is_direct_message(),
        follows=is_response(),
        dms=F.count_distinct(F.when(is_direct_message(), F.col("action_id"))),
    )
    return leads.filter(all_not_null("started_at")).select(
        "lead_id",
        F.col("started_at").alias("first_dm_at"),
        "dms",
        F.col("followed_at").alias("responded_at"),
        hours_between("started_at", "followed_at").alias("hours_to_response"),
    )


def x_lead_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LATEST_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report the first DM time, DM count and time to response for each lead messaged on X."""
    actions = ACTIONS.read(spark, data_dir)
    sequences = SEQUENCES.read(spark, data_dir)
    return summarise_message_outcomes(actions, sequences, run_date, rules)
