"""Row-level extracts for tracing reported metrics back to leads and actions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import week_ending
from reachtally.functions.outreach import is_tracked, is_type, all_not_null
from reachtally.operators.first_sends import get_first_campaigns
from reachtally.operators.snapshots import filter_to_selected_accounts, snapshot
from reachtally.plans.defaults import DAILY_RUN_DATE
from reachtally.rules import DEFAULT_RULES, EMAIL_SENT, Rules
from reachtally.sources.tables import ACTIONS, ACTIVITIES, SEQUENCES


def get_first_sends(activities: DataFrame) -> DataFrame:
    """Return the earliest send time (nullable) per `email`. Null addresses form a single group."""
    sends = activities.filter(is_type(EMAIL_SENT))
    return sends.groupBy("email").agg(F.min("createdat").alias("first_email_sent"))


def list_new_leads(activities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each new lead with its report week and first tracked campaign.

    If tracked campaigns tie on the first send timestamp, the name that sorts first is used.
    `tied_campaigns` counts all non-null campaign names at that timestamp, tracked or not.
    """
    leads = (
        get_first_campaigns(activities)
        .groupBy("email", "first_email_sent")
        .agg(
            F.min(F.when(is_tracked(rules), F.col("campaignname"))).alias(
                "campaignname"
            ),
            F.count("campaignname").alias("tied_campaigns"),
        )
    )
    return leads.filter(all_not_null("campaignname")).select(
        "email",
        "first_email_sent",
        week_ending("first_email_sent").alias("week_ending"),
        "campaignname",
        "tied_campaigns",
    )


def extract_actions(
    actions: DataFrame,
    sequences: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the selected accounts' actions in the run date's snapshot, with their report week."""
    actions_snapshot = snapshot(actions, run_date)
    return filter_to_selected_accounts(
        actions_snapshot, snapshot(sequences, run_date), rules
    ).select(
        "action_id",
        "sequence_id",
        "lead_id",
        "created_at",
        week_ending("created_at").alias("week_ending"),
        "action_type",
        "status",
        "trigger_type",
    )


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first send time for each address across all campaigns."""
    return get_first_sends(ACTIVITIES.for_reports().read(spark, data_dir))


def new_lead_list(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the leads in each week's new lead count, with their attributed campaign."""
    return list_new_leads(ACTIVITIES.for_reports().read(spark, data_dir), rules)


def selected_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Extract the selected accounts' actions from the run date's snapshot."""
    actions = ACTIONS.read(spark, data_dir)
    sequences = SEQUENCES.read(spark, data_dir)
    return extract_actions(actions, sequences, run_date, rules)
