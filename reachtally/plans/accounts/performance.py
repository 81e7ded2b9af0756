"""X direct message and response metrics for each account and its top sequences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import week_ending
from reachtally.functions.outreach import is_direct_message, is_response, all_not_null
from reachtally.operators.snapshots import (
    SEQUENCE_KEY,
    count_distinct_leads,
    snapshot,
    with_accounts,
)
from reachtally.plans.defaults import LATEST_RUN_DATE
from reachtally.sources.tables import ACTIONS, SEQUENCES


def aggregate_account_weeks(
    actions: DataFrame, sequences: DataFrame, run_date: date
) -> DataFrame:
    """Count leads that were messaged, responded, or both, per account and week in one snapshot.

    A sequence with two owners in the snapshot counts towards both accounts.
    """
    dated_actions = snapshot(actions, run_date).filter(all_not_null("created_at"))
    account_actions = with_accounts(dated_actions, snapshot(sequences, run_date))
    actions_with_week = account_actions.withColumn(
        "week_ending", week_ending("created_at")
    )
    return count_distinct_leads(actions_with_week, "twitter_oauth_id", "week_ending")


def rank_sequences(
    actions: DataFrame, sequences: DataFrame, run_date: date, top_n: int
) -> DataFrame:
    """Return each account's `top_n` sequences among those with at least one response.

    Sequences are ranked by most responding leads, then fewest leads messaged, then lowest id.
    """
    events = snapshot(actions, run_date).filter(is_direct_message() | is_response())
    sequence_metrics = count_distinct_leads(events, *SEQUENCE_KEY).filter(
        F.col("x_responses") > 0
    )
    rank_window = Window.partitionBy("twitter_oauth_id").orderBy(
        F.desc("x_responses"), "unique_x_dms", "sequence_id"
    )
    return (
        with_accounts(sequence_metrics, snapshot(sequences, run_date))
        .select(
            "twitter_oauth_id",
            F.row_number().over(rank_window).alias("place"),
            "sequence_id",
            "x_responses",
            "unique_x_dms",
            F.try_divide("x_responses", "unique_x_dms").alias("response_rate"),
        )
        .filter(F.col("place") <= top_n)
    )


def account_weekly_metrics(
    spark: SparkSession, data_dir: str, *, run_date: date = LATEST_RUN_DATE
) -> DataFrame:
    """Report X direct message and response metrics per sending account and week of a snapshot."""
    return aggregate_account_weeks(
        ACTIONS.read(spark, data_dir), SEQUENCES.read(spark, data_dir), run_date
    )


def top_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LATEST_RUN_DATE,
    places: int = 3
) -> DataFrame:
    """List each account's top sequences (three by default) by number of responding leads."""
    actions = ACTIONS.read(spark, data_dir)
    sequences = SEQUENCES.read(spark, data_dir)
    return rank_sequences(actions, sequences, run_date, places)
