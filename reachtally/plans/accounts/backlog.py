"""Break down unsent direct messages, which the reports reflect only as a lower sent count."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.operators.snapshots import snapshot, with_accounts
from reachtally.plans.defaults import LATEST_RUN_DATE
from reachtally.rules import X_DIRECT_MESSAGE, X_FAILED, X_PENDING, X_SKIPPED, X_SUCCESS
from reachtally.sources.tables import ACTIONS, SEQUENCES

# In priority order: a message with multiple rows in a snapshot takes the first matching status.
OUTCOMES = {
    "sent": X_SUCCESS,
    "failed": X_FAILED,
    "skipped": X_SKIPPED,
    "pending": X_PENDING,
}


def summarise_message_statuses(
    actions: DataFrame, sequences: DataFrame, run_date: date
) -> DataFrame:
    """Count distinct direct messages by account and outcome in one snapshot.

    `failure_rate` is the fraction of attempted messages that failed, and `oldest_pending_at` is the
    creation time of the oldest pending message. Statuses not in `OUTCOMES` are excluded.
    """
    statuses = list(OUTCOMES.values())

    def has_status(status: str) -> Column:
        return F.col("rank") == statuses.index(status) + 1

    messages = snapshot(actions, run_date).filter(
        (F.col("action_type") == X_DIRECT_MESSAGE) & F.col("status").isin(statuses)
    )
    attempted_count = F.count_if(has_status(X_SUCCESS) | has_status(X_FAILED))
    return (
        with_accounts(messages, snapshot(sequences, run_date))
        .groupBy("twitter_oauth_id", "action_id")
        .agg(
            F.min(F.array_position(F.lit(statuses), F.col("status"))).alias("rank"),
            F.min("created_at").alias("created_at"),
        )
        .groupBy("twitter_oauth_id")
        .agg(
            *(
                F.count_if(has_status(status)).alias(outcome)
                for outcome, status in OUTCOMES.items()
            ),
            F.try_divide(F.count_if(has_status(X_FAILED)), attempted_count).alias(
                "failure_rate"
            ),
            F.min(F.when(has_status(X_PENDING), F.col("created_at"))).alias(
                "oldest_pending_at"
            ),
        )
    )


def x_message_backlog(
    spark: SparkSession, data_dir: str, *, run_date: date = LATEST_RUN_DATE
) -> DataFrame:
    """Report failed, skipped and pending direct messages per account."""
    actions = ACTIONS.read(spark, data_dir)
    sequences = SEQUENCES.read(spark, data_dir)
    return summarise_message_statuses(actions, sequences, run_date)
