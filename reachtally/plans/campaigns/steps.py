"""Email outcomes by campaign sequence step, for evaluating which follow-ups are effective."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.outreach import is_type, all_not_null
from reachtally.rules import (
    EMAIL_BOUNCED,
    EMAIL_OPENED,
    EMAIL_REPLIED,
    EMAIL_SENT,
    EMAIL_UNSUBSCRIBED,
)
from reachtally.sources.tables import ACTIVITIES

OUTCOMES = {
    "mailed": EMAIL_SENT,
    "opened": EMAIL_OPENED,
    "replied": EMAIL_REPLIED,
    "bounced": EMAIL_BOUNCED,
    "unsubscribed": EMAIL_UNSUBSCRIBED,
}


def count_step_outcomes(activities: DataFrame) -> DataFrame:
    """Count the distinct enrolments mailed per campaign and step, and how many had each outcome.

    Outcomes are attributed to the step that the campaign tool logged them under.
    """
    step_keys = ["campaignname", "sequencestep"]
    return (
        activities.filter(
            is_type(*OUTCOMES.values()) & all_not_null(*step_keys, "leadid")
        )
        .groupBy(*step_keys, "leadid")
        .agg(
            *(
                F.bool_or(is_type(code)).alias(outcome)
                for outcome, code in OUTCOMES.items()
            )
        )
        .filter("mailed")
        .groupBy(*step_keys)
        .agg(*(F.count_if(outcome).alias(outcome) for outcome in OUTCOMES))
        .withColumn("reply_rate", F.col("replied") / F.col("mailed"))
    )


def campaign_step_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report opens, replies, bounces and opt-outs for each campaign step."""
    return count_step_outcomes(ACTIVITIES.read(spark, data_dir))
