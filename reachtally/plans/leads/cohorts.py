"""Time to reply for weekly cohorts of new leads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import WEEK, elapsed, week_ending
from reachtally.functions.outreach import is_tracked, is_type
from reachtally.operators.first_sends import first_is_tracked
from reachtally.operators.follow_ups import get_first_replies
from reachtally.operators.tally import explode_literals, total
from reachtally.rules import DEFAULT_RULES, EMAIL_SENT, Rules
from reachtally.sources.tables import ACTIVITIES


def count_cohort_replies(
    activities: DataFrame, weeks: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new leads per `cohort_week` that replied in under N weeks, for N from 1 to `weeks`.

    Time is measured from each lead's first send. Replies to any campaign count, unless they precede
    that send. Recent cohorts also get a row for every N, even if N weeks have not yet elapsed.
    """
    sent_at = F.when(is_type(EMAIL_SENT), F.col("createdat"))
    leads = get_first_replies(
        activities, is_new_lead=first_is_tracked(sent_at, is_tracked(rules))
    )
    delay_counts = (
        leads.filter("is_new_lead")
        .groupBy(
            week_ending("first_email_sent").alias("cohort_week"),
            F.floor(elapsed("first_email_sent", "replied_at", WEEK)).alias(
                "whole_weeks"
            ),
        )
        .count()
    )
    in_window = F.col("whole_weeks") < F.col("within_weeks")
    return (
        delay_counts.withColumn("within_weeks", explode_literals(range(1, weeks + 1)))
        .groupBy("cohort_week", "within_weeks")
        .agg(
            F.sum("count").alias("leads"),
            total(F.when(in_window, F.col("count"))).alias("replied"),
        )
        .withColumn("reply_share", F.col("replied") / F.col("leads"))
    )


def new_lead_cohorts(
    spark: SparkSession, data_dir: str, *, weeks: int = 8, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report cumulative reply rates for weekly new-lead cohorts, over eight weeks by default."""
    return count_cohort_replies(ACTIVITIES.read(spark, data_dir), weeks, rules)
