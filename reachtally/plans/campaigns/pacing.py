"""Week-to-date metrics, for comparing a midweek report with the same point in other weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import to_calendar_date, week_ending
from reachtally.functions.outreach import count_by_type
from reachtally.operators.campaign_numbers import tracked_activities
from reachtally.operators.first_sends import filter_valid_sends, first_sends
from reachtally.operators.tally import explode_literals, union_by_name, total
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.tables import ACTIVITIES

_METRIC_COLUMNS = ("emails_sent", "replies", "leads_mailed", "new_leads")


def compute_week_to_date_totals(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute cumulative metrics from Sunday through each `activity_date`.

    Each week with tracked activity has seven rows. A lead is counted only on the first day it is
    mailed that week, which turns the running distinct count into a running sum.
    """
    tracked = tracked_activities(activities, rules)
    day = to_calendar_date("createdat").alias("day")
    daily_counts = tracked.groupBy(day).agg(*count_by_type("emails_sent", "replies"))
    leads_mailed = (
        filter_valid_sends(tracked)
        .groupBy(week_ending("createdat"), "email")
        .agg(F.min("createdat").alias("createdat"))
        .groupBy(day)
        .agg(F.count("*").alias("leads_mailed"))
    )
    new_leads = (
        first_sends(activities, rules)
        .filter("is_new_lead")
        .groupBy(to_calendar_date("first_email_sent").alias("day"))
        .agg(F.count("*").alias("new_leads"))
    )
    in_week_to_date = F.col("day") <= F.col("activity_date")
    return (
        union_by_name(daily_counts, leads_mailed, new_leads)
        .withColumns(
            {"week_ending": week_ending("day"), "days_left": explode_literals(range(7))}
        )
        .withColumn("activity_date", F.date_sub("week_ending", "days_left"))
        .groupBy("activity_date", "week_ending")
        .agg(
            *(
                total(F.when(in_week_to_date, F.col(name))).alias(name)
                for name in _METRIC_COLUMNS
            )
        )
    )


def week_to_date_curve(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report week-to-date sends, replies and leads for each day."""
    return compute_week_to_date_totals(ACTIVITIES.read(spark, data_dir), rules)
