"""Audit how sensitive the reported metrics are to the counting rules."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import is_midnight, to_utc, week_ending
from reachtally.functions.outreach import (
    is_tracked,
    is_type,
    normalised_address,
    all_not_null,
)
from reachtally.operators.first_sends import filter_valid_sends, first_is_tracked
from reachtally.operators.tally import sum_by_key, explode_literals
from reachtally.rules import DEFAULT_RULES, EMAIL_SENT, Rules
from reachtally.sources.tables import ACTIVITIES


def audit_send_counts(activities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the `reported` weekly count of emails sent with four alternative counts.

    `midnight_only` counts rows with a midnight timestamp, `distinct_ids` deduplicates reloaded
    rows, `by_utc_week` uses UTC week boundaries, and `any_case` matches the tracked campaign
    keywords case-insensitively (ASCII only).
    """
    sends = activities.filter(is_type(EMAIL_SENT) & all_not_null("createdat"))
    week = week_ending("createdat").alias("week_ending")
    tracked = is_tracked(rules)
    tracked_ignore_case = F.col("campaignname").rlike(
        "(?i)" + "|".join(map(re.escape, rules.campaign_words))
    )
    local_week_counts = (
        sends.filter(tracked | tracked_ignore_case)
        .groupBy(week)
        .agg(
            F.count_if(tracked).alias("reported"),
            F.count_if(tracked & is_midnight("createdat")).alias("midnight_only"),
            F.count_distinct(F.when(tracked, F.col("activity_id"))).alias(
                "distinct_ids"
            ),
            F.count("*").alias("any_case"),
        )
    )
    utc_week_counts = (
        sends.filter(tracked)
        .withColumn("createdat", to_utc("createdat", rules.local_zone))
        .groupBy(week)
        .agg(F.count("*").alias("by_utc_week"))
    )
    return sum_by_key(["week_ending"], local_week_counts, utc_week_counts).select(
        "week_ending",
        "reported",
        "midnight_only",
        "distinct_ids",
        "by_utc_week",
        "any_case",
    )


def audit_new_leads(activities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count weekly new leads as `reported` and `normalised` (ignoring address case and padding)."""
    is_normalised = F.col("normalised")
    lead_key = (
        F.when(is_normalised, normalised_address())
        .otherwise(F.col("email"))
        .alias("lead")
    )
    leads = (
        filter_valid_sends(activities)
        .withColumn("normalised", explode_literals([False, True]))
        .groupBy(is_normalised, lead_key)
        .agg(
            F.min("createdat").alias("first_email_sent"),
            first_is_tracked(F.col("createdat"), is_tracked(rules)).alias(
                "is_new_lead"
            ),
        )
    )
    return (
        leads.filter(F.col("is_new_lead") & all_not_null("lead"))
        .groupBy(week_ending("first_email_sent").alias("week_ending"))
        .agg(
            F.count_if(~is_normalised).alias("reported"),
            F.count_if(is_normalised).alias("normalised"),
        )
    )


def send_count_audit(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show how duplicates, midnight timestamps, time zone and name case affect weekly sends."""
    return audit_send_counts(ACTIVITIES.read(spark, data_dir), rules)


def new_leads_normalised(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare weekly new lead counts before and after normalising email addresses."""
    return audit_new_leads(ACTIVITIES.read(spark, data_dir), rules)
