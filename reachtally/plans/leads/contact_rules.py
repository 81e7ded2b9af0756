"""Checks for excessive contact frequency and opt-out violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import WEEK
from reachtally.functions.outreach import is_type, normalised_address, all_not_null
from reachtally.operators.first_sends import filter_valid_sends
from reachtally.operators.joins import lookup_join
from reachtally.operators.timelines import find_peak_windows
from reachtally.rules import EMAIL_SENT, EMAIL_UNSUBSCRIBED
from reachtally.sources.tables import ACTIVITIES


def find_contact_peaks(activities: DataFrame, min_sends: int) -> DataFrame:
    """Return addresses sent at least `min_sends` emails in any 168-hour window, across campaigns.

    Reloaded duplicates count once. `peak_at` is when the sliding window first reached its peak.
    """
    sends = filter_valid_sends(activities).select("activity_id", "email", "createdat")
    return (
        find_peak_windows(sends, "email", "createdat", WEEK)
        .filter(F.col("peak") >= min_sends)
        .withColumnsRenamed({"peak": "peak_sends", "events": "total_sends"})
    )


def find_opt_out_violations(activities: DataFrame) -> DataFrame:
    """Return normalised addresses mailed strictly after their first opt-out from any campaign."""
    events = activities.filter(all_not_null("email", "createdat")).withColumn(
        "address", normalised_address()
    )
    opt_outs = (
        events.filter(is_type(EMAIL_UNSUBSCRIBED))
        .groupBy("address")
        .agg(F.min("createdat").alias("opted_out_at"))
    )
    return (
        lookup_join(events.filter(is_type(EMAIL_SENT)), opt_outs, ["address"])
        .filter(F.col("createdat") > F.col("opted_out_at"))
        .groupBy("address", "opted_out_at")
        .agg(
            F.count_distinct("activity_id").alias("later_sends"),
            F.count_distinct("campaignname").alias("campaigns"),
            F.max("createdat").alias("last_sent_at"),
        )
    )


def over_contacted_leads(
    spark: SparkSession, data_dir: str, *, min_sends: int = 5
) -> DataFrame:
    """Find addresses sent too many emails (five or more by default) in any seven-day window."""
    return find_contact_peaks(ACTIVITIES.read(spark, data_dir), min_sends)


def sends_after_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """List normalised addresses that were mailed after unsubscribing, across all campaigns."""
    return find_opt_out_violations(ACTIVITIES.read(spark, data_dir))
