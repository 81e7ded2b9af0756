"""Lead overlap between campaigns, which lowers the later campaign's new-lead count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.outreach import all_not_null
from reachtally.operators.first_sends import filter_valid_sends, first_campaign_name
from reachtally.operators.joins import lookup_join
from reachtally.sources.tables import ACTIVITIES


def shared_leads(activities: DataFrame) -> DataFrame:
    """Count the addresses shared by each (`first_campaign`, `other_campaign`) pair.

    Each address has one first campaign: the minimum campaign name among its earliest sends, or null
    if all of those names are null. This yields one row per address and campaign, not per campaign
    pair. `share_of_other` is the count as a fraction of all addresses the other campaign mailed.
    """
    other_campaign = F.col("other_campaign")
    sends = filter_valid_sends(activities)
    first_campaigns = sends.groupBy("email").agg(
        first_campaign_name().alias("first_campaign")
    )
    recipients = (
        sends.filter(all_not_null("campaignname"))
        .select("email", F.col("campaignname").alias("other_campaign"))
        .distinct()
    )
    overlap = (
        lookup_join(recipients, first_campaigns, ["email"])
        .filter(~other_campaign.eqNullSafe(F.col("first_campaign")))
        .groupBy("first_campaign", other_campaign)
        .agg(F.count("*").alias("shared_leads"))
    )
    audience_sizes = recipients.groupBy(other_campaign).agg(
        F.count("*").alias("audience")
    )
    return lookup_join(overlap, audience_sizes, ["other_campaign"]).select(
        *overlap.columns,
        (F.col("shared_leads") / F.col("audience")).alias("share_of_other")
    )


def campaign_lead_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which campaigns mail leads that another campaign reached first."""
    return shared_leads(ACTIVITIES.read(spark, data_dir))
