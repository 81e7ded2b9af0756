"""Campaign conversion funnels and last-touch reply attribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import hours_between
from reachtally.functions.outreach import is_type
from reachtally.operators.follow_ups import get_first_follow_ups
from reachtally.operators.timelines import with_latest_event
from reachtally.rules import (
    EMAIL_OPENED,
    EMAIL_REPLIED,
    EMAIL_SENT,
    LI_INVITE_DONE,
    LI_REQUEST_SENT,
)
from reachtally.sources.tables import ACTIVITIES


def count_funnel_stages(activities: DataFrame) -> DataFrame:
    """Count the addresses that reached each funnel stage in order, per campaign.

    Events with equal timestamps count as in order. The email stages are `mailed`, `opened` and
    `replied`; `replied_any` does not require a recorded open. The connection stages are
    `requested` and `invited`.
    """

    def event_time(activity_type: str) -> Column:
        return F.when(is_type(activity_type), F.col("createdat"))

    funnel_types = (
        EMAIL_SENT,
        EMAIL_OPENED,
        EMAIL_REPLIED,
        LI_REQUEST_SENT,
        LI_INVITE_DONE,
    )
    # Final stages can be checked from their max timestamp, so only opens need a follow-up lookup.
    leads = get_first_follow_ups(
        activities.filter(is_type(*funnel_types)),
        ["campaignname", "email"],
        "createdat",
        starts=is_type(EMAIL_SENT),
        follows=is_type(EMAIL_OPENED),
        last_reply=F.max(event_time(EMAIL_REPLIED)),
        requested_at=F.min(event_time(LI_REQUEST_SENT)),
        last_invite=F.max(event_time(LI_INVITE_DONE)),
    ).withColumnsRenamed({"started_at": "mailed_at", "followed_at": "opened_at"})
    stage_counts = leads.groupBy("campaignname").agg(
        F.count("mailed_at").alias("mailed"),
        F.count("opened_at").alias("opened"),
        F.count_if(F.col("last_reply") >= F.col("opened_at")).alias("replied"),
        F.count_if(F.col("last_reply") >= F.col("mailed_at")).alias("replied_any"),
        F.count("requested_at").alias("requested"),
        F.count_if(F.col("last_invite") >= F.col("requested_at")).alias("invited"),
    )
    return stage_counts.filter((F.col("mailed") > 0) | (F.col("requested") > 0))


def attribute_replies(activities: DataFrame) -> DataFrame:
    """Match each email reply to the latest send to its address at or before the reply time.

    There is no lookback limit. Timestamp ties are broken by id, campaign name and step. Replies
    with no prior send are kept, with null send columns.
    """
    send_columns = ["activity_id", "campaignname", "sequencestep"]
    emails = activities.filter(is_type(EMAIL_SENT, EMAIL_REPLIED))
    return with_latest_event(
        emails, "email", "createdat", is_type(EMAIL_SENT), send_columns
    ).select(
        F.col("activity_id").alias("reply_id"),
        "email",
        F.col("createdat").alias("replied_at"),
        F.col("latest.activity_id").alias("send_id"),
        F.col("latest.createdat").alias("sent_at"),
        "latest.campaignname",
        "latest.sequencestep",
        hours_between("latest.createdat", "createdat").alias("hours_to_reply"),
    )


def outreach_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads in each campaign's send-open-reply and request-invite funnels."""
    return count_funnel_stages(ACTIVITIES.read(spark, data_dir))


def reply_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each reply to the latest prior send, with its campaign, step and time to reply."""
    return attribute_replies(ACTIVITIES.read(spark, data_dir))
