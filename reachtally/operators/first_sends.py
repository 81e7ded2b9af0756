"""Find the first email sent to each address, which determines whether and when it is a new lead.

First sends are computed across all campaigns and the full history. An address is a new lead only if
a tracked campaign emailed it at that exact timestamp, which excludes addresses first contacted
only by untracked campaigns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachtally.functions.outreach import is_tracked, is_type, all_not_null
from reachtally.rules import EMAIL_SENT, Rules


def filter_valid_sends(activities: DataFrame) -> DataFrame:
    """Filter to sent emails with a non-null address and timestamp."""
    return activities.filter(is_type(EMAIL_SENT) & all_not_null("email", "createdat"))


def first_is_tracked(sent_at: Column, tracked: Column) -> Column:
    """Return an aggregate that checks whether a tracked row has the group's earliest `sent_at`.

    It compares the minimum tracked timestamp with the overall minimum. Both are partially
    aggregated before the shuffle, which avoids joining the log back to its first sends.
    """
    return F.coalesce(F.min(F.when(tracked, sent_at)) == F.min(sent_at), F.lit(False))


def first_campaign_name() -> Column:
    """Return an aggregate for the earliest sends' minimum campaign name, null if none has one."""
    name = F.col("campaignname")
    is_send = is_type(EMAIL_SENT) & all_not_null("createdat")
    return F.min(F.when(is_send, F.struct("createdat", name.isNull(), name)))[
        "campaignname"
    ]


def first_sends(activities: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per recipient with `email`, `first_email_sent` and `is_new_lead`."""
    return (
        filter_valid_sends(activities)
        .groupBy("email")
        .agg(
            F.min("createdat").alias("first_email_sent"),
            first_is_tracked(F.col("createdat"), is_tracked(rules)).alias(
                "is_new_lead"
            ),
        )
    )


def get_first_send_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` first sends that are new or supersede an `existing` one.

    Adds `previous_first_sent` and `was_new_lead`, both null for new addresses. `existing` is first
    semi-joined to the incoming addresses, so it is scanned but not shuffled when `incoming` is
    small enough to broadcast.
    """
    previous = existing.join(incoming, "email", "left_semi").select(
        "email",
        F.col("first_email_sent").alias("previous_first_sent"),
        F.col("is_new_lead").alias("was_new_lead"),
    )
    incoming_ts = F.col("first_email_sent")
    previous_ts = F.col("previous_first_sent")
    wins_tie = (
        (incoming_ts == previous_ts) & F.col("is_new_lead") & ~F.col("was_new_lead")
    )
    joined = incoming.join(previous, "email", "left")
    return joined.filter(previous_ts.isNull() | (incoming_ts < previous_ts) | wins_tie)


def get_first_campaigns(activities: DataFrame) -> DataFrame:
    """Return one row per address and campaign name (including null) tied for its first send.

    Columns: `email`, `campaignname`, `first_email_sent`. Sends are aggregated to one row per address
    and campaign, and Spark applies the rank filter both before and after the next shuffle. A task
    therefore receives only each partition's earliest rows for an address, regardless of skew.
    """
    window = Window.partitionBy("email").orderBy("first_email_sent")
    return (
        filter_valid_sends(activities)
        .groupBy("email", "campaignname")
        .agg(F.min("createdat").alias("first_email_sent"))
        .withColumn("place", F.rank().over(window))
        .filter(F.col("place") == 1)
        .drop("place")
    )
