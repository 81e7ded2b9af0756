"""Report metrics by campaign and segment, and the top week-over-week movers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import WEEK, is_in_run_weeks, week_ending
from reachtally.functions.outreach import (
    is_tracked,
    is_type,
    all_not_null,
    count_by_type,
)
from reachtally.operators.campaign_numbers import filter_to_run_weeks
from reachtally.operators.first_sends import get_first_campaigns
from reachtally.operators.tally import sum_by_key
from reachtally.plans.defaults import DAILY_RUN_DATE
from reachtally.rules import (
    CAMPAIGN_METRICS,
    DEFAULT_RULES,
    EMAIL_REPLIED,
    EMAIL_SENT,
    Rules,
)
from reachtally.sources.tables import ACTIVITIES


def score_campaigns(activities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the five campaign metrics and `reply_rate` per campaign (tracked or not) and week.

    Campaigns that tie for a lead's first send each count the lead. Replies may be to emails from
    earlier weeks, so the rate can exceed 1; it is null when there are no sends.
    """
    counts = (
        activities.filter(all_not_null("campaignname", "createdat"))
        .groupBy("campaignname", week_ending("createdat").alias("week_ending"))
        .agg(*count_by_type())
    )
    new_leads = (
        get_first_campaigns(activities)
        .filter(all_not_null("campaignname"))
        .groupBy("campaignname", week_ending("first_email_sent").alias("week_ending"))
        .agg(F.count("*").alias("new_leads"))
    )
    return sum_by_key(["campaignname", "week_ending"], counts, new_leads).select(
        "campaignname",
        "week_ending",
        is_tracked(rules).alias("tracked"),
        *CAMPAIGN_METRICS,
        F.try_divide("replies", "emails_sent").alias("reply_rate"),
    )


def aggregate_segments(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sends, replies and exact distinct leads mailed by `segment` and week, with subtotals.

    The segment is the lowercased tracked keyword in the campaign name, `both` if several match, or
    `other` if none does. Subtotal rows have the segment `all` or a null week.
    """
    segments = [
        *dict.fromkeys(word.lower() for word in rules.campaign_words),
        "both",
        "other",
    ]
    emails = activities.filter(
        is_type(EMAIL_SENT, EMAIL_REPLIED) & all_not_null("createdat")
    ).select(
        "type",
        _segment(rules).alias("segment"),
        week_ending("createdat").alias("week_ending"),
        F.when(is_type(EMAIL_SENT), F.col("email")).alias("lead"),
    )
    segment_filters = {name: F.col("segment") == name for name in segments} | {
        "all": F.lit(True)
    }
    count_exprs, total_exprs = [], []
    for index, (name, in_segment) in enumerate(segment_filters.items()):
        sent_col = f"sent_{index}"
        replied_col = f"replied_{index}"
        count_exprs.append(F.count_if(in_segment & is_type(EMAIL_SENT)).alias(sent_col))
        count_exprs.append(
            F.count_if(in_segment & is_type(EMAIL_REPLIED)).alias(replied_col)
        )
        total_exprs.append(
            F.struct(
                F.lit(name).alias("segment"),
                "week_ending",
                F.sum(sent_col).alias("emails_sent"),
                F.sum(replied_col).alias("replies"),
                F.count_if(all_not_null("lead") & (F.col(sent_col) > 0)).alias(
                    "leads_mailed"
                ),
            )
        )
    # Pivot segments into columns so leads are shuffled once for both weekly and all-time totals.
    return (
        emails.groupingSets([["lead", "week_ending"], ["lead"]], "lead", "week_ending")
        .agg(*count_exprs)
        .groupBy("week_ending")
        .agg(F.array(*total_exprs).alias("totals"))
        .select(F.inline("totals"))
        .filter(F.col("emails_sent") + F.col("replies") > 0)
    )


def rank_movers(
    activities: DataFrame, run_date: date, top_n: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank tracked campaigns by week-over-week change in sends, separately for `up` and `down`.

    Ties are broken by ascending campaign name. Spark applies the `top_n` limit before the shuffle.
    """
    is_this_week = is_in_run_weeks([run_date])
    difference = F.col("difference")
    rank_window = Window.partitionBy("direction").orderBy(
        F.abs(difference).desc(), "campaignname"
    )
    campaigns = (
        filter_to_run_weeks(activities, [run_date - WEEK, run_date])
        .filter(is_type(EMAIL_SENT) & is_tracked(rules))
        .groupBy("campaignname")
        .agg(
            F.count_if(is_this_week).alias("sent_this_week"),
            F.count_if(~is_this_week).alias("sent_last_week"),
        )
        .withColumn("difference", F.col("sent_this_week") - F.col("sent_last_week"))
    )
    return (
        campaigns.filter(difference != 0)
        .withColumn("direction", F.when(difference > 0, "up").otherwise("down"))
        .select(
            "direction",
            F.row_number().over(rank_window).alias("place"),
            *campaigns.columns,
        )
        .filter(F.col("place") <= top_n)
    )


def campaign_scorecard(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the campaign metrics and reply rate for each campaign and week."""
    return score_campaigns(ACTIVITIES.read(spark, data_dir), rules)


def segment_totals(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sends, replies and distinct leads by segment and week, with subtotals."""
    return aggregate_segments(ACTIVITIES.read(spark, data_dir), rules)


def campaign_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    places: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the campaigns with the largest week-over-week increases and decreases in emails sent."""
    return rank_movers(ACTIVITIES.read(spark, data_dir), run_date, places, rules)


def _segment(rules: Rules) -> Column:
    campaign_name = F.col("campaignname")
    matches = [
        F.when(campaign_name.contains(word), word.lower())
        for word in rules.campaign_words
    ]
    has_multiple_matches = sum(match.isNotNull().cast("int") for match in matches) > 1
    return F.when(has_multiple_matches, "both").otherwise(
        F.coalesce(*matches, F.lit("other"))
    )
