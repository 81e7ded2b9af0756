"""Detect anomalies in each campaign's daily distribution of sends, opens, bounces and replies.

A bounce spike or a day without opens can go unnoticed in weekly totals. Each day is compared with
the campaign's other days using a likelihood-ratio test (G-test), so the same deviation scores
higher with a larger sample size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import to_calendar_date
from reachtally.functions.outreach import is_type, all_not_null
from reachtally.rules import EMAIL_BOUNCED, EMAIL_OPENED, EMAIL_REPLIED, EMAIL_SENT
from reachtally.sources.tables import ACTIVITIES

ACTIVITY_TYPES = {
    "sends": EMAIL_SENT,
    "opens": EMAIL_OPENED,
    "bounces": EMAIL_BOUNCED,
    "replies": EMAIL_REPLIED,
}

# Prior weight of the global distribution, in activities. Stabilises a new campaign's baseline.
PRIOR_ACTIVITIES = 50

# Prior weight, in days, that shrinks a campaign's dispersion towards pure sampling noise.
PRIOR_DAYS = 5

# Median and 99.9th percentile of the chi-squared distribution with three degrees of freedom.
CHI2_MEDIAN = 2.366
ALERT_THRESHOLD = 16.266


def score_campaign_days(activities: DataFrame) -> DataFrame:
    """Return one row per campaign and day, ordered by descending anomaly score.

    Each row has the four observed and expected counts, the `score`, its rank within the campaign
    (`place`), an `alert` flag, and the top contributing `signal`, such as `bounces high`.
    Windows are partitioned by campaign and hold one row per day.
    """
    campaign_window = Window.partitionBy("campaignname")
    daily_counts = _with_expected_counts(_count_daily_activities(activities))

    # Scale the score by the campaign's dispersion so that noisy campaigns do not alert daily.
    g_statistic = F.col("departure")
    other_day_count = F.count("*").over(campaign_window) - 1
    raw_dispersion = F.median(g_statistic).over(campaign_window) / CHI2_MEDIAN
    dispersion = F.greatest(
        F.lit(1.0),
        (other_day_count * raw_dispersion + PRIOR_DAYS)
        / (other_day_count + PRIOR_DAYS),
    )
    rank_window = campaign_window.orderBy(F.desc("score"), "activity_date")
    return (
        daily_counts.withColumn("departure", _adjusted_g_statistic())
        .withColumn("score", g_statistic / dispersion)
        .select(
            "campaignname",
            "activity_date",
            "score",
            F.row_number().over(rank_window).alias("place"),
            (F.col("score") > ALERT_THRESHOLD).alias("alert"),
            _main_signal().alias("signal"),
            *ACTIVITY_TYPES,
            *(f"expected_{metric}" for metric in ACTIVITY_TYPES),
        )
        .orderBy(F.desc("score"), "campaignname", "activity_date")
    )


def campaign_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaign days by how far their activity mix deviates from the campaign's baseline."""
    return score_campaign_days(ACTIVITIES.read(spark, data_dir))


def _count_daily_activities(activities: DataFrame) -> DataFrame:
    return (
        activities.filter(
            is_type(*ACTIVITY_TYPES.values())
            & all_not_null("campaignname", "createdat")
        )
        .groupBy("campaignname", to_calendar_date("createdat").alias("activity_date"))
        .agg(
            *(
                F.count_if(is_type(activity_type)).alias(metric)
                for metric, activity_type in ACTIVITY_TYPES.items()
            )
        )
        .withColumn("activities", sum(map(F.col, ACTIVITY_TYPES)))
    )


def _with_expected_counts(daily_counts: DataFrame) -> DataFrame:
    """Add expected counts from a leave-one-out campaign baseline, with its weight as `evidence`."""

    def sum_other_days(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("campaignname")) - F.col(column)

    smoothed_total = F.sum("activities") + len(ACTIVITY_TYPES)
    global_shares = (
        ((F.sum(metric) + 1) / smoothed_total).alias(metric)
        for metric in ACTIVITY_TYPES
    )
    daily_counts = daily_counts.withColumn(
        "overall", daily_counts.agg(F.struct(*global_shares)).scalar()
    )
    baseline_weight = sum_other_days("activities") + PRIOR_ACTIVITIES
    baseline_shares = {
        metric: (sum_other_days(metric) + PRIOR_ACTIVITIES * F.col("overall")[metric])
        / baseline_weight
        for metric in ACTIVITY_TYPES
    }
    expected = {
        f"expected_{metric}": F.col("activities") * baseline_shares[metric]
        for metric in ACTIVITY_TYPES
    }
    return daily_counts.withColumns({"evidence": baseline_weight, **expected})


def _adjusted_g_statistic() -> Column:
    """Return the G statistic, discounted when daily volume is large relative to baseline weight."""

    def log_ratio_term(metric: str) -> Column:
        observed = F.col(metric)
        expected = F.col(f"expected_{metric}")
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    g_statistic = F.greatest(2 * sum(map(log_ratio_term, ACTIVITY_TYPES)), F.lit(0.0))
    return g_statistic / (1 + F.col("activities") / F.col("evidence"))


def _main_signal() -> Column:
    def build_signal(metric: str) -> Column:
        residual = F.sqrt(metric) - F.sqrt(f"expected_{metric}")
        label = F.when(residual > 0, f"{metric} high").otherwise(f"{metric} low")
        return F.struct(F.abs(residual).alias("size"), label.alias("label"))

    return F.greatest(*map(build_signal, ACTIVITY_TYPES))["label"]
