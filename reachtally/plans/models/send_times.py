"""Recommend the send weekday and hour with the highest expected reply rate for each campaign.

A single campaign has too few replies to compare all 168 hours of the week, so hour and weekday are
modelled as independent effects, first estimated by pooling all campaigns. Each campaign is
normalised by its own reply rate, so audience quality does not confound send time. Its own data
then updates the pooled effects, weighted by sample size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import to_calendar_date, is_midnight
from reachtally.functions.outreach import is_type, all_not_null
from reachtally.operators.timelines import build_path_steps
from reachtally.rules import EMAIL_REPLIED, EMAIL_SENT
from reachtally.sources.tables import ACTIVITIES
from reachtally.sources.workspace import materialise

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Prior strength: the prior has the same weight as a sample with this many expected replies.
PRIOR_REPLIES = 50

# Rank by effect minus this many standard errors, so that small samples do not win by chance.
UNCERTAINTY_PENALTY = 2


def aggregate_slot_stats(activities: DataFrame) -> DataFrame:
    """Count distinct `sends` and `answered` sends per campaign, `weekday` (Monday is 0) and `hour`.

    An enrolment's first reply is attributed to the preceding email in that enrolment. Attributing
    by address would bias towards evening sends, which remain the latest in a busy inbox overnight.
    Midnight timestamps have lost their time of day, so their hour is null.
    """
    emails = activities.filter(is_type(EMAIL_SENT, EMAIL_REPLIED)).withColumn(
        "enrolment", F.coalesce("leadid", F.xxhash64("email"))
    )
    sends = build_path_steps(
        emails,
        ["enrolment", "campaignname"],
        "createdat",
        "type",
        is_type(EMAIL_REPLIED),
    )
    return sends.groupBy(
        "campaignname",
        F.weekday(to_calendar_date("createdat")).alias("weekday"),
        F.when(~is_midnight("createdat"), F.hour("createdat")).alias("hour"),
    ).agg(
        F.count("*").alias("sends"),
        F.count_if(F.col("next_value") == EMAIL_REPLIED).alias("answered"),
    )


def recommend_slots(slot_stats: DataFrame) -> DataFrame:
    """Select each campaign's best weekday and hour from those used by any campaign.

    Takes the output of `aggregate_slot_stats`. `lift` is relative to an average slot, and
    `expected_reply_rate` applies that lift to the campaign's baseline rate.
    """
    overall_rate = slot_stats.agg(F.sum("answered") / F.sum("sends")).scalar()
    sends = F.col("sends")
    answered = F.col("answered")
    lift = F.col("lift")
    # Shrink low-volume campaigns towards the overall rate, using a pseudo-count of one reply.
    baseline_rate = overall_rate * (answered + 1) / (sends * overall_rate + 1)

    def get_best_level(factor: str) -> Column:
        return F.max(F.when(F.col("factor") == factor, F.col("best.level")))

    return (
        _select_best_levels(_aggregate_level_stats(slot_stats))
        .groupBy("campaignname", "sends", "answered")
        .agg(
            F.lit(list(WEEKDAYS))[get_best_level("weekday")].alias("weekday"),
            get_best_level("hour").alias("hour"),
            F.product("best.effect").alias("lift"),
        )
        .select(
            "campaignname",
            "weekday",
            "hour",
            lift,
            F.least(baseline_rate * lift, F.lit(1.0)).alias("expected_reply_rate"),
            (answered / sends).alias("current_reply_rate"),
            sends,
        )
    )


def send_time_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the local weekday and hour expected to get the most replies for each campaign."""
    return recommend_slots(
        materialise(aggregate_slot_stats(ACTIVITIES.read(spark, data_dir)))
    )


def _aggregate_level_stats(slot_stats: DataFrame) -> DataFrame:
    """Aggregate sends, replies and `expected` replies per campaign, `factor` and `level`."""
    campaign_window = Window.partitionBy("campaignname", "factor")
    campaign_rate = F.sum("answered").over(campaign_window) / F.sum("sends").over(
        campaign_window
    )
    id_columns = ["campaignname", "sends", "answered"]
    return (
        slot_stats.unpivot(id_columns, ["weekday", "hour"], "factor", "level")
        .groupBy("campaignname", "factor", "level")
        .agg(F.sum("sends").alias("sends"), F.sum("answered").alias("answered"))
        .withColumn("expected", F.col("sends") * campaign_rate)
    )


def _select_best_levels(level_stats: DataFrame) -> DataFrame:
    """Select the `best` level and effect per campaign and factor. Arrays hold at most 24 levels."""
    pooled_estimate = F.struct(
        "level",
        _smoothed_ratio(F.sum("answered"), F.sum("expected"), F.lit(1.0)).alias(
            "effect"
        ),
        (1 - UNCERTAINTY_PENALTY / F.sqrt(F.sum("answered") + PRIOR_REPLIES)).alias(
            "discount"
        ),
    )
    pooled_by_factor = (
        level_stats.filter(all_not_null("level"))
        .groupBy("factor", "level")
        .agg(pooled_estimate.alias("shared"))
        .groupBy("factor")
        .agg(F.collect_list("shared").alias("pooled"))
    )

    def score_level(estimate: Column) -> Column:
        campaign_stats = F.try_element_at("own", estimate["level"])
        prior = estimate["effect"]
        effect = F.coalesce(
            _smoothed_ratio(
                campaign_stats["answered"], campaign_stats["expected"], prior
            ),
            prior,
        )
        return F.struct(
            effect * estimate["discount"],
            estimate["level"].alias("level"),
            effect.alias("effect"),
        )

    level_entry = F.when(
        all_not_null("level"), F.struct("level", F.struct("answered", "expected"))
    )
    return (
        level_stats.groupBy("campaignname", "factor")
        .agg(
            F.sum("sends").alias("sends"),
            F.sum("answered").alias("answered"),
            F.map_from_entries(F.collect_list(level_entry)).alias("own"),
        )
        .join(F.broadcast(pooled_by_factor), "factor")
        .withColumn("best", F.array_max(F.transform("pooled", score_level)))
    )


def _smoothed_ratio(observed: Column, expected: Column, prior: Column) -> Column:
    """Return observed / expected, shrunk towards `prior` (a gamma-Poisson posterior mean)."""
    return (observed + PRIOR_REPLIES * prior) / (expected + PRIOR_REPLIES)
