"""Activity ingestion latency, which indicates when a weekly report can be considered complete."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import elapsed, to_utc, week_ending
from reachtally.functions.outreach import all_not_null
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.tables import ACTIVITIES

QUANTILES = {"p50_minutes": 0.5, "p95_minutes": 0.95, "p99_minutes": 0.99}

# A quantile's rank error is at most 1 / RANK_ACCURACY of the week's row count.
RANK_ACCURACY = 2000


def estimate_delay_quantiles(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each week's row count and approximate event-to-load delay quantiles in minutes.

    Rows whose event time is after their load time are included, with a negative delay.
    """
    delay = elapsed(
        to_utc("createdat", rules.local_zone), "loaded_at", timedelta(minutes=1)
    )
    weekly_stats = (
        activities.filter(all_not_null("createdat"))
        .groupBy(week_ending("createdat").alias("week_ending"))
        .agg(
            F.count("*").alias("activities"),
            F.percentile_approx(delay, list(QUANTILES.values()), RANK_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return weekly_stats.select("week_ending", "activities", *quantile_cols)


def approx_load_delay(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and tail ingestion latency of activities per week."""
    return estimate_delay_quantiles(ACTIVITIES.read(spark, data_dir), rules)
