"""Rolling distinct counts and lifecycle stages of mailed leads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import to_calendar_date, week_ending
from reachtally.functions.outreach import is_tracked
from reachtally.operators.first_sends import filter_valid_sends
from reachtally.operators.tally import explode_literals, total
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.tables import ACTIVITIES

TRAILING_DAYS = (1, 7, 28)


def count_rolling_leads(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count exact distinct leads of tracked campaigns over each day's trailing 1, 7 and 28 days.

    On any day, a lead is counted only by its latest send date. Send dates are pre-aggregated by how
    many days they remain the latest, so only the counts are exploded over the following days.
    """
    max_days = max(TRAILING_DAYS)
    send_dates = _active_dates(
        activities.filter(is_tracked(rules)), to_calendar_date("createdat")
    )
    spans = send_dates.groupBy(
        "date", F.least("days_to_next", F.lit(max_days)).alias("span")
    ).count()
    age = F.col("age")
    return (
        spans.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(F.date_add("date", age).alias("activity_date"))
        .agg(
            *(
                total(F.when(age < window_days, F.col("count"))).alias(
                    f"leads_{window_days}d"
                )
                for window_days in TRAILING_DAYS
            )
        )
    )


def count_lifecycle_stages(activities: DataFrame) -> DataFrame:
    """Count new, continuing and returning mailed leads per week, across all campaigns.

    `lapsed_leads` counts leads mailed in the previous week but not in the current one.
    """
    active_weeks = _active_dates(activities, week_ending("createdat"))
    gap_days = F.col("days_from_previous")
    is_active_week = F.col("days_later") == 0
    # Emit a row for each active week, plus a lapsed row for the next week if it has no send.
    return (
        active_weeks.withColumn("days_later", explode_literals([0, 7]))
        .filter(is_active_week | ~F.col("days_to_next").eqNullSafe(7))
        .groupBy(F.date_add("date", "days_later").alias("week_ending"))
        .agg(
            F.count_if(is_active_week & gap_days.isNull()).alias("new_leads"),
            F.count_if(is_active_week & (gap_days == 7)).alias("continuing_leads"),
            F.count_if(is_active_week & (gap_days > 7)).alias("returning_leads"),
            F.count_if(~is_active_week).alias("lapsed_leads"),
        )
    )


def rolling_reach(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the distinct leads mailed each day and over the trailing 7 and 28 days."""
    return count_rolling_leads(ACTIVITIES.read(spark, data_dir), rules)


def lead_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and lapsed leads per week."""
    return count_lifecycle_stages(ACTIVITIES.read(spark, data_dir))


def _active_dates(activities: DataFrame, period: Column) -> DataFrame:
    """Return each address's send periods as `date`, with the days to the previous and next ones.

    Each collected array holds at most one entry per calendar period, regardless of send volume.
    """
    dates = F.col("dates")
    position = F.col("position")
    return (
        filter_valid_sends(activities)
        .select("email", period.alias("date"))
        .groupBy("email")
        .agg(F.sort_array(F.collect_set("date")).alias("dates"))
        .select(dates, F.posexplode(dates).alias("position", "date"))
        .select(
            "date",
            F.datediff("date", F.get(dates, position - 1)).alias("days_from_previous"),
            F.datediff(F.get(dates, position + 1), "date").alias("days_to_next"),
        )
    )
