"""Detect anomalies in daily activity volume against a same-weekday baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import WEEK
from reachtally.operators.campaign_numbers import daily_counts
from reachtally.plans.defaults import LATEST_RUN_DATE
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.tables import ACTIVITIES

BASELINE_WEEKS = 4
ALERT_FACTOR = 2


def flag_volume_anomalies(
    activities: DataFrame,
    first_date: date,
    last_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the count, `baseline` and `alert` for each day and reported activity type.

    The baseline is the mean for the same weekday over the previous four weeks. The alert is `low`
    below half the baseline, `high` above twice the baseline, and otherwise `none`.
    """
    baseline_window = (
        Window.partitionBy("type", F.dayofweek("activity_date"))
        .orderBy("activity_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    count = F.col("activities")
    baseline = F.col("baseline")
    alert = (
        F.when(count < baseline / ALERT_FACTOR, "low")
        .when(count > baseline * ALERT_FACTOR, "high")
        .otherwise("none")
    )
    return (
        daily_counts(activities, first_date - BASELINE_WEEKS * WEEK, last_date, rules)
        .withColumn("baseline", F.avg(count).over(baseline_window))
        .filter(F.col("activity_date") >= first_date)
        .withColumn("alert", alert)
    )


def volume_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = date(2024, 3, 31),
    last_date: date = LATEST_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag days when a reported count drops or spikes relative to its same-weekday baseline."""
    return flag_volume_anomalies(
        ACTIVITIES.read(spark, data_dir), first_date, last_date, rules
    )
