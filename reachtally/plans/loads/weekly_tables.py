"""Maintain tables of weekly campaign metrics over the full history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import timestamp_ntz_literal
from reachtally.operators.campaign_numbers import compute_weekly_metrics
from reachtally.operators.tally import sum_by_key, explode_literals, total
from reachtally.operators.upsert import upsert
from reachtally.plans.defaults import INCREMENT_START
from reachtally.rules import CAMPAIGN_METRICS, DEFAULT_RULES, Rules
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIVITIES
from reachtally.sources.workspace import materialise

_METRIC_KEY = ["week_ending", "metric"]


def compute_week_over_week(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the five weekly metrics with week-over-week changes in sends and new leads."""
    is_current_week = F.col("days_later") == 0
    metrics = [
        total(F.when(is_current_week, F.col(name))).alias(name)
        for name in CAMPAIGN_METRICS
    ]
    deltas = [
        F.sum(F.when(is_current_week, F.col(name)).otherwise(-F.col(name))).alias(
            f"{name}_change"
        )
        for name in ("emails_sent", "new_leads")
    ]
    # Each week's values are added to its own delta and subtracted from the next week's.
    return (
        compute_weekly_metrics(activities, rules)
        .withColumn("days_later", explode_literals([0, 7]))
        .groupBy(F.date_add("week_ending", "days_later").alias("week_ending"))
        .agg(*metrics, *deltas, F.bool_or(is_current_week).alias("active"))
        .filter("active")
        .drop("active")
    )


def unpivot_weekly_metrics(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per `week_ending` and `metric` with a positive `value`."""
    weekly_metrics = compute_weekly_metrics(activities, rules)
    return weekly_metrics.unpivot(
        "week_ending", CAMPAIGN_METRICS, "metric", "value"
    ).filter("value > 0")


def restate_metrics(
    table: StoredTable, activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute `unpivot_weekly_metrics` from `activities` and upsert only the changed values.

    Returns each value before and after. All weeks are recomputed because a late-arriving send can
    remove a new lead from any later week. Nothing is written if no values changed.
    """
    before = table.read().withColumnRenamed("value", "value_before")
    after = unpivot_weekly_metrics(activities, rules).withColumnRenamed(
        "value", "value_after"
    )
    comparison = materialise(
        sum_by_key(_METRIC_KEY, before, after)
        .filter(F.greatest("value_before", "value_after") > 0)
        .withColumn("restated", F.col("value_before") != F.col("value_after"))
    )
    restated = comparison.filter("restated").withColumnRenamed("value_after", "value")
    upsert(table, restated.select(*_METRIC_KEY, "value"), _METRIC_KEY)
    return comparison


def weekly_metric_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill a table of weekly campaign metrics and their week-over-week changes."""
    table = get_job_table(spark, output_dir, "weekly_metric_history")
    table.replace(compute_week_over_week(ACTIVITIES.read(spark, data_dir), rules))
    return table.read()


def weekly_metrics_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    increment_start: datetime = INCREMENT_START,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the stored weekly metrics and flag those changed by new or late-arriving rows.

    If the table does not exist, it is first built from the loads before `increment_start`.
    """
    activities = ACTIVITIES.read(spark, data_dir)
    table = get_job_table(
        spark, output_dir, "weekly_metrics", partition_by="week_ending"
    )
    if not table.version:
        initial_load = activities.filter(
            F.col("loaded_at") < timestamp_ntz_literal(increment_start)
        )
        table.replace(unpivot_weekly_metrics(initial_load, rules))
    return restate_metrics(table, activities, rules)
