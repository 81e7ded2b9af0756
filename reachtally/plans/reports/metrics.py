"""Individual report metrics for any run date.

The daily and weekly reports use the same logic and differ only in their metric column names. Each
entry point returns one metric under both column names, each computed for its own run date.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import week_end
from reachtally.operators.campaign_numbers import (
    compute_run_week_metrics,
    filter_to_run_weeks,
    weekly_counts,
)
from reachtally.operators.snapshots import compute_x_metrics
from reachtally.operators.tally import total
from reachtally.plans.defaults import DAILY_RUN_DATE, WEEKLY_RUN_DATE
from reachtally.plans.reports.messages import DAILY, WEEKLY
from reachtally.rules import COUNTED_TYPES, DEFAULT_RULES, X_METRICS, Rules
from reachtally.sources.tables import ACTIONS, ACTIVITIES, SEQUENCES


def compute_campaign_metric(
    activities: DataFrame,
    metric: str,
    run_dates: Mapping[str, date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute a campaign metric as a single row.

    `run_dates` maps each output column name to its run date. The value is null for a week with no
    tracked activity, which distinguishes missing source data from a count of 0.
    """
    dates = list(run_dates.values())
    if metric in COUNTED_TYPES:
        weekly_metrics = weekly_counts(filter_to_run_weeks(activities, dates), rules)
    else:
        weekly_metrics = compute_run_week_metrics(activities, dates, rules)
    return weekly_metrics.agg(
        *(
            F.sum(F.when(F.col("week_ending") == week_end(day), F.col(metric))).alias(
                column
            )
            for column, day in run_dates.items()
        )
    )


def compute_x_metric(
    actions: DataFrame,
    sequences: DataFrame,
    metric: str,
    run_dates: Mapping[str, date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute an X metric as a single row.

    `run_dates` maps each output column name to its run date. Values are never null.
    """
    return compute_x_metrics(actions, sequences, list(run_dates.values()), rules).agg(
        *(
            total(F.when(F.col("run_date") == day, F.col(metric))).alias(column)
            for column, day in run_dates.items()
        )
    )


def emails_sent(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    weekly_run_date: date = WEEKLY_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the emails that tracked campaigns sent in the run date's week."""
    return _compute_daily_and_weekly_metric(
        spark, data_dir, "emails_sent", run_date, weekly_run_date, rules
    )


def replies(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    weekly_run_date: date = WEEKLY_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the email replies to tracked campaigns in the run date's week."""
    return _compute_daily_and_weekly_metric(
        spark, data_dir, "replies", run_date, weekly_run_date, rules
    )


def new_leads(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    weekly_run_date: date = WEEKLY_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the addresses whose first send came from a tracked campaign in the run date's week."""
    return _compute_daily_and_weekly_metric(
        spark, data_dir, "new_leads", run_date, weekly_run_date, rules
    )


def li_requests_sent(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    weekly_run_date: date = WEEKLY_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the connection requests that tracked campaigns sent in the run date's week."""
    return _compute_daily_and_weekly_metric(
        spark, data_dir, "li_requests_sent", run_date, weekly_run_date, rules
    )


def li_messages_sent(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    weekly_run_date: date = WEEKLY_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the week's completed invitations, which are reported as messages sent."""
    return _compute_daily_and_weekly_metric(
        spark, data_dir, "li_messages_sent", run_date, weekly_run_date, rules
    )


def unique_x_dms(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    weekly_run_date: date = WEEKLY_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the distinct leads messaged by the selected accounts in the run date's week."""
    return _compute_daily_and_weekly_metric(
        spark, data_dir, "unique_x_dms", run_date, weekly_run_date, rules
    )


def x_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    weekly_run_date: date = WEEKLY_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the distinct leads who responded to the selected accounts in the run date's week."""
    return _compute_daily_and_weekly_metric(
        spark, data_dir, "x_responses", run_date, weekly_run_date, rules
    )


def _compute_daily_and_weekly_metric(
    spark: SparkSession,
    data_dir: str,
    metric: str,
    daily_date: date,
    weekly_date: date,
    rules: Rules,
) -> DataFrame:
    run_dates = {DAILY.column(metric): daily_date, WEEKLY.column(metric): weekly_date}
    if metric in X_METRICS:
        actions = ACTIONS.for_reports().read(spark, data_dir)
        sequences = SEQUENCES.for_reports().read(spark, data_dir)
        return compute_x_metric(actions, sequences, metric, run_dates, rules)
    return compute_campaign_metric(
        ACTIVITIES.for_reports().read(spark, data_dir), metric, run_dates, rules
    )
