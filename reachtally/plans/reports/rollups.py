"""Weekly rollups of the five campaign metrics, keyed by week-ending date or timestamp.

Legacy reports used a week key that shifts a timestamp to its Saturday but preserves the time of
day. When compared with that Saturday's date, the key matches only rows timestamped at midnight.
Current reports count full days; the timestamp variants exist for reconciliation with the legacy
reports. Like the report jobs, each job accepts `first_sends_dir` to avoid a full history scan.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import (
    DAY,
    WEEK,
    is_midnight,
    is_since_rolling_cutoff,
    week_ending,
    week_ending_moment,
)
from reachtally.operators.campaign_numbers import (
    WeekKey,
    compute_run_week_metrics,
    prune_weeks,
    compute_weekly_metrics,
)
from reachtally.operators.first_sends import first_sends
from reachtally.plans.defaults import DAILY_RUN_DATE
from reachtally.plans.loads.first_send_table import load_first_sends
from reachtally.plans.reports.messages import DAILY
from reachtally.rules import CAMPAIGN_METRICS, DEFAULT_RULES, Rules
from reachtally.sources.tables import ACTIVITIES


def aggregate_recent_weeks(
    activities: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    week_key: WeekKey = week_ending,
    first_sends_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the campaign metrics by week key, starting one week before `run_date`.

    The cutoff is in UTC while weeks use local time, and it leaves the first week partial.
    """
    first_sends_df = (
        first_sends(activities, rules) if first_sends_df is None else first_sends_df
    )
    activities, first_sends_df = (
        prune_weeks(df, run_date - WEEK - DAY) for df in (activities, first_sends_df)
    )
    is_recent = is_since_rolling_cutoff("createdat", run_date, rules.local_zone)
    return compute_weekly_metrics(
        activities, rules, is_recent, week_key, first_sends_df
    )


def compute_midnight_totals(
    activities: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    first_sends_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row of the week's metrics from midnight rows only; all null if there are none."""
    weekly_metrics = compute_run_week_metrics(
        activities, [run_date], rules, first_sends_df, is_midnight("createdat")
    )
    return weekly_metrics.agg(
        *(F.sum(metric).alias(DAILY.column(metric)) for metric in CAMPAIGN_METRICS)
    )


def activity_weekly_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    first_sends_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute all five campaign metrics per week, starting one week before the run date."""
    activities, first_sends_df = _sources(spark, data_dir, first_sends_dir, rules)
    return aggregate_recent_weeks(
        activities, run_date, rules, week_ending, first_sends_df
    )


def activity_exact_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    first_sends_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the weekly rollup keyed by a week-ending timestamp that preserves the time of day."""
    activities, first_sends_df = _sources(spark, data_dir, first_sends_dir, rules)
    return aggregate_recent_weeks(
        activities, run_date, rules, week_ending_moment, first_sends_df
    )


def activity_totals_as_written(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    first_sends_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the week's campaign metrics from midnight rows only, matching the legacy reports."""
    activities, first_sends_df = _sources(spark, data_dir, first_sends_dir, rules)
    return compute_midnight_totals(activities, run_date, rules, first_sends_df)


def _sources(
    spark: SparkSession, data_dir: str, first_sends_dir: str | None, rules: Rules
) -> tuple[DataFrame, DataFrame | None]:
    extra_columns = ["loaded_at"] if first_sends_dir else []
    activities = ACTIVITIES.for_reports(*extra_columns).read(spark, data_dir)
    return activities, load_first_sends(activities, first_sends_dir, rules)
