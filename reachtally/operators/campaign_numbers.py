"""The five metrics reported for tracked campaigns."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachtally.functions.dates import (
    to_calendar_date,
    date_range,
    is_in_run_weeks,
    is_in_date_range,
    week_end,
    is_on_or_before,
    week_ending,
)
from reachtally.functions.outreach import (
    is_tracked,
    is_type,
    all_not_null,
    count_by_type,
)
from reachtally.operators.first_sends import first_sends
from reachtally.operators.tally import sum_by_key, build_key_spine
from reachtally.rules import CAMPAIGN_METRICS, COUNTED_TYPES, Rules

WeekKey = Callable[[str], Column]


def tracked_activities(activities: DataFrame, rules: Rules) -> DataFrame:
    """Return the activities of tracked campaigns that have a non-null `createdat`."""
    return activities.filter(is_tracked(rules) & all_not_null("createdat"))


def prune_weeks(
    df: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Filter to the weeks covering the date range, if `df` has a `week_ending` column.

    Spark does not push `timestamp_ntz` range filters down to Parquet, so use this alongside them.
    """
    if "week_ending" not in df.columns:
        return df
    df = df.filter(F.col("week_ending") >= week_end(start_date))
    return df.filter(F.col("week_ending") <= week_end(end_date)) if end_date else df


def filter_to_run_weeks(activities: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Filter activities to the weeks from the earliest run date through the latest."""
    pruned = prune_weeks(activities, min(run_dates), max(run_dates))
    return pruned.filter(is_in_run_weeks(run_dates))


def daily_counts(
    activities: DataFrame, start_date: date, end_date: date, rules: Rules
) -> DataFrame:
    """Count tracked activities by `activity_date` and reported `type`, filling gaps with 0."""
    types = list(COUNTED_TYPES.values())
    counts = (
        filter_to_run_weeks(activities, [start_date, end_date])
        .filter(
            is_tracked(rules)
            & is_type(*types)
            & is_in_date_range("createdat", start_date, end_date)
        )
        .groupBy(to_calendar_date("createdat").alias("activity_date"), "type")
        .agg(F.count("*").alias("activities"))
    )
    spine = build_key_spine(
        activities.sparkSession,
        activity_date=date_range(start_date, end_date),
        type=types,
    )
    return sum_by_key(["activity_date", "type"], spine, counts)


def weekly_counts(
    activities: DataFrame, rules: Rules, week_key: WeekKey = week_ending
) -> DataFrame:
    """Compute the four activity counts per week with any tracked activity (batch or streaming)."""
    week = week_key("createdat").alias("week_ending")
    return tracked_activities(activities, rules).groupBy(week).agg(*count_by_type())


def compute_weekly_metrics(
    activities: DataFrame,
    rules: Rules,
    predicate: Column | None = None,
    week_key: WeekKey = week_ending,
    firsts: DataFrame | None = None,
) -> DataFrame:
    """Compute all five metrics for each week with any tracked activity matching `predicate`.

    Args:
        predicate: a filter on `createdat`. It restricts what is counted but not the first-send
            lookup, since every returning lead would otherwise be counted as new.
        week_key: builds the grouping key from `createdat`.
        firsts: the `first_sends` of the full log, if `activities` is only a subset of it.
    """
    predicate = F.lit(True) if predicate is None else predicate
    firsts = first_sends(activities, rules) if firsts is None else firsts
    new_leads = (
        firsts.filter("is_new_lead")
        .select(F.col("first_email_sent").alias("createdat"))
        .filter(predicate)
        .groupBy(week_key("createdat").alias("week_ending"))
        .agg(F.count("*").alias("new_leads"))
    )
    counts = weekly_counts(activities.filter(predicate), rules, week_key)
    return sum_by_key(["week_ending"], counts, new_leads).select(
        "week_ending", *CAMPAIGN_METRICS
    )


def compute_run_week_metrics(
    activities: DataFrame,
    run_dates: Sequence[date],
    rules: Rules,
    firsts: DataFrame | None = None,
    predicate: Column | None = None,
) -> DataFrame:
    """Run `compute_weekly_metrics` for the weeks spanned by the run dates.

    Pass precomputed, up-to-date `firsts` to avoid scanning all earlier weeks for first sends.
    """
    if firsts is None:
        history = activities.filter(
            is_on_or_before("createdat", week_end(max(run_dates)))
        )
        firsts = first_sends(history, rules)
    firsts = prune_weeks(firsts, min(run_dates), max(run_dates))
    predicate = (
        is_in_run_weeks(run_dates)
        if predicate is None
        else is_in_run_weeks(run_dates) & predicate
    )
    return compute_weekly_metrics(
        filter_to_run_weeks(activities, run_dates), rules, predicate, firsts=firsts
    )
