"""The seven metrics for the last completed week, which no scheduled report covers in full."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import WEEK, is_in_run_weeks, week_end, week_ending
from reachtally.functions.outreach import is_direct_message, is_response
from reachtally.operators.campaign_numbers import compute_run_week_metrics
from reachtally.operators.snapshots import (
    count_distinct_leads,
    filter_to_selected_accounts,
    snapshot,
)
from reachtally.operators.tally import sum_by_key, build_key_spine, total
from reachtally.plans.defaults import WEEKLY_RUN_DATE
from reachtally.plans.reports.numbers import DEFAULT_TABLES, ReportSources, ReportTables
from reachtally.rules import CAMPAIGN_METRICS, DEFAULT_RULES, X_METRICS, Rules


def compare_closed_weeks(
    sources: ReportSources, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each metric's `value` for the last completed week and its week-over-week change.

    The X metrics for both weeks come from the run date's snapshot, so they include messages sent
    and responses marked after the week ended.
    """
    closed_week_end = week_end(run_date) - WEEK
    weeks = [closed_week_end - WEEK, closed_week_end]
    eligible_actions = snapshot(sources.actions, run_date).filter(
        is_in_run_weeks(weeks, "created_at") & (is_direct_message() | is_response())
    )
    account_actions = filter_to_selected_accounts(
        eligible_actions, snapshot(sources.sequences, run_date), rules
    )
    weekly_metrics = sum_by_key(
        ["week_ending"],
        build_key_spine(sources.spark, week_ending=weeks),
        compute_run_week_metrics(sources.activities, weeks, rules),
        count_distinct_leads(
            account_actions.withColumn("week_ending", week_ending("created_at")),
            "week_ending",
        ),
    )
    is_latest_week = F.col("week_ending") == closed_week_end
    value = total(F.when(is_latest_week, F.col("value")))
    previous_value = total(F.when(~is_latest_week, F.col("value")))
    return (
        weekly_metrics.unpivot(
            "week_ending", [*CAMPAIGN_METRICS, *X_METRICS], "metric", "value"
        )
        .groupBy("metric")
        .agg(
            value.alias("value"),
            previous_value.alias("week_before"),
            F.try_divide(value - previous_value, previous_value).alias(
                "relative_change"
            ),
        )
        .select(F.lit(closed_week_end).alias("week_ending"), "*")
    )


def closed_week_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = WEEKLY_RUN_DATE,
    tables: ReportTables = DEFAULT_TABLES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the seven metrics for the last completed week with the week before."""
    return compare_closed_weeks(
        ReportSources.read(spark, data_dir, tables), run_date, rules
    )
