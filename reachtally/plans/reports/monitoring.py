"""Report jobs that validate the sources, compute metrics, publish, and then signal success.

If `first_sends_dir` (the output directory of `first_touch_incremental`) is set, a job derives new
leads from the table stored there instead of scanning the full history for first sends. `tables`
names the source tables, and `x_owner` is the account owner shown with the X metrics in the message.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reachtally.plans.defaults import DAILY_RUN_DATE, RUN_DATES, WEEKLY_RUN_DATE
from reachtally.plans.loads.first_send_table import load_first_sends
from reachtally.plans.reports.messages import DAILY, WEEKLY, get_due_reports
from reachtally.plans.reports.numbers import (
    DEFAULT_TABLES,
    ReportSources,
    ReportTables,
    compute_report_metrics,
)
from reachtally.plans.reports.publishing import OnPublished, Publisher, log_publication
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.workspace import resolve_output_dir


def daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    output_dir: str | None = None,
    first_sends_dir: str | None = None,
    x_owner: str | None = None,
    tables: ReportTables = DEFAULT_TABLES,
    rules: Rules = DEFAULT_RULES,
    on_published: OnPublished = log_publication,
) -> DataFrame:
    """Publish the daily report with the seven week-to-date outreach metrics for the run date."""
    load_metrics = partial(
        _load_report_metrics,
        spark,
        data_dir,
        [run_date],
        first_sends_dir,
        tables,
        rules,
    )
    publisher = Publisher(load_metrics, resolve_output_dir(spark, output_dir), x_owner)
    publisher.publish(DAILY, run_date, on_published)
    return DAILY.render(publisher.numbers)


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = WEEKLY_RUN_DATE,
    output_dir: str | None = None,
    first_sends_dir: str | None = None,
    x_owner: str | None = None,
    tables: ReportTables = DEFAULT_TABLES,
    rules: Rules = DEFAULT_RULES,
    on_published: OnPublished = log_publication,
) -> DataFrame:
    """Publish the weekly report with the seven metrics for the week containing the run date.

    On a Monday that week has only just started; use `closed_week_summary` for the previous week.
    """
    load_metrics = partial(
        _load_report_metrics,
        spark,
        data_dir,
        [run_date],
        first_sends_dir,
        tables,
        rules,
    )
    publisher = Publisher(load_metrics, resolve_output_dir(spark, output_dir), x_owner)
    publisher.publish(WEEKLY, run_date, on_published)
    return WEEKLY.render(publisher.numbers)


def scheduled_monitoring(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = RUN_DATES,
    output_dir: str | None = None,
    first_sends_dir: str | None = None,
    x_owner: str | None = None,
    tables: ReportTables = DEFAULT_TABLES,
    rules: Rules = DEFAULT_RULES,
    on_published: OnPublished = log_publication,
) -> DataFrame:
    """Publish the daily report for each run date, plus the weekly report on Mondays.

    This is the scheduler entry point, usually called with one date. Missed dates are backfilled
    only if passed explicitly. A failed report does not block the others. Returns one row per
    published report.
    """
    load_metrics = partial(
        _load_report_metrics, spark, data_dir, run_dates, first_sends_dir, tables, rules
    )
    publisher = Publisher(load_metrics, resolve_output_dir(spark, output_dir), x_owner)
    publisher.publish_due(run_dates, on_published)
    return get_due_reports(publisher.numbers)


def _load_report_metrics(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date],
    first_sends_dir: str | None,
    tables: ReportTables,
    rules: Rules,
) -> DataFrame:
    sources = ReportSources.read(spark, data_dir, tables)
    first_sends_df = load_first_sends(sources.activities, first_sends_dir, rules)
    return compute_report_metrics(sources, run_dates, rules, first_sends_df)
