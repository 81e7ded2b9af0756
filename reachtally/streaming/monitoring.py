"""Scheduled reports computed incrementally from new files.

`scheduled_monitoring` recomputes a week's counts and the first sends on every run. This job
maintains the same seven metrics with one activity stream and one action stream, so running every
five minutes stays affordable as the history grows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachtally.functions.outreach import is_direct_message, is_response
from reachtally.operators.snapshots import (
    is_in_snapshot_week,
    count_distinct_leads,
    filter_to_selected_accounts,
    snapshot,
)
from reachtally.operators.tally import union_by_name
from reachtally.plans.defaults import WEEKLY_RUN_DATE
from reachtally.plans.reports.messages import get_due_reports
from reachtally.plans.reports.numbers import join_metrics_by_run_date
from reachtally.plans.reports.publishing import OnPublished, Publisher, log_publication
from reachtally.rules import DEFAULT_RULES, X_METRICS, Rules
from reachtally.sources.stored_table import get_job_table
from reachtally.sources.tables import ACTIONS, ACTIVITIES, SEQUENCES
from reachtally.sources.workspace import cached, resolve_output_dir
from reachtally.streaming.new_leads import update_new_leads
from reachtally.streaming.running import append_rows, run_stream
from reachtally.streaming.weekly_counts import update_weekly_counts


def stream_monitoring(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = WEEKLY_RUN_DATE,
    output_dir: str | None = None,
    x_owner: str | None = None,
    rules: Rules = DEFAULT_RULES,
    on_published: OnPublished = log_publication,
) -> DataFrame:
    """Ingest the files added since the last run and publish the reports for `run_date`.

    Files for the three source tables may arrive in any order.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def compute_metrics() -> DataFrame:
        sequences = snapshot(SEQUENCES.for_reports().read(spark, data_dir), run_date)
        weekly_metrics = _refresh_campaign_metrics(spark, data_dir, output_dir, rules)
        actions = _refresh_countable_actions(spark, data_dir, output_dir, run_date)
        x_metrics = count_distinct_leads(
            filter_to_selected_accounts(actions, sequences, rules), "updated_date"
        )
        x_metrics_by_date = x_metrics.select(
            x_metrics["updated_date"].alias("run_date"), *X_METRICS
        )
        return join_metrics_by_run_date(weekly_metrics, x_metrics_by_date, [run_date])

    publisher = Publisher(compute_metrics, output_dir, x_owner)
    publisher.publish_due([run_date], on_published)
    return get_due_reports(publisher.numbers)


def _refresh_campaign_metrics(
    spark: SparkSession, data_dir: str, output_dir: str, rules: Rules
) -> DataFrame:
    """Update and return the weekly counts and new leads, reading new activity files once."""
    counts = get_job_table(spark, output_dir, "monitored_counts")
    new_leads = get_job_table(spark, output_dir, "monitored_new_leads")
    first_sends = get_job_table(
        spark, output_dir, "monitored_first_sends", partition_by="week_ending"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            update_weekly_counts(counts, rules, batch, batch_id)
            update_new_leads(first_sends, new_leads, rules, batch, batch_id)

    run_stream(ACTIVITIES.for_reports().stream(spark, data_dir), process_batch, counts)
    return union_by_name(counts.read(), new_leads.read())


def _refresh_countable_actions(
    spark: SparkSession, data_dir: str, output_dir: str, run_date: date
) -> DataFrame:
    """Ingest new action files and return the week's messages and responses as of `run_date`.

    Actions are stored for all sequences because a sequence's account may only be known later.
    """
    actions_table = get_job_table(
        spark, output_dir, "monitored_actions", partition_by="updated_date"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        countable = batch.filter(
            is_in_snapshot_week() & (is_direct_message() | is_response())
        )
        append_rows(actions_table, countable.drop("created_at"), batch_id)

    run_stream(
        ACTIONS.for_reports().stream(spark, data_dir), process_batch, actions_table
    )
    return actions_table.read([run_date])
