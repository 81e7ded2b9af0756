"""Daily report built from the activity log merged with the raw feed to include recent events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachtally.plans.defaults import LATEST_RUN_DATE
from reachtally.plans.loads.feed import (
    copy_activities,
    get_delivery_tables,
    ingest_deliveries,
    merge_deliveries,
    get_merged_table,
)
from reachtally.plans.reports.messages import DAILY
from reachtally.plans.reports.numbers import (
    DEFAULT_TABLES,
    ReportSources,
    ReportTables,
    compute_report_metrics,
)
from reachtally.plans.reports.publishing import OnPublished, Publisher, log_publication
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.deliveries import get_latest_accepted
from reachtally.sources.tables import ACTIVITIES, DELIVERIES, open_table
from reachtally.sources.workspace import resolve_output_dir


def feed_to_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LATEST_RUN_DATE,
    output_dir: str | None = None,
    x_owner: str | None = None,
    deliveries: str = DELIVERIES.name,
    tables: ReportTables = DEFAULT_TABLES,
    rules: Rules = DEFAULT_RULES,
    on_published: OnPublished = log_publication,
) -> DataFrame:
    """Merge the feed into a stored copy of the log, and publish the daily report from that copy.

    Invalid deliveries are quarantined, and no delivery is parsed twice. Returns the seven metrics.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def merge_and_compute_metrics() -> DataFrame:
        sources = ReportSources.read(spark, data_dir, tables)
        activities = ACTIVITIES.check(sources.activities)
        feed = DELIVERIES.check(open_table(spark, data_dir, deliveries))
        merged_table = get_merged_table(spark, output_dir)
        accepted_table, quarantine_table = get_delivery_tables(spark, output_dir)
        ingest_deliveries(feed, accepted_table, quarantine_table)
        copy_activities(merged_table, activities)
        merge_deliveries(merged_table, get_latest_accepted(accepted_table.read()))
        merged_sources = ReportSources(
            merged_table.read(), sources.actions, sources.sequences
        )
        return compute_report_metrics(merged_sources, [run_date], rules)

    publisher = Publisher(merge_and_compute_metrics, output_dir, x_owner)
    publisher.publish(DAILY, run_date, on_published)
    return publisher.numbers
