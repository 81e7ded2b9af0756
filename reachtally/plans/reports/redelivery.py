"""Delivery of a day's reports, retried every five minutes while the destination is unavailable.

Delivery is at-least-once. An attempt is recorded only after its outcome is known, so if the job
stops between posting and recording, the message is posted again on restart.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import timestamp_ntz_literal
from reachtally.plans.defaults import WEEKLY_RUN_DATE
from reachtally.plans.reports.messages import REPORTS
from reachtally.plans.reports.numbers import DEFAULT_TABLES, ReportSources, ReportTables
from reachtally.plans.reports.run_log import RUN_TIMES, compute_metrics_by_run
from reachtally.rules import CAMPAIGN_METRICS, DEFAULT_RULES, X_METRICS, Rules
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.workspace import materialise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Post:
    """The full message for a `report` as of `run_at`."""

    report: str
    run_at: datetime
    text: str


Destination = Callable[[Post], None]


def log_post(post: Post) -> None:
    """Write the post to the application log. This is the default destination."""
    log.info("%s", post.text)


def report_redelivery(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = WEEKLY_RUN_DATE,
    until: time = RUN_TIMES[-1],
    output_dir: str | None = None,
    x_owner: str | None = None,
    tables: ReportTables = DEFAULT_TABLES,
    rules: Rules = DEFAULT_RULES,
    destination: Destination = log_post,
) -> DataFrame:
    """Post each due report, retrying failed deliveries at each scheduled run up to `until`.

    A delivery succeeds if `destination` returns and fails if it raises. Failures are logged and do
    not block other reports. Later calls resume after the recorded attempts. Returns all attempts
    for the run date.
    """
    attempts = get_job_table(
        spark, output_dir, "report_attempts", partition_by="run_date"
    )
    last_attempt_times = _get_last_attempt_times(attempts, run_date)
    pending_posts = [
        (run_time, report)
        for run_time in RUN_TIMES
        for report in REPORTS
        if run_time <= until and report.is_due(run_date)
        if report.name not in last_attempt_times
        or run_time > last_attempt_times[report.name]
    ]
    if not pending_posts:
        return attempts.read([run_date]).drop("run_date")

    sources = ReportSources.read(spark, data_dir, tables)
    metrics = compute_metrics_by_run(
        sources, run_date, [run_time for run_time, _ in pending_posts], rules
    )
    metrics = materialise(metrics.withColumn("run_date", F.lit(run_date)))
    runs_by_time = {run.run_at.time(): run for run in metrics.collect()}
    delivered = set()
    for run_time, report in pending_posts:
        if report.name in delivered:
            continue
        post = Post(
            report.name,
            runs_by_time[run_time].run_at,
            report.page(runs_by_time[run_time], x_owner),
        )
        if _try_deliver(post, destination):
            delivered.add(report.name)
        attempts.append(_build_attempt_record(post, report.name in delivered, metrics))
    return attempts.read([run_date]).drop("run_date")


def _get_last_attempt_times(attempts: StoredTable, run_date: date) -> dict[str, time]:
    """Map each report attempted on `run_date` to its last attempt time (`time.max` if accepted)."""
    rows = attempts.read([run_date]).collect() if attempts.version else []
    sorted_rows = sorted(rows, key=lambda attempt: attempt.run_at)
    return {
        row.report: time.max if row.accepted else row.run_at.time()
        for row in sorted_rows
    }


def _try_deliver(post: Post, destination: Destination) -> bool:
    try:
        destination(post)
    except Exception:
        log.exception("%s report of %s was not accepted", post.report, post.run_at)
        return False
    return True


def _build_attempt_record(post: Post, accepted: bool, metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("run_at") == timestamp_ntz_literal(post.run_at)).select(
        F.lit(post.report).alias("report"),
        "run_at",
        F.lit(accepted).alias("accepted"),
        *CAMPAIGN_METRICS,
        *X_METRICS,
        "run_date",
    )
