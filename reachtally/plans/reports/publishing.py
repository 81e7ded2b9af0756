"""Atomic publishing of report messages to the output directory."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row

from reachtally.plans.reports.messages import REPORTS, Report
from reachtally.sources.files import RevisionStore
from reachtally.sources.workspace import materialise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """A published message; `is_new` is true until `on_published` has succeeded for it once."""

    report: str
    run_date: date
    path: str
    text: str
    is_new: bool


OnPublished = Callable[[Publication], None]


def log_publication(message: Publication) -> None:
    """Log the path of the published file. This is the default `on_published` callback."""
    log.info(
        "%s report for %s is at %s", message.report, message.run_date, message.path
    )


class Publisher:
    """Writes messages to `<output_dir>/reports/<report>/<run date>/`.

    `load_metrics` returns the seven metrics by `run_date` and is evaluated once for all messages.
    Writes are idempotent: a rerun adds a new revision only if the message has changed. After
    `on_published` succeeds, an empty `.received` marker file is written for that revision.
    """

    def __init__(
        self,
        load_metrics: Callable[[], DataFrame],
        output_dir: str,
        x_owner: str | None = None,
    ) -> None:
        self._plan = load_metrics
        self._output_dir = output_dir
        self._x_owner = x_owner

    @cached_property
    def numbers(self) -> DataFrame:
        """The report metrics, materialised so that the returned and published values match.

        Failures are not cached, so the next report retries the computation.
        """
        return materialise(self._plan())

    def publish(
        self, report: Report, run_date: date, on_published: OnPublished
    ) -> None:
        """Publish one report and call `on_published`, logging and re-raising any error."""
        try:
            self._hand_over(report, run_date, on_published)
        except Exception:
            log.exception("%s report for %s failed", report.name, run_date)
            raise

    def publish_due(self, run_dates: Sequence[date], on_published: OnPublished) -> None:
        """Publish all reports due on `run_dates`, then raise any failures as an ExceptionGroup."""
        failures = []
        for run_date in sorted(set(run_dates)):
            for report in (report for report in REPORTS if report.is_due(run_date)):
                try:
                    self.publish(report, run_date, on_published)
                except Exception as error:
                    error.add_note(f"{report.name} report for {run_date}")
                    failures.append(error)
        if failures:
            raise ExceptionGroup(
                f"reports failed, the first with: {failures[0]}", failures
            )

    @cached_property
    def _by_run_date(self) -> dict[date, Row]:
        return {row.run_date: row for row in self.numbers.collect()}

    def _hand_over(
        self, report: Report, run_date: date, on_published: OnPublished
    ) -> None:
        text = report.page(self._by_run_date[run_date], self._x_owner)
        report_dir = f"{self._output_dir}/reports/{report.name}/{run_date}"
        message_store = RevisionStore(self.numbers.sparkSession, report_dir)
        marker_store = RevisionStore(self.numbers.sparkSession, report_dir, "received")
        revision, published_text = message_store.latest()
        if text != published_text:
            revision += 1
            message_store.add(revision, text)
        is_new = marker_store.latest()[0] < revision
        on_published(
            Publication(
                report.name, run_date, message_store.path_of(revision), text, is_new
            )
        )
        if is_new:
            marker_store.add(revision, "")
