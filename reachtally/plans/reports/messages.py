"""Message templates for the daily and weekly reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reachtally.functions.dates import week_end, sunday_of
from reachtally.rules import CAMPAIGN_METRICS, X_METRICS


@dataclass(frozen=True)
class Report:
    """The message format and schedule of a report.

    Attributes:
        name: the name of the report and its output directory.
        prefix: the word prepended to every label.
        labels: the label for each metric, in display order.
        weekdays: the days on which the report is due (Monday is 0).
    """

    name: str
    prefix: str
    labels: dict[str, str]
    weekdays: tuple[int, ...] = tuple(range(7))

    def is_due(self, run_date: date) -> bool:
        """Return whether this report is scheduled for `run_date`."""
        return run_date.weekday() in self.weekdays

    def column(self, metric: str) -> str:
        """Return this report's column name for a metric, such as `total_unique_leads`."""
        return f"{self.prefix} {self.labels[metric]}".lower().replace(" ", "_")

    def render(self, metrics: DataFrame) -> DataFrame:
        """Select the seven metrics under this report's column names, plus a formatted `message`."""
        renamed_columns = (
            F.col(metric).alias(self.column(metric)) for metric in self.labels
        )
        message = F.format_string("\n".join(map(self._line, self.labels)), *self.labels)
        return metrics.select(*renamed_columns, message.alias("message"))

    def page(self, metrics: Row, x_owner: str | None = None) -> str:
        """Format the report for one `run_date`: a heading, a campaign section and an X section.

        If `x_owner` is given, the X section heading includes the account owner.
        """

        def format_section(metric_names: Sequence[str]) -> str:
            section_metrics = (
                metric for metric in self.labels if metric in metric_names
            )
            return "\n".join(
                self._line(metric) % metrics[metric] for metric in section_metrics
            )

        run_date = metrics.run_date
        x_heading = f"X ({x_owner})" if x_owner else "X"
        return (
            f"{self.name.capitalize()} outreach report for {run_date} "
            f"(week of {sunday_of(run_date)} to {week_end(run_date)})\n\n"
            f"Campaigns:\n{format_section(CAMPAIGN_METRICS)}\n\n"
            f"{x_heading}:\n{format_section(X_METRICS)}\n"
        )

    def _line(self, metric: str) -> str:
        return f"- {self.prefix} {self.labels[metric]}: %d"


# Report definitions, with labels in display order.
DAILY = Report(
    "daily",
    "Total",
    {
        "emails_sent": "Emails Sent",
        "replies": "Replies",
        "new_leads": "Unique Leads",
        "li_requests_sent": "LI Requests Sent",
        "li_messages_sent": "LI Messages Sent",
        "unique_x_dms": "Unique X DMs",
        "x_responses": "X Responses",
    },
)
WEEKLY = Report(
    "weekly",
    "Weekly",
    {
        "emails_sent": "Emails Sent",
        "new_leads": "New Leads",
        "replies": "Replies",
        "li_requests_sent": "LI Requests Sent",
        "li_messages_sent": "LI Messages Sent",
        "unique_x_dms": "Unique X DMs",
        "x_responses": "X Responses",
    },
    weekdays=(0,),
)
REPORTS = (DAILY, WEEKLY)


def get_due_reports(metrics: DataFrame) -> DataFrame:
    """Return one row of metrics for each `run_date` and each `report` due on that date."""
    due_reports = (
        F.when(F.weekday("run_date").isin(*report.weekdays), report.name)
        for report in REPORTS
    )
    report_name = F.explode(F.array_compact(F.array(*due_reports))).alias("report")
    return metrics.select("run_date", report_name, *CAMPAIGN_METRICS, *X_METRICS)
