"""A persistent log of the reports from each day's scheduled runs, used to resume after a restart.

The daily report runs every five minutes during the first hour of the UTC day. Each run includes
only activities loaded by its scheduled time, so its metrics do not depend on when it executes.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import (
    week_end,
    sunday_of,
    is_on_or_before,
    timestamp_ntz_literal,
)
from reachtally.functions.outreach import is_tracked, count_by_type
from reachtally.operators.campaign_numbers import filter_to_run_weeks
from reachtally.operators.first_sends import filter_valid_sends, first_is_tracked
from reachtally.operators.joins import lookup_join
from reachtally.operators.snapshots import compute_x_metrics
from reachtally.operators.tally import sum_by_key, explode_literals, build_key_spine
from reachtally.plans.defaults import DAILY_RUN_DATE
from reachtally.plans.reports.numbers import DEFAULT_TABLES, ReportSources, ReportTables
from reachtally.rules import CAMPAIGN_METRICS, DEFAULT_RULES, X_METRICS, Rules
from reachtally.sources.stored_table import StoredTable
from reachtally.sources.tables import ACTIVITIES
from reachtally.sources.workspace import materialise, resolve_output_dir

RUN_TIMES = tuple(time(0, minute) for minute in range(0, 60, 5))

_ACTIVITY_LOG = ACTIVITIES.for_reports("loaded_at")


def get_candidate_lead_sends(activities: DataFrame, run_date: date) -> DataFrame:
    """Return the sends to addresses that could count as new leads in any run on `run_date`.

    Addresses known by the day's first run to have been emailed in an earlier week are excluded.
    This is the only full history scan that the day's runs require.
    """
    sends = filter_valid_sends(_ACTIVITY_LOG.check(activities)).filter(
        is_on_or_before("createdat", week_end(run_date))
        & is_on_or_before("loaded_at", run_date)
    )
    is_loaded = F.col("loaded_at") <= timestamp_ntz_literal(run_date)
    is_prior_send = is_loaded & (
        F.col("createdat") < timestamp_ntz_literal(sunday_of(run_date))
    )
    existing_leads = sends.filter(is_prior_send).select("email").distinct()
    return lookup_join(
        sends.filter(~is_prior_send), existing_leads, ["email"], "left_anti"
    )


def compute_metrics_by_run(
    sources: ReportSources,
    run_date: date,
    run_times: Sequence[time],
    rules: Rules = DEFAULT_RULES,
    sends: DataFrame | None = None,
) -> DataFrame:
    """Return one row per `run_at` with the seven metrics as of that run.

    Additional runs require no extra scans. Pass `sends` to reuse the result of
    `get_candidate_lead_sends` for the run date.
    """
    run_timestamps = _run_timestamps(run_date, run_times)
    sends = (
        get_candidate_lead_sends(sources.activities, run_date)
        if sends is None
        else sends
    )
    loaded_activities = _ACTIVITY_LOG.check(sources.activities).filter(
        F.col("loaded_at") <= run_timestamps[-1]
    )
    x_metrics = compute_x_metrics(sources.actions, sources.sequences, [run_date], rules)
    metrics = sum_by_key(
        ["run_at"],
        build_key_spine(sources.spark, run_at=run_timestamps),
        _count_activities_by_run(
            filter_to_run_weeks(loaded_activities, [run_date]), run_timestamps, rules
        ),
        _count_new_leads_by_run(sends, run_timestamps, sunday_of(run_date), rules),
        x_metrics.select(explode_literals(run_timestamps).alias("run_at"), *X_METRICS),
    )
    return metrics.select("run_at", *CAMPAIGN_METRICS, *X_METRICS)


class RunLog:
    """The table of completed runs at `path`, with one row per `run_at`, partitioned by run date."""

    def __init__(
        self, sources: ReportSources, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._sources = sources
        self._rules = rules
        self._table = StoredTable(sources.spark, path, partition_by="run_date")
        self._sends = cache(
            lambda day: materialise(get_candidate_lead_sends(sources.activities, day))
        )

    def pending(self, run_date: date, until: time = time.max) -> list[time]:
        """Return the scheduled run times up to `until` not yet recorded for `run_date`."""
        rows = (
            self.read(run_date).select("run_at").collect()
            if self._table.version
            else []
        )
        completed = {row.run_at.time() for row in rows}
        return [
            run_time
            for run_time in RUN_TIMES
            if run_time <= until and run_time not in completed
        ]

    def record(self, run_date: date, run_times: Sequence[time]) -> None:
        """Compute the reports for the given runs and upsert them by `run_at` in a single commit."""
        sends = self._sends(run_date)
        reports = compute_metrics_by_run(
            self._sources, run_date, run_times, self._rules, sends
        )
        if self._table.version:
            is_rerun = F.col("run_at").isin(_run_timestamps(run_date, run_times))
            reports = reports.unionByName(self.read(run_date).filter(~is_rerun))
        self._table.replace_partitions(
            reports.withColumn("run_date", F.lit(run_date)), [run_date]
        )

    def read(self, run_date: date) -> DataFrame:
        """Read the stored reports for `run_date`."""
        return self._table.read([run_date]).drop("run_date")


def monitoring_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    until: time = RUN_TIMES[-1],
    runs_per_commit: int = 6,
    output_dir: str | None = None,
    tables: ReportTables = DEFAULT_TABLES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resume a day's scheduled runs from the last commit and return their stored reports.

    Runs up to `until` are processed in batches, each with shared scans and a single commit. Every
    batch reads its starting point from the table, as a restart does, so an interruption loses at
    most one batch of work.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/report_runs"
    run_log = RunLog(ReportSources.read(spark, data_dir, tables), path, rules)
    while pending := run_log.pending(run_date, until):
        run_log.record(run_date, pending[:runs_per_commit])
    return run_log.read(run_date)


def _run_timestamps(run_date: date, run_times: Sequence[time]) -> list[Column]:
    return [
        timestamp_ntz_literal(datetime.combine(run_date, run_time))
        for run_time in sorted(set(run_times))
    ]


def _count_activities_by_run(
    week_activities: DataFrame, run_timestamps: Sequence[Column], rules: Rules
) -> DataFrame:
    """Count tracked activities per load, with one row for each run at or after the load time.

    Loads before the first run are aggregated into a single group.
    """
    return (
        week_activities.filter(is_tracked(rules))
        .groupBy(F.greatest("loaded_at", run_timestamps[0]).alias("loaded_at"))
        .agg(*count_by_type())
        .withColumn("run_at", explode_literals(run_timestamps))
        .filter(F.col("loaded_at") <= F.col("run_at"))
        .drop("loaded_at")
    )


def _count_new_leads_by_run(
    sends: DataFrame, run_timestamps: Sequence[Column], week_start: date, rules: Rules
) -> DataFrame:
    """Count the new leads as of each run.

    First sends are recomputed per run because a late-arriving send can disqualify a new lead.
    """

    def run_at_if_new_lead(run_at: Column) -> Column:
        sent_at = F.when(F.col("loaded_at") <= run_at, F.col("createdat"))
        in_week = F.min(sent_at) >= timestamp_ntz_literal(week_start)
        return F.when(in_week & first_is_tracked(sent_at, F.col("tracked")), run_at)

    return (
        filter_valid_sends(sends)
        .withColumn("tracked", is_tracked(rules))
        .groupBy("email")
        .agg(F.array(*map(run_at_if_new_lead, run_timestamps)).alias("runs"))
        .select(F.explode("runs").alias("run_at"))
        .dropna()
        .groupBy("run_at")
        .agg(F.count("*").alias("new_leads"))
    )
