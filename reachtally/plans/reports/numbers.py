"""The seven report metrics for any set of run dates, computed in a single query plan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import week_ending
from reachtally.operators.campaign_numbers import compute_run_week_metrics
from reachtally.operators.snapshots import compute_x_metrics
from reachtally.operators.tally import sum_by_key, explode_literals, build_key_spine
from reachtally.rules import CAMPAIGN_METRICS, DEFAULT_RULES, Rules
from reachtally.sources.tables import ACTIONS, ACTIVITIES, SEQUENCES, open_table


@dataclass(frozen=True)
class ReportTables:
    """Source table names for a report job, in any form that `open_table` accepts.

    If `convert` is set, mismatched columns are cast to their declared types, such as timestamps
    stored as strings or epoch values. Rows with unparseable timestamps are then excluded from all
    weeks.
    """

    activities: str = ACTIVITIES.name
    actions: str = ACTIONS.name
    sequences: str = SEQUENCES.name
    convert: bool = False


DEFAULT_TABLES = ReportTables()


class ReportSources:
    """The three report input tables, read from files, a catalog or any other Spark source.

    If email addresses were erased from the activity log, leads are identified by `lead_token`.

    Raises:
        SchemaError: if a required column is missing or has the wrong type.
    """

    def __init__(
        self, activities: DataFrame, actions: DataFrame, sequences: DataFrame
    ) -> None:
        ACTIVITIES.for_reports().check(activities)
        ACTIONS.for_reports().check(actions)
        SEQUENCES.for_reports().check(sequences)
        if "lead_token" in activities.columns:
            activities = activities.withColumn("email", F.col("lead_token"))
        self.spark = activities.sparkSession
        self.activities = activities
        self.actions = actions
        self.sequences = sequences

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, tables: ReportTables = DEFAULT_TABLES
    ) -> "ReportSources":
        """Read the given tables, defaulting to the three source tables in `data_dir`."""
        names = (tables.activities, tables.actions, tables.sequences)
        dfs = [open_table(spark, data_dir, name) for name in names]
        if tables.convert:
            table_specs = (ACTIVITIES, ACTIONS, SEQUENCES)
            dfs = [spec.convert(df) for spec, df in zip(table_specs, dfs)]
        return cls(*dfs)


def compute_report_metrics(
    sources: ReportSources,
    run_dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
    first_sends_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per `run_date` with the seven metrics for its week, defaulting to 0.

    Campaign metrics cover the full Sunday-to-Saturday week, including days after the run date.
    X metrics come from the run date's snapshots. Additional dates require no extra scans. Pass
    `first_sends_df` to reuse stored first sends.
    """
    weekly_metrics = compute_run_week_metrics(
        sources.activities, run_dates, rules, first_sends_df
    )
    x_metrics = compute_x_metrics(sources.actions, sources.sequences, run_dates, rules)
    return join_metrics_by_run_date(weekly_metrics, x_metrics, run_dates)


def join_metrics_by_run_date(
    weekly_metrics: DataFrame, x_metrics: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Combine campaign metrics (keyed by `week_ending`) and X metrics into one row per run date."""
    run_dates = sorted(set(run_dates))
    campaign_metrics = (
        weekly_metrics.withColumn("run_date", explode_literals(run_dates))
        .filter(week_ending("run_date") == F.col("week_ending"))
        .select("run_date", *CAMPAIGN_METRICS)
    )
    return sum_by_key(
        ["run_date"],
        build_key_spine(weekly_metrics.sparkSession, run_date=run_dates),
        campaign_metrics,
        x_metrics.filter(F.col("run_date").isin(run_dates)),
    )
