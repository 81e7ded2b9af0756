"""Land partitioned copies of the three source tables so that reports can prune partitions.

The copies keep their source table names, so other batch jobs can use the output directory as their
`data_dir`. Activities also get a `load_date` column, which incremental jobs use to skip old loads.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import timestamp_ntz_literal
from reachtally.operators.tally import union_by_name
from reachtally.plans.defaults import INCREMENT_START
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import (
    ACTIONS,
    ACTIVITIES,
    SEQUENCES,
    SourceTable,
    with_partition_dates,
)
from reachtally.sources.workspace import resolve_output_dir


@dataclass(frozen=True)
class LandingConfig:
    """Landing settings for a source: its ID, partition date and arrival time columns."""

    source: SourceTable
    id_column: str
    partition_by: str
    arrival: str

    def arrived_since(self, start: datetime) -> Column:
        """Return a predicate for rows whose arrival time is null, or at or after `start`."""
        arrival_time = F.col(self.arrival)
        return arrival_time.isNull() | (arrival_time >= timestamp_ntz_literal(start))

    def load(self, table: StoredTable, source_df: DataFrame, start: datetime) -> None:
        """Incrementally load the source rows that arrived since `start`.

        A new table is first backfilled with the earlier rows. If the previous load had an earlier
        start, that start is used instead. Only missing rows are appended, preserving source
        duplicates, so the load is safe to interrupt or rerun and writes only to partitions with
        new rows.
        """
        if table.notes:
            in_increment = self.arrived_since(
                min(start, datetime.fromisoformat(table.notes["start"]))
            )
            table.append(
                source_df.filter(in_increment).exceptAll(
                    table.read().filter(in_increment)
                )
            )
            table.note(start=start.isoformat())
        else:
            table.replace(source_df.filter(~self.arrived_since(start)))
            table.note(start=start.isoformat())
            table.append(source_df.filter(self.arrived_since(start)))

    def describe(self, table: StoredTable, start: datetime) -> DataFrame:
        """Count total rows, rows that arrived since `start` and distinct IDs per partition."""
        return (
            table.read()
            .groupBy(F.col(self.partition_by).alias("partition_date"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(self.arrived_since(start)).alias("added_rows"),
                F.count_distinct(self.id_column).alias("distinct_ids"),
            )
            .select(F.lit(self.source.name).alias("table_name"), "*")
        )


LANDING_CONFIGS = (
    LandingConfig(ACTIVITIES, "activity_id", "week_ending", "loaded_at"),
    LandingConfig(ACTIONS, "action_id", "updated_date", "updated_date"),
    LandingConfig(SEQUENCES, "uuid", "updated_date", "updated_date"),
)


def source_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    increment_start: datetime = INCREMENT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the sources into tables partitioned by week or snapshot date, and compact small files.

    Returns row counts per partition, including how many rows arrived since `increment_start`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    source_dfs = [config.source.read(spark, data_dir) for config in LANDING_CONFIGS]
    partition_stats = []
    for config, source_df in zip(LANDING_CONFIGS, source_dfs):
        table = get_job_table(
            spark, output_dir, config.source.name, config.partition_by
        )
        landing_df = (
            with_partition_dates(source_df)
            if config.source is ACTIVITIES
            else source_df
        )
        config.load(table, landing_df, increment_start)
        table.merge_small_files()
        partition_stats.append(config.describe(table, increment_start))
    return union_by_name(*partition_stats)
