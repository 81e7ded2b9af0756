"""Quality checks for the daily snapshots, where missing data silently zeroes the X metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import DAY, date_range
from reachtally.functions.outreach import all_not_null
from reachtally.operators.joins import lookup_join
from reachtally.operators.snapshots import SEQUENCE_KEY, select_sequence_keys
from reachtally.operators.tally import sum_by_key, build_key_spine
from reachtally.plans.defaults import FIRST_RUN_DATE, LATEST_RUN_DATE
from reachtally.sources.tables import ACTIONS, SEQUENCES
from reachtally.sources.workspace import materialise

# A snapshot is flagged `short` if more than 1/N of the previous day's actions are missing.
LOSS_TOLERANCE_DIVISOR = 10


def assess_snapshots(
    actions: DataFrame, sequences: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return snapshot counts and `state` for each `run_date` from `first_date` through `last_date`.

    In order of precedence, the state is `missing` (either table has no rows), `short` (too many of
    the previous day's actions are missing), `repeated` (duplicate action ids) or `ok`.
    """
    updated_date = F.col("updated_date")
    snapshot_dates = F.col("seen_on")

    def count_rows_by_date(df: DataFrame, count_column: str) -> DataFrame:
        rows_in_range = df.filter(updated_date.between(first_date, last_date))
        return rows_in_range.groupBy(updated_date.alias("run_date")).agg(
            F.count("*").alias(count_column)
        )

    next_day = F.date_add(updated_date, 1)
    id_counts = materialise(
        actions.filter(updated_date.between(first_date - DAY, last_date))
        .groupBy("action_id")
        .agg(F.collect_set(updated_date).alias("seen_on"))
        .select(snapshot_dates, F.explode(snapshot_dates).alias("updated_date"))
        .groupBy(updated_date)
        .agg(
            F.count("*").alias("ids"),
            F.count_if(~F.array_contains(snapshot_dates, next_day)).alias(
                "gone_next_day"
            ),
        )
    )
    snapshot_counts = sum_by_key(
        ["run_date"],
        build_key_spine(
            actions.sparkSession, run_date=date_range(first_date, last_date)
        ),
        count_rows_by_date(sequences, "sequence_rows"),
        count_rows_by_date(actions, "action_rows"),
        id_counts.select(updated_date, "ids").toDF("run_date", "action_ids"),
        id_counts.select(next_day, "gone_next_day", "ids").toDF(
            "run_date", "lost_ids", "previous_ids"
        ),
    )
    state = (
        F.when((F.col("sequence_rows") == 0) | (F.col("action_rows") == 0), "missing")
        .when(
            F.col("lost_ids") * LOSS_TOLERANCE_DIVISOR > F.col("previous_ids"), "short"
        )
        .when(F.col("action_rows") > F.col("action_ids"), "repeated")
        .otherwise("ok")
    )
    counts_in_range = snapshot_counts.filter(
        F.col("run_date").between(first_date, last_date)
    )
    return counts_in_range.withColumn("state", state).drop("previous_ids")


def find_orphans(actions: DataFrame, sequences: DataFrame) -> DataFrame:
    """Count actions with no matching sequence in their snapshot, per snapshot and `sequence_id`.

    A null `sequence_id` is always an orphan. `last_seen` is the latest earlier snapshot containing
    the sequence, which distinguishes a deleted sequence from one that never existed.
    """
    sequence_keys = select_sequence_keys(sequences).select(*SEQUENCE_KEY).distinct()
    orphans = (
        lookup_join(
            actions.filter(all_not_null("updated_date")),
            sequence_keys,
            SEQUENCE_KEY,
            "left_anti",
        )
        .groupBy(*SEQUENCE_KEY)
        .agg(
            F.count("*").alias("action_rows"),
            F.count_distinct("lead_id").alias("leads"),
        )
    )
    sequence_dates = sequence_keys.groupBy("sequence_id").agg(
        F.collect_set("updated_date").alias("dates")
    )
    last_seen = F.array_max(F.filter("dates", lambda day: day < F.col("updated_date")))
    return orphans.join(sequence_dates, "sequence_id", "left").select(
        *orphans.columns, last_seen.alias("last_seen")
    )


def snapshot_readiness(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = LATEST_RUN_DATE + DAY,
) -> DataFrame:
    """Check whether the action and sequence snapshots are complete for each run date."""
    actions = ACTIONS.read(spark, data_dir)
    sequences = SEQUENCES.read(spark, data_dir)
    return assess_snapshots(actions, sequences, first_date, last_date)


def orphan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions excluded from reports because their sequence is missing from the snapshot."""
    return find_orphans(ACTIONS.read(spark, data_dir), SEQUENCES.read(spark, data_dir))
