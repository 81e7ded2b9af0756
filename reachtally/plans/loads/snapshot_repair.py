"""Fill gaps left by missing or incomplete snapshots, which cause the X metrics to undercount.

An action or sequence that is absent on one day but present before and after it cannot have been
deleted. The repaired snapshots keep their source table names so that reports can read them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import date_range
from reachtally.functions.outreach import all_not_null
from reachtally.operators.joins import lookup_join
from reachtally.operators.snapshots import compute_x_metrics
from reachtally.operators.tally import sum_by_key, build_key_spine, union_by_name
from reachtally.plans.defaults import FIRST_RUN_DATE, LATEST_RUN_DATE
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.stored_table import get_job_table
from reachtally.sources.tables import ACTIONS, SEQUENCES
from reachtally.sources.workspace import resolve_output_dir


def forward_fill_snapshots(
    snapshots: DataFrame, key: str, first_date: date, last_date: date
) -> DataFrame:
    """Return the snapshots from `first_date` through `last_date` with gaps forward-filled.

    Each gap is filled with all rows for its key from the latest earlier snapshot containing that
    key. `filled_from` holds that snapshot's date on filled rows and is null otherwise. Rows with a
    null key or date are dropped.
    """
    snapshots = snapshots.filter(all_not_null(key, "updated_date"))
    gap_start = F.greatest(F.date_add("updated_date", 1), F.lit(first_date))
    gap_end = F.least(F.date_sub("next_date", 1), F.lit(last_date))
    gaps = (
        snapshots.groupBy(key)
        .agg(F.sort_array(F.collect_set("updated_date")).alias("dates"))
        .select(key, "dates", F.posexplode("dates").alias("position", "updated_date"))
        .withColumn("next_date", F.get("dates", F.col("position") + 1))
        .filter(all_not_null("next_date") & (gap_start <= gap_end))
        .select(key, "updated_date", F.sequence(gap_start, gap_end).alias("holes"))
    )
    filled = (
        lookup_join(snapshots, gaps, [key, "updated_date"])
        .withColumnRenamed("updated_date", "filled_from")
        .withColumn("updated_date", F.explode("holes"))
        .drop("holes")
    )
    return union_by_name(
        snapshots.filter(F.col("updated_date").between(first_date, last_date)), filled
    )


def snapshot_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = LATEST_RUN_DATE,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write forward-filled snapshots for the date range and restate their X metrics.

    Returns the number of filled IDs and the reported and repaired metrics for each run date.
    """
    output_dir, run_dates = resolve_output_dir(spark, output_dir), date_range(
        first_date, last_date
    )
    actions = ACTIONS.read(spark, data_dir)
    sequences = SEQUENCES.read(spark, data_dir)

    def repair_table(table_name: str, snapshots: DataFrame, key: str) -> DataFrame:
        table = get_job_table(
            spark, output_dir, table_name, partition_by="updated_date"
        )
        table.replace_partitions(
            forward_fill_snapshots(snapshots, key, first_date, last_date), run_dates
        )
        return table.read(run_dates)

    repaired_actions = repair_table(ACTIONS.name, actions, "action_id")
    repaired_sequences = repair_table(SEQUENCES.name, sequences, "uuid")
    reported_metrics = compute_x_metrics(actions, sequences, run_dates, rules)
    return sum_by_key(
        ["run_date"],
        build_key_spine(spark, run_date=run_dates),
        _count_filled_ids(repaired_actions, "action_id").toDF(
            "run_date", "actions_filled"
        ),
        _count_filled_ids(repaired_sequences, "uuid").toDF(
            "run_date", "sequences_filled"
        ),
        reported_metrics.toDF("run_date", "reported_x_dms", "reported_x_responses"),
        compute_x_metrics(repaired_actions, repaired_sequences, run_dates, rules),
    )


def _count_filled_ids(repaired: DataFrame, key: str) -> DataFrame:
    return (
        repaired.filter(all_not_null("filled_from"))
        .groupBy("updated_date")
        .agg(F.count_distinct(key))
    )
