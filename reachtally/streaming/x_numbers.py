"""The two X metrics for each daily snapshot, updated incrementally as its actions arrive.

A snapshot is complete after a few batches and never changes again. Its leads are therefore stored
in a table partitioned by date, and each batch reads only the leads and sequences for its own dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.operators.snapshots import (
    count_lead_flags,
    is_in_snapshot_week,
    compute_lead_flags,
    filter_to_selected_accounts,
)
from reachtally.rules import DEFAULT_RULES, X_METRICS, Rules
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIONS, DEFAULT_BATCH_BYTES, SEQUENCES
from reachtally.sources.workspace import resolve_output_dir
from reachtally.streaming.running import run_stream


def update_x_metrics(
    leads: StoredTable,
    metrics: StoredTable,
    actions: DataFrame,
    sequences: DataFrame,
    rules: Rules,
) -> None:
    """Merge a batch of actions into `leads` and recompute the metrics of the affected snapshots.

    The merge is idempotent, so replaying a batch is safe.
    """
    week_actions = actions.filter(is_in_snapshot_week())
    dates = leads.partitions_of(week_actions)
    date_filter = F.col("updated_date").isin(
        [F.lit(date_str).cast("date") for date_str in dates]
    )
    account_actions = filter_to_selected_accounts(
        week_actions, sequences.filter(date_filter), rules
    )
    merged = (
        leads.together_with(compute_lead_flags(account_actions, "updated_date"), dates)
        .groupBy("updated_date", "lead_id")
        .agg(
            F.bool_or("messaged").alias("messaged"),
            F.bool_or("responded").alias("responded"),
        )
    )
    leads.replace_partitions(merged, dates)
    counts = count_lead_flags(leads.read(dates), "updated_date")
    metrics.replace_partitions(counts.select("updated_date", *X_METRICS), dates)


def stream_x_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a table of each snapshot's exact X metrics as its actions arrive.

    Sequences are reloaded for every batch and must arrive before the same day's actions.
    `stream_monitoring` has no such ordering requirement.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    leads = get_job_table(spark, output_dir, "x_leads", partition_by="updated_date")
    metrics = get_job_table(
        spark, output_dir, "live_x_numbers", partition_by="updated_date"
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        update_x_metrics(leads, metrics, batch, SEQUENCES.read(spark, data_dir), rules)

    actions = ACTIONS.for_reports().stream(spark, data_dir, batch_bytes)
    run_stream(actions, process_batch, metrics, every)
    return metrics.read()
