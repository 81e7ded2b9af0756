"""Reconcile the activity log against the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import to_calendar_date
from reachtally.functions.outreach import all_not_null
from reachtally.operators.joins import lookup_join
from reachtally.operators.tally import union_by_name
from reachtally.sources.deliveries import get_latest_deliveries
from reachtally.sources.tables import ACTIVITIES, DELIVERIES
from reachtally.sources.workspace import materialise


def reconcile_deliveries(activities: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count delivered activities by match status and the `received_date` of their latest delivery.

    An activity is `matching` if a log row with its id matches on every report column, `differing`
    if it has log rows but none matches, and otherwise `missing`. The log is filtered to the
    delivered ids before aggregation. The deliveries are materialised first, so that Spark knows
    their size and can broadcast them if they are small enough.
    """
    is_logged = F.col("logged")
    is_match = F.col("agrees")
    report_values = F.struct(*ACTIVITIES.report_columns)
    latest_deliveries = materialise(
        get_latest_deliveries(deliveries).select(
            "activity_id",
            to_calendar_date("loaded_at").alias("received_date"),
            report_values.alias("delivered"),
        )
    )
    comparisons = lookup_join(activities, latest_deliveries, ["activity_id"]).select(
        "activity_id",
        "received_date",
        (report_values == F.col("delivered")).alias("agrees"),
    )
    return (
        union_by_name(comparisons, latest_deliveries.drop("delivered"))
        .groupBy("activity_id", "received_date")
        .agg(
            F.bool_or(all_not_null("agrees")).alias("logged"),
            F.bool_or(is_match).alias("agrees"),
        )
        .groupBy("received_date")
        .agg(
            F.count("*").alias("delivered"),
            F.count_if(is_match).alias("matching"),
            F.count_if(is_logged & ~is_match).alias("differing"),
            F.count_if(~is_logged).alias("missing"),
        )
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered activities per day that are missing or mismatched in the activity log."""
    return reconcile_deliveries(
        ACTIVITIES.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
    )
