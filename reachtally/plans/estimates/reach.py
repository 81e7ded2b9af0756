"""Approximate distinct lead counts using HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import week_ending
from reachtally.functions.outreach import (
    is_direct_message,
    is_response,
    is_tracked,
    all_not_null,
)
from reachtally.operators.first_sends import filter_valid_sends
from reachtally.operators.snapshots import with_accounts
from reachtally.plans.loads.activity_tables import write_week_partitions
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.stored_table import get_job_table
from reachtally.sources.tables import ACTIONS, ACTIVITIES, SEQUENCES

# 2**15 registers: at most 32 KB per sketch, with a standard error of about 0.6%.
SKETCH_BITS = 15


def build_weekly_sketches(
    activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each week's tracked sends with a non-null address and sketch them as `leads`."""
    return (
        filter_valid_sends(activities)
        .filter(is_tracked(rules))
        .groupBy(week_ending("createdat").alias("week_ending"))
        .agg(
            F.count("*").alias("emails_sent"),
            _hll_sketch("email", F.lit(True)).alias("leads"),
        )
    )


def estimate_cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct leads using only the sketches.

    The cumulative union uses an unpartitioned window, which holds one bounded-size row per week.
    """
    cumulative_sketch = F.hll_union_agg("leads").over(Window.orderBy("week_ending"))
    return sketches.select(
        "week_ending",
        "emails_sent",
        F.hll_sketch_estimate("leads").alias("leads_mailed"),
        F.hll_sketch_estimate(cumulative_sketch).alias("leads_to_date"),
    )


def estimate_account_reach(actions: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return each account's snapshot count and estimated all-time messaged and responding leads."""

    def estimate_leads(condition: Column) -> Column:
        return F.hll_sketch_estimate(_hll_sketch("lead_id", condition))

    return (
        with_accounts(actions, sequences)
        .groupBy("twitter_oauth_id")
        .agg(
            F.size(F.collect_set("updated_date")).cast("long").alias("snapshots"),
            estimate_leads(is_direct_message()).alias("leads_messaged"),
            estimate_leads(is_response()).alias("leads_responding"),
        )
    )


def approx_weekly_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Sequence[date] = (),
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write weekly HLL sketches and use them to estimate weekly and cumulative leads mailed.

    If `weeks` is given (any date within each week), only those weeks' activities are reprocessed.
    """
    table = get_job_table(
        spark, output_dir, "weekly_lead_sketches", partition_by="week_ending"
    )
    activities = ACTIVITIES.read(spark, data_dir)
    write_week_partitions(
        table, activities, lambda df: build_weekly_sketches(df, rules), weeks
    )
    return estimate_cumulative_reach(table.read())


def approx_x_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's distinct messaged and responding leads across all snapshots."""
    return estimate_account_reach(
        ACTIONS.read(spark, data_dir), SEQUENCES.read(spark, data_dir)
    )


def _hll_sketch(key: str, condition: Column) -> Column:
    # Hash the key first, because the sketch would otherwise skip empty strings.
    return F.hll_sketch_agg(
        F.when(condition & all_not_null(key), F.xxhash64(key)), SKETCH_BITS
    )
