"""Detect ingestion gaps in the activity log, which silently lower the campaign metrics."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import DAY, to_calendar_date, date_range
from reachtally.operators.load_marks import filter_by_load_time
from reachtally.operators.tally import build_key_spine, union_by_name, total
from reachtally.plans.defaults import FIRST_RUN_DATE, LATEST_RUN_DATE
from reachtally.sources.tables import ACTIVITIES

MINUTES_PER_DAY = 24 * 60


def compute_load_gaps(
    activities: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Compute load statistics for each `run_date` from `first_date` through `last_date`.

    Each row covers the UTC day before the run. `loads` counts the minutes in which rows were
    loaded, `longest_gap_minutes` is the longest interval without a load, and `idle_minutes` is the
    trailing gap at the end of the day.
    """
    load_minutes = F.col("minutes")
    minute_of_day = F.hour("loaded_at") * 60 + F.minute("loaded_at")
    rows_per_minute = (
        filter_by_load_time(
            activities,
            *(datetime.combine(day, time()) for day in (first_date - DAY, last_date)),
        )
        .withColumns(
            {
                "run_date": F.date_add(to_calendar_date("loaded_at"), 1),
                "minute": minute_of_day,
            }
        )
        .groupBy("run_date", "minute")
        .count()
    )
    gaps = F.zip_with(
        F.array_prepend(load_minutes, 0),
        F.array_append(load_minutes, MINUTES_PER_DAY),
        lambda start, end: end - start,
    )
    return (
        union_by_name(
            rows_per_minute,
            build_key_spine(
                activities.sparkSession, run_date=date_range(first_date, last_date)
            ),
        )
        .groupBy("run_date")
        .agg(
            total("count").alias("rows"),
            F.sort_array(F.collect_list("minute")).alias("minutes"),
        )
        .select(
            "run_date",
            F.col("rows").alias("rows_loaded"),
            F.size(load_minutes).alias("loads"),
            F.array_max(gaps).alias("longest_gap_minutes"),
            F.element_at(gaps, -1).alias("idle_minutes"),
        )
    )


def load_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = LATEST_RUN_DATE + DAY,
) -> DataFrame:
    """Check the freshness of the activity log at report time for each run date."""
    return compute_load_gaps(ACTIVITIES.read(spark, data_dir), first_date, last_date)
