"""Convert an activity log's string or numeric times into timestamps that reports can read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachtally.functions.dates import week_ending
from reachtally.functions.raw_times import parse_timestamp
from reachtally.operators.tally import union_by_name
from reachtally.sources.stored_table import get_job_table
from reachtally.sources.workspace import materialise, resolve_output_dir


def validate_timestamps(activities: DataFrame) -> DataFrame:
    """Parse `createdat` as a timestamp, keep the original value in `raw_time` and add a `verdict`.

    The verdict is `ok`, `missing` for nulls, or `bad_time` if `parse_timestamp` cannot parse it.
    """
    raw_time = F.col("raw_time")
    parsed_time = F.col("createdat")
    verdict = (
        F.when(raw_time.isNull(), "missing")
        .when(parsed_time.isNull(), "bad_time")
        .otherwise("ok")
    )
    return (
        activities.withColumn("raw_time", F.col("createdat").cast("string"))
        .withColumn("createdat", parse_timestamp(raw_time))
        .withColumn("verdict", verdict)
    )


def convert_activity_log(
    activities: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Store the rows with readable times as `converted_activities`, and quarantine the others.

    No time stops the job. The quarantine, `unreadable_activities`, is replaced first, so a stopped
    run never leaves a new table without it. Returns the rows of both.
    """
    spark = activities.sparkSession
    output_dir = resolve_output_dir(spark, output_dir)
    converted = get_job_table(
        spark, output_dir, "converted_activities", partition_by="week_ending"
    )
    quarantine = get_job_table(spark, output_dir, "unreadable_activities")
    validated = materialise(validate_timestamps(activities))
    is_valid = F.col("verdict") == "ok"
    quarantine.replace(validated.filter(~is_valid))
    converted.replace(
        validated.filter(is_valid).withColumn("week_ending", week_ending("createdat"))
    )
    return union_by_name(converted.read(), quarantine.read()).select(*validated.columns)
