"""Ingest the campaign tool's raw feed and merge it into the activity log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.operators.joins import lookup_join
from reachtally.operators.load_marks import LoadMark
from reachtally.operators.tally import union_by_name
from reachtally.operators.upsert import upsert
from reachtally.sources.deliveries import (
    is_accepted,
    get_latest_deliveries,
    parse_deliveries,
    get_rejected_deliveries,
)
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIVITIES, DELIVERIES, with_partition_dates
from reachtally.sources.workspace import cached, materialise, resolve_output_dir

_OUTPUT_COLUMNS = ("activity_id", "createdat", "type", "email", "campaignname")


def ingest_deliveries(
    deliveries: DataFrame, accepted: StoredTable, quarantine: StoredTable
) -> None:
    """Append valid deliveries to `accepted` as typed rows, and invalid ones to `quarantine` as is.

    New deliveries are identified by ID alone and only those are parsed, so rerunning or resuming
    a load is idempotent. A retried delivery has its own ID and is kept.
    """
    if existing := [table.read() for table in (accepted, quarantine) if table.version]:
        new_ids = deliveries.select("delivery_id").join(
            union_by_name(*existing), "delivery_id", "left_anti"
        )
        deliveries = deliveries.join(materialise(new_ids), "delivery_id", "left_semi")
    with cached(parse_deliveries(deliveries)) as parsed:
        accepted.append(parsed.filter(is_accepted()).drop("payload"))
        quarantine.append(get_rejected_deliveries(parsed))


def copy_activities(table: StoredTable, activities: DataFrame) -> None:
    """Initialise the merged table from the activity log, or append any missing loads.

    Rows loaded after their activity was delivered are skipped, as the delivery supersedes them.
    """
    source_rows = with_partition_dates(activities).withColumn("origin", F.lit("kept"))
    if not table.notes:
        table.replace(source_rows)
        table.note(mark=list(LoadMark.of(activities)))
        return
    watermark = LoadMark(*table.notes["mark"])
    new_watermark = LoadMark.of(watermark.onwards(activities))
    if new_watermark > watermark:
        existing = table.read()
        is_copy = F.col("origin") == "kept"
        missing = watermark.onwards(source_rows).exceptAll(
            watermark.onwards(existing).filter(is_copy)
        )
        table.append(
            missing.join(existing.filter(~is_copy), "activity_id", "left_anti")
        )
        table.note(mark=list(new_watermark))


def merge_deliveries(table: StoredTable, deliveries: DataFrame) -> None:
    """Upsert the output of `get_latest_deliveries` by activity ID in a single commit.

    Each delivery replaces all existing rows with its ID. Its `origin` is `updated` if any matched
    and `inserted` otherwise. Deliveries already stored as `updated` with the same values are
    skipped, so only changed weekly partitions are rewritten. Rows copied from the log are matched
    on ID only.
    """
    existing = table.read()
    already_updated = existing.filter(F.col("origin") == "updated")
    is_unchanged = [
        deliveries[name].eqNullSafe(already_updated[name])
        for name in ACTIVITIES.columns
    ]
    changed = materialise(
        with_partition_dates(
            deliveries.join(already_updated, is_unchanged, "left_anti")
        )
    )
    # Deduplicate before the join: duplicates compress so well that Spark would miss hot-key skew.
    existing_ids = existing.select("activity_id", "week_ending").distinct()
    replaced = materialise(
        lookup_join(existing_ids, changed, ["activity_id"], "left_semi")
    )
    matched_ids = replaced.groupBy("activity_id").agg(F.lit("updated").alias("origin"))
    upserts = changed.join(matched_ids, "activity_id", "left").fillna(
        {"origin": "inserted"}
    )
    upsert(table, upserts, ["activity_id"], replaced)


def get_delivery_tables(
    spark: SparkSession, output_dir: str
) -> tuple[StoredTable, StoredTable]:
    """Return the accepted and quarantined delivery tables in `output_dir`."""
    accepted = get_job_table(spark, output_dir, "accepted_deliveries")
    return accepted, get_job_table(spark, output_dir, "quarantined_deliveries")


def get_merged_table(spark: SparkSession, output_dir: str | None) -> StoredTable:
    """Return the table in `output_dir` that holds the activity log merged with the feed."""
    return get_job_table(
        spark, output_dir, "merged_activities", partition_by="week_ending"
    )


def delivery_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw feed into typed rows and quarantine invalid deliveries with a reason."""
    accepted, quarantine = get_delivery_tables(
        spark, resolve_output_dir(spark, output_dir)
    )
    ingest_deliveries(DELIVERIES.read(spark, data_dir), accepted, quarantine)
    return union_by_name(accepted.read(), quarantine.read()).select(
        "delivery_id", "verdict", *_OUTPUT_COLUMNS
    )


def delivery_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the log, so new and amended events are counted once."""
    table = get_merged_table(spark, output_dir)
    copy_activities(table, ACTIVITIES.read(spark, data_dir))
    merge_deliveries(table, get_latest_deliveries(DELIVERIES.read(spark, data_dir)))
    return table.read().select(*_OUTPUT_COLUMNS, "origin")
