"""Parsing of the campaign tool's raw feed into typed activity rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachtally.functions.strict_json import (
    as_integer,
    as_text,
    as_wall_clock,
    is_valid_json_object,
    get_json_field,
    parse_with_sentinel,
)
from reachtally.sources.tables import ACTIVITIES

ACCEPTED = "ok"

# Maps each JSON payload field to its activity column and the parser for its expected type.
PAYLOAD_SCHEMA = {
    "id": ("activity_id", as_integer),
    "createdAt": ("createdat", as_wall_clock),
    "type": ("type", as_text),
    "email": ("email", as_text),
    "campaignName": ("campaignname", as_text),
    "leadId": ("leadid", as_integer),
    "sequenceStep": ("sequencestep", as_integer),
    "detail": ("detail", as_text),
}


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse batch or streaming deliveries into activity columns and a validation `verdict`.

    The verdict is the first match among `bad_json` (not exactly one JSON object), `bad_id` (no
    64-bit integer id), `bad_time` (no parseable createdAt) and `ok`. Activity columns are populated
    only for `ok` rows, and the raw payload is retained only for rejected rows. Malformed payloads
    never raise an error.
    """
    payload = F.col("payload")
    parsed_json = F.col("sealed")
    columns = [column for column, _ in PAYLOAD_SCHEMA.values()]
    # Use explode so the JSON is parsed only once; a filter on a plain alias would parse it again.
    typed_df = deliveries.withColumn(
        "sealed", F.explode(F.array(parse_with_sentinel(payload)))
    ).withColumns(
        {
            column: parser(get_json_field(parsed_json, field)).try_cast(
                ACTIVITIES.columns[column]
            )
            for field, (column, parser) in PAYLOAD_SCHEMA.items()
        }
    )
    verdict = (
        F.when(~is_valid_json_object(payload, parsed_json), "bad_json")
        .when(F.col("activity_id").isNull(), "bad_id")
        .when(F.col("createdat").isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    return typed_df.withColumn("verdict", verdict).select(
        "delivery_id",
        "received_at",
        *(F.when(is_accepted(), F.col(column)).alias(column) for column in columns),
        F.when(~is_accepted(), payload).alias("payload"),
        "verdict",
    )


def is_accepted() -> Column:
    """Return a predicate matching parsed deliveries that passed validation."""
    return F.col("verdict") == ACCEPTED


def get_rejected_deliveries(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected deliveries to quarantine, with their raw payload and verdict."""
    return parsed_df.filter(~is_accepted()).select(
        "delivery_id", "received_at", "verdict", "payload"
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each activity, with `received_at` as `loaded_at`."""
    return get_latest_accepted(parse_deliveries(deliveries))


def get_latest_accepted(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate already parsed deliveries, as described in `get_latest_deliveries`."""
    value_columns = [
        name for name in ACTIVITIES.columns if name not in ("activity_id", "loaded_at")
    ]
    latest = F.max(
        F.struct(F.col("received_at").alias("loaded_at"), "delivery_id", *value_columns)
    )
    return (
        parsed_df.filter(is_accepted())
        .groupBy("activity_id")
        .agg(latest.alias("latest"))
        .select("activity_id", "latest.*")
        .select(*ACTIVITIES.columns)
    )
