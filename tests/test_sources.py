"""Tests for schema validation, raw feed payload parsing, and the shared working directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reachtally.plans.quality.validation import source_validation
from reachtally.sources.deliveries import get_latest_deliveries, parse_deliveries
from reachtally.sources.tables import ACTIVITIES, DELIVERIES, SEQUENCES, SchemaError
from reachtally.sources.workspace import materialise, shared_folder
from tests.rows import at, delivery
from tests.support import get_data_files, collect_sorted

CREATED_AT_FIELD = '"createdAt": "2024-08-20T09:15:00"'

# Synthetic payloads keyed by expected verdict; most are intentionally invalid.
PAYLOADS = {
    "bad_json": [
        None,
        "",
        "null",
        "7",
        '"text"',
        "<html>502</html>",
        f'[{{"id": 1, {CREATED_AT_FIELD}}}]',
        f'{{"id": 1, {CREATED_AT_FIELD}',
        f'{{"id": 1, {CREATED_AT_FIELD},}}',
        f'{{"id": 1, {CREATED_AT_FIELD}}} x',
        f'{{"id": 1, {CREATED_AT_FIELD}}}}}',
        f'{{"id": 1, {CREATED_AT_FIELD}}}{{"id": 2}}',
        f'{{"id": 1, {CREATED_AT_FIELD}}}, "more": 1',
        f'{{"id": 1, {CREATED_AT_FIELD}}}, 7] x',
        f'{{"id": 1, {CREATED_AT_FIELD}}}, {{"id": 2, {CREATED_AT_FIELD}}}',
        f'{{"id": 1, {CREATED_AT_FIELD}}}]',
        f'{{"id": 01, {CREATED_AT_FIELD}}}',
        f"{{'id': 1, {CREATED_AT_FIELD}}}",
        f"{{id: 1, {CREATED_AT_FIELD}}}",
        f'{{"id": 1, {CREATED_AT_FIELD}, "x": NaN}}',
        f'{{"id": 1, {CREATED_AT_FIELD}, "x": "\\q"}}',
        f'{{"id": 1, {CREATED_AT_FIELD}, "email": "\\q"}}',
        f'{{"id": 1, {CREATED_AT_FIELD}, "x": "raw\ttab"}}',
        f'{{"id": 1, {CREATED_AT_FIELD} /* note */}}',
    ],
    "bad_id": [
        "{}",
        f'{{"ID": 1, {CREATED_AT_FIELD}}}',
        f'{{"meta": {{"id": 1}}, {CREATED_AT_FIELD}}}',
        *(
            f'{{"id": {value}, {CREATED_AT_FIELD}}}'
            for value in (
                "null",
                '"1"',
                "1.0",
                "1.5",
                "1e2",
                "true",
                "[1]",
                2**63,
                -(2**63) - 1,
            )
        ),
    ],
    "bad_time": [
        '{"id": 1}',
        '{"id": 1, "createdat": "2024-08-20T09:15:00"}',
        '{"id": 1, "createdAt": 1724145300}',
        '{"id": 1, "createdAt": ["2024-08-20T09:15:00"]}',
        *(
            f'{{"id": 1, "createdAt": "{timestamp}"}}'
            for timestamp in (
                "2024-08-20",
                "2024-08-20T09:15",
                "2024-8-20T09:15:00",
                "2024-08-20t09:15:00",
                "2024-08-20T09:15:00Z",
                "2024-08-20T09:15:00.",
                "2024-08-20T09:15:00.1234567",
                "2024-08-20T09:15:00\\n",
                " 2024-08-20T09:15:00",
                "2023-02-29T09:15:00",
                "2024-08-20T24:00:00",
                "2024-08-20T23:59:60",
            )
        ),
    ],
    "ok": [
        f' {{ {CREATED_AT_FIELD} ,\n"id" : -0 }}\r\n',
        f'{{"id": {2**63 - 1}, {CREATED_AT_FIELD}}}',
        f'{{"id": {-(2**63)}, {CREATED_AT_FIELD}}}',
        f'{{"\\u0069d": 1, {CREATED_AT_FIELD}, "meta": {{"id": "hook", "tags": [1e999]}}}}',
        f'{{"id": 1, {CREATED_AT_FIELD}, "": {{}}, "big": {"9" * 60}, "small": 1e-400}}',
        f'{{"id": 1, {CREATED_AT_FIELD}, "leadId": "x", "sequenceStep": {2**40}}}',
        '{"id": 1, "createdAt": "2024-02-29 00:00:00.5"}',
    ],
}


def test_payloads_get_first_matching_verdict(spark, tables):
    cases = [
        (delivery(payload), verdict)
        for verdict, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    parsed = parse_deliveries(
        DELIVERIES.read(spark, tables(deliveries=[row for row, _ in cases]))
    )
    parsed_by_id = {row["delivery_id"]: row for row in parsed.toArrow().to_pylist()}
    for input_row, verdict in cases:
        row = parsed_by_id[input_row["delivery_id"]]
        assert row["verdict"] == verdict, input_row["payload"]
        if verdict != "ok":
            assert row["payload"] == input_row["payload"]
            assert row["activity_id"] is None and row["createdat"] is None


def test_string_fields_preserve_json_strings_and_are_null_for_other_types(
    spark, tables
):
    campaign_name = ' Web3 "😀" \\ é\n' + "x" * 50_000
    base_payload = {
        "id": 7,
        "createdAt": "2024-03-31 02:30:00.25",
        "campaignName": campaign_name,
    }
    feed = [delivery(base_payload | {"type": 5, "email": {"to": "a@x"}})]
    parsed = parse_deliveries(DELIVERIES.read(spark, tables(deliveries=feed)))
    assert collect_sorted(parsed.select("activity_id", *ACTIVITIES.report_columns)) == [
        (7, at("2024-03-31 02:30:00.25"), None, None, campaign_name)
    ]


def test_keeps_latest_valid_delivery_per_activity(spark, tables):
    base_payload = {"id": 7, "createdAt": "2024-08-20 09:00:00"}
    feed = [
        delivery(base_payload | {"type": "tied", "email": "a@x"}, "2024-08-21"),
        delivery(base_payload | {"type": "last"}, "2024-08-21"),
        delivery(base_payload | {"type": "older"}, "2024-08-20"),
        delivery({"id": 7, "type": "unusable"}, "2024-08-22"),
    ]
    latest = get_latest_deliveries(DELIVERIES.read(spark, tables(deliveries=feed)))
    assert collect_sorted(latest.select("type", "email")) == [("last", None)]


def test_schema_check_matches_columns_case_insensitively(spark):
    df = spark.createDataFrame(
        [], "x int, UUID string, Twitter_OAuth_Id long, updated_date date"
    )
    assert SEQUENCES.for_reports().check(df).columns == list(SEQUENCES.report_columns)


def test_schema_check_reports_all_missing_or_mistyped_columns(spark):
    df = spark.createDataFrame([], "uuid string, twitter_oauth_id string")
    with pytest.raises(SchemaError) as exc_info:
        SEQUENCES.for_reports().check(df)
    assert str(exc_info.value) == (
        "outreach_sequences.twitter_oauth_id is string, expected bigint; "
        "outreach_sequences.updated_date is missing"
    )


@pytest.mark.parametrize("read", [source_validation, ACTIVITIES.stream])
def test_missing_column_raises_schema_error(spark, empty_dir, output_dir, read):
    ACTIVITIES.read(spark, empty_dir).drop("email").write.parquet(
        ACTIVITIES.path(output_dir)
    )
    with pytest.raises(SchemaError, match="campaign_activities.email is missing"):
        read(spark, output_dir)


def test_materialise_writes_to_shared_folder(spark):
    materialised = materialise(spark.range(3).withColumn("drawn", F.uuid()))
    assert collect_sorted(materialised) == collect_sorted(materialised.select("*"))
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert get_data_files(materialised) and all(
        shared_dir in path for path in get_data_files(materialised)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
