"""Tests for source landing, snapshot repair, time conversion, erasure and downstream reports."""

import hmac
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reachtally.plans.loads.erasure import lead_erasure
from reachtally.plans.loads.landing import source_landing
from reachtally.plans.loads.snapshot_repair import snapshot_repair
from reachtally.plans.loads.time_conversion import convert_activity_log
from reachtally.plans.reports.monitoring import daily_report, scheduled_monitoring
from reachtally.plans.reports.numbers import ReportTables
from reachtally.sources.tables import ACTIONS, ACTIVITIES, SEQUENCES, open_table
from tests.rows import (
    make_action,
    make_activity,
    at,
    make_edge_case_rows,
    day,
    sequence,
)
from tests.support import (
    assert_matches_sql,
    get_data_files,
    collect_sorted,
    settings,
    stopped_at,
)

# Dummy secret used only in tests.
SECRET = "not-a-real-secret"


def test_landing_retry_loads_rows_exactly_once_and_preserves_reports(
    spark, tables, output_dir
):
    data_dir = tables(**make_edge_case_rows(seed=4))
    with stopped_at(ACTIONS.name, committed=True):
        source_landing(spark, data_dir, output_dir=output_dir)
    summary_df = source_landing(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(source_landing, summary_df, data_dir)
    for source in (ACTIVITIES, ACTIONS, SEQUENCES):
        landed_df = source.read(spark, output_dir)
        assert collect_sorted(landed_df.select(*source.columns)) == collect_sorted(
            source.read(spark, data_dir)
        )
        assert (
            len(get_data_files(landed_df))
            == summary_df.filter(summary_df.table_name == source.name).count()
        )
    assert_matches_sql(
        scheduled_monitoring, scheduled_monitoring(spark, output_dir), data_dir
    )


def test_incremental_load_is_complete_and_rewrites_only_affected_partitions(
    spark, tables, output_dir
):
    recent_row = make_activity("2024-08-15 09:00", loaded_at=at("2024-08-16"))
    data_dir = tables(activities=[make_activity("2024-07-01"), recent_row])
    source_landing(spark, data_dir, output_dir=output_dir)
    initial_files = get_data_files(ACTIVITIES.read(spark, output_dir))
    data_dir = tables(activities=[recent_row])
    source_landing(
        spark, data_dir, increment_start=at("2024-08-20"), output_dir=output_dir
    )
    updated_df = ACTIVITIES.read(spark, output_dir)
    [unchanged_file] = initial_files & get_data_files(updated_df)
    assert updated_df.count() == 3 and "week_ending=2024-07-06" in unchanged_file


def test_snapshot_repair_forward_fills_gaps_but_not_deletions(
    spark, tables, output_dir
):
    def make_snapshots(lead: str, *days: str, **overrides) -> list[dict]:
        fields = {"action_id": len(lead)} | overrides
        return [
            make_action("s", lead, snapshot=f"2024-08-{day_of_month}", **fields)
            for day_of_month in days
        ]

    actions = make_snapshots("skips", "11", status="PENDING") + make_snapshots(
        "skips", "12", "12", "15"
    )
    sequences = [
        sequence("s", snapshot=f"2024-08-{day_of_month}") for day_of_month in (13, 15)
    ]
    data_dir = tables(
        actions=actions + make_snapshots("deleted", "13"), sequences=sequences
    )
    for _ in range(2):
        result_df = snapshot_repair(
            spark, data_dir, last_date=day("2024-08-15"), output_dir=output_dir
        )
    assert collect_sorted(result_df.drop("reported_x_responses", "x_responses")) == [
        (day("2024-08-13"), 1, 0, 1, 2),
        (day("2024-08-14"), 1, 1, 0, 1),
        (day("2024-08-15"), 0, 0, 1, 1),
    ]
    filled_df = open_table(spark, output_dir, ACTIONS.name).filter(
        "updated_date = '2024-08-14'"
    )
    assert (
        collect_sorted(filled_df.select("status", "filled_from"))
        == [("SUCCESS", day("2024-08-12"))] * 2
    )
    report_tables = ReportTables(activities=ACTIVITIES.path(data_dir))
    assert (
        daily_report(spark, output_dir, tables=report_tables).first().total_unique_x_dms
        == 1
    )


def test_raw_timestamps_are_parsed_as_ntz_or_quarantined(spark, empty_dir, output_dir):
    # The first four values fall in a DST gap in the session time zone.
    valid_times = {
        "2024-03-31 02:30:00": "2024-03-31 02:30",
        "1711852200": "2024-03-31 02:30",
        "1711852200001": "2024-03-31 02:30:00.001",
        "1711852200000001": "2024-03-31 02:30:00.000001",
        "2024-08-12T09:00:00.5": "2024-08-12 09:00:00.5",
        "-1": "1969-12-31 23:59:59",
        "31535999999": "2969-05-02 23:59:59",
        "31536000000": "1971-01-01",
        "-31536000000000": "1969-01-01",
    }
    invalid_times = [
        "12/08/2024",
        "2024-08-12",
        "2023-02-29 00:00:00",
        "1.5",
        "",
        " 1",
        "9" * 30,
    ]
    invalid_times += [str(-(2**63)), str(2**63 - 1)]
    raw_df = spark.createDataFrame(
        [
            (raw, "emailsSent", "a@x", "Web3")
            for raw in (*valid_times, *invalid_times, None)
        ],
        "createdat string, type string, email string, campaignname string",
    )
    parsed_df = convert_activity_log(raw_df, output_dir).select(
        "raw_time", "verdict", "createdat"
    )
    assert set(collect_sorted(parsed_df)) == {
        *((raw, "ok", at(expected)) for raw, expected in valid_times.items()),
        *((raw, "bad_time", None) for raw in invalid_times),
        (None, "missing", None),
    }
    assert (
        open_table(spark, output_dir, "unreadable_activities").count()
        == len(invalid_times) + 1
    )
    report_tables = ReportTables(activities=f"{output_dir}/converted_activities")
    assert (
        daily_report(spark, empty_dir, tables=report_tables).first().total_emails_sent
        == 1
    )


def brute_force_erasure_flags(rows: list[dict]) -> list[bool]:
    """Flag each row that is an opt-out or is transitively linked to one by lead ID or email."""
    row_keys = [
        {row["leadid"], (row["email"] or "").lower().strip(" ")} - {None, ""}
        for row in rows
    ]
    flags = [row["type"] == "emailsUnsubscribed" for row in rows]
    while True:
        erased_keys = set().union(
            *(keys for keys, is_erased in zip(row_keys, flags) if is_erased)
        )
        next_flags = [
            is_erased or bool(keys & erased_keys)
            for keys, is_erased in zip(row_keys, flags)
        ]
        if next_flags == flags:
            return flags
        flags = next_flags


def test_erasure_is_transitive_and_preserves_report_metrics(spark, tables, output_dir):
    rows = make_edge_case_rows(seed=5)["activities"]
    links = [
        {"email": f"C{step // 2}@x ", "leadid": -((step + 3) // 2)}
        for step in range(40)
    ]
    chain = [make_activity("2024-08-12", **link) for link in links]
    rows += [*chain, make_activity(None, "emailsUnsubscribed", email=None, leadid=-1)]
    rows += [make_activity(None, "emailsUnsubscribed", email="", leadid=None)]
    data_dir = tables(activities=[row | {"detail": "text"} for row in rows])

    cleaned_df = lead_erasure(spark, data_dir, secret=SECRET, output_dir=output_dir)
    expected = Counter(
        (
            row["activity_id"],
            is_erased,
            *((None, None) if is_erased else (row["email"], "text")),
            (
                None
                if row["email"] is None
                else hmac.new(
                    SECRET.encode(), row["email"].encode(), "sha256"
                ).hexdigest()
            ),
        )
        for row, is_erased in zip(rows, brute_force_erasure_flags(rows))
    )
    actual_df = cleaned_df.select(
        "activity_id", "erased", "email", "detail", "lead_token"
    )
    assert Counter(collect_sorted(actual_df)) == expected
    assert len(chain) < cleaned_df.filter("erased").count() < len(rows)

    report_tables = ReportTables(activities=f"{output_dir}/erased_activities")
    report_df = scheduled_monitoring(spark, data_dir, tables=report_tables)
    assert_matches_sql(scheduled_monitoring, report_df, data_dir)


def test_failed_erasure_does_not_leak_erased_pii_or_secret(spark, tables, tmp_path):
    rows = [
        make_activity("2024-08-12", "emailsUnsubscribed", "gone@x", leadid=1),
        make_activity(
            "2024-08-12", "emailsReplied", "also-gone@x", leadid=1, detail="gone text"
        ),
        make_activity("2024-08-12", email="stays@x", leadid=2),
    ]
    data_dir = tables(activities=rows)
    output_path = tmp_path / "written"
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(output_path)}):
            with stopped_at("erased_activities"):
                lead_erasure(
                    spark, data_dir, secret=SECRET, output_dir=str(output_path)
                )
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(output_path), "erased_activities")

    contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in output_path.rglob("*.parquet")
        ]
    )
    assert "stays@x" in contents and "opted_out" in contents
    assert "gone" not in contents and SECRET not in contents
