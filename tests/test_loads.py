"""Tests for stored tables under reruns, interrupted writes and partition overwrites."""

import pytest

from reachtally.operators.first_sends import first_sends
from reachtally.plans.loads.activity_tables import (
    activity_deduplication,
    tracked_activity_table,
)
from reachtally.plans.loads.feed import delivery_ingest, delivery_upsert
from reachtally.plans.loads.first_send_table import (
    get_first_send_table,
    first_touch_incremental,
    merge_first_sends,
)
from reachtally.plans.loads.snapshot_tables import (
    action_latest_state,
    action_snapshot_changes,
    sequence_owner_history,
)
from reachtally.plans.loads.weekly_tables import (
    weekly_metric_history,
    weekly_metrics_restatement,
)
from reachtally.rules import DEFAULT_RULES
from reachtally.sources.stored_table import get_job_table
from reachtally.sources.tables import ACTIVITIES
from tests.rows import (
    make_action,
    make_activity,
    at,
    make_edge_case_rows,
    day,
    delivery,
    sequence,
)
from tests.support import assert_matches_sql, get_data_files, collect_sorted, stopped_at

JULY = day("2024-07-06")
AUGUST = day("2024-08-17")


@pytest.mark.parametrize(
    "job",
    [
        tracked_activity_table,
        activity_deduplication,
        delivery_ingest,
        action_latest_state,
        action_snapshot_changes,
        sequence_owner_history,
        weekly_metric_history,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, output_dir, job):
    job(spark, awkward_dir, output_dir=output_dir)
    result = job(spark, awkward_dir, output_dir=output_dir)
    assert_matches_sql(job, result, awkward_dir)
    assert all(output_dir in path for path in get_data_files(result))


def test_overwriting_one_week_preserves_other_partitions(spark, tables, output_dir):
    both_weeks = [make_activity("2024-07-01 09:00"), make_activity("2024-08-12 09:00")]
    before = tracked_activity_table(
        spark, tables(activities=both_weeks), output_dir=output_dir
    )
    after = tracked_activity_table(
        spark,
        tables(activities=both_weeks),
        weeks=[day("2024-08-14")],
        output_dir=output_dir,
    )
    assert collect_sorted(after.select("week_ending")) == [
        (JULY,),
        (AUGUST,),
        (AUGUST,),
    ]
    [unchanged_file] = get_data_files(before) & get_data_files(after)
    assert f"week_ending={JULY}" in unchanged_file


def test_ingest_recovers_from_interruption_between_table_writes(
    spark, tables, output_dir
):
    valid = delivery({"id": 1, "createdAt": "2024-08-20 09:00:00"})
    invalid = delivery("<html>")
    data_dir = tables(deliveries=[valid, invalid])
    with stopped_at("quarantined_deliveries"):
        delivery_ingest(spark, data_dir, output_dir=output_dir)
    result = delivery_ingest(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(delivery_ingest, result, data_dir)
    quarantine = get_job_table(spark, output_dir, "quarantined_deliveries").read()
    assert collect_sorted(quarantine) == [
        (invalid["delivery_id"], invalid["received_at"], "bad_json", "<html>")
    ]


def test_upsert_replaces_all_matching_rows_across_partitions(spark, tables, output_dir):
    activities = [
        make_activity("2024-07-01 09:00", activity_id=1),
        make_activity(None, activity_id=1),
        make_activity("2024-05-01 09:00", activity_id=2),
    ]
    feed = [
        delivery({"id": activity_id, "createdAt": "2024-08-12 09:00:00"})
        for activity_id in (1, 3)
    ]
    before = delivery_upsert(
        spark, tables(activities=activities), output_dir=output_dir
    )
    data_dir = tables(deliveries=feed)
    with stopped_at("merged_activities"):
        delivery_upsert(spark, data_dir, output_dir=output_dir)
    assert collect_sorted(
        get_job_table(spark, output_dir, "merged_activities").read()[before.columns]
    ) == (collect_sorted(before))

    after = delivery_upsert(spark, data_dir, output_dir=output_dir)
    assert collect_sorted(
        after.select("activity_id", "createdat", "email", "origin")
    ) == [
        (1, at("2024-08-12 09:00"), None, "updated"),
        (2, at("2024-05-01 09:00"), "a@x", "kept"),
        (3, at("2024-08-12 09:00"), None, "inserted"),
    ]
    assert len(get_data_files(before) & get_data_files(after)) == 1
    rerun = delivery_upsert(spark, data_dir, output_dir=output_dir)
    assert collect_sorted(rerun.drop("origin")) == collect_sorted(after.drop("origin"))


def test_repeated_upsert_rewrites_only_changed_partitions(spark, tables, output_dir):
    timestamps = {1: "2024-07-01 09:00:00", 2: "2024-08-12 09:00:00"}
    feed = [
        delivery({"id": activity_id, "createdAt": ts})
        for activity_id, ts in timestamps.items()
    ]
    data_dir = tables(
        activities=[make_activity(timestamps[1], activity_id=1)], deliveries=feed
    )
    table = get_job_table(spark, output_dir, "merged_activities")
    first, second = (
        delivery_upsert(spark, data_dir, output_dir=output_dir) for _ in range(2)
    )
    [unchanged_file] = get_data_files(first) & get_data_files(second)
    assert f"week_ending={JULY}" in unchanged_file
    version = table.version
    delivery_upsert(spark, data_dir, output_dir=output_dir)
    assert table.version == version


def test_upsert_includes_later_loads_unless_already_delivered(
    spark, tables, output_dir
):
    initial_row = make_activity("2024-07-01 09:00")
    feed = [delivery({"id": 1, "createdAt": "2024-08-12 09:00:00"})]
    delivery_upsert(
        spark, tables(activities=[initial_row], deliveries=feed), output_dir=output_dir
    )
    later_rows = [
        make_activity("2024-08-13", activity_id=key, loaded_at=at("2024-08-14"))
        for key in (1, 2)
    ]
    data_dir = tables(activities=[initial_row, *later_rows])
    merged = delivery_upsert(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(delivery_upsert, merged, data_dir)


def test_upsert_handles_extreme_timestamps(spark, tables, output_dir):
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    feed = [
        delivery({"id": activity_id, "createdAt": ts})
        for activity_id, ts in enumerate(timestamps)
    ]
    data_dir = tables(deliveries=feed)
    for origin in ("inserted", "updated"):
        merged = delivery_upsert(spark, data_dir, output_dir=output_dir)
        assert collect_sorted(merged["createdat", "origin"]) == [
            (at(ts), origin) for ts in timestamps
        ]


def test_overlapping_increments_match_full_recompute(spark, awkward_dir, output_dir):
    activities = ACTIVITIES.read(spark, awkward_dir)
    table = get_first_send_table(spark, output_dir)
    merge_first_sends(table, activities.filter("sequencestep = 2"))
    merge_first_sends(table, activities.filter("campaignname NOT LIKE 'Web%'"))
    before = collect_sorted(table.read())
    with stopped_at("first_sends"):
        merge_first_sends(table, activities)
    assert collect_sorted(table.read()) == before

    merge_first_sends(table, activities)
    expected = collect_sorted(first_sends(activities, DEFAULT_RULES))
    assert collect_sorted(table.read().drop("week_ending")) == expected
    merge_first_sends(table, activities)
    assert table.version == 3


def test_incremental_merge_reports_outcomes_and_backfills_missed_loads(
    spark, tables, output_dir
):
    def make_send(email: str, sent_day: str, loaded_day: str) -> dict:
        return make_activity(
            f"2024-08-{sent_day}", email=email, loaded_at=at(f"2024-08-{loaded_day}")
        )

    existing = [make_send(email, "10", "14") for email in ("earlier", "later", "tied")]
    increment = [
        make_send("earlier", "09", "15"),
        make_send("later", "11", "15"),
        make_send("tied", "10", "15"),
    ]
    merged = first_touch_incremental(
        spark, tables(activities=[*existing, *increment]), output_dir=output_dir
    )
    assert collect_sorted(merged) == [
        ("earlier", at("2024-08-09"), at("2024-08-10"), "moved"),
        ("later", at("2024-08-10"), at("2024-08-10"), "kept"),
        ("tied", at("2024-08-10"), at("2024-08-10"), "kept"),
    ]

    data_dir = tables(activities=[make_send("missed", "16", "16")])
    merged = first_touch_incremental(
        spark, data_dir, increment_start=at("2024-08-20"), output_dir=output_dir
    )
    changed = merged.filter("outcome != 'kept'")
    assert collect_sorted(changed) == [("missed", at("2024-08-16"), None, "inserted")]


def test_deduplication_keeps_latest_row_and_breaks_ties_by_greatest_values(
    spark, tables
):
    latest_load = {"activity_id": 1, "loaded_at": at("2024-08-03")}
    rows = [
        make_activity("2024-08-02", email="z@x", activity_id=1),
        make_activity(None, email="z@x", **latest_load),
        make_activity("2024-08-01", email="a@x", campaign="Z", **latest_load),
        make_activity("2024-08-01", email="b@x", campaign=None, **latest_load),
    ]
    first, last = at("2024-08-01"), at("2024-08-03")
    assert collect_sorted(activity_deduplication(spark, tables(activities=rows))) == [
        (1, first, "emailsSent", "b@x", None, last, first, 4)
    ]


def test_week_over_week_change_treats_empty_week_as_zero(spark, tables):
    sends = {"07-22": "ab", "07-29": "a", "08-12": "abc"}
    rows = [
        make_activity(f"2024-{date}", email=email)
        for date, emails in sends.items()
        for email in emails
    ]
    history = weekly_metric_history(spark, tables(activities=rows))
    assert collect_sorted(
        history.select("week_ending", "emails_sent_change", "new_leads_change")
    ) == [
        (day("2024-07-27"), 2, 2),
        (day("2024-08-03"), -1, -2),
        (AUGUST, 3, 1),
    ]


def test_restatement_rewrites_only_partitions_affected_by_late_rows(
    spark, tables, output_dir
):
    activities = [
        make_activity("2024-07-01 09:00", email="b@x"),
        make_activity("2024-08-12 09:00"),
    ]
    weekly_metrics_restatement(
        spark, tables(activities=activities), output_dir=output_dir
    )
    table = get_job_table(spark, output_dir, "weekly_metrics")
    july_files = get_data_files(table.read([JULY]))

    late_row = make_activity(
        "2024-06-01 09:00", campaign="Enterprise", loaded_at=at("2024-08-16")
    )
    data_dir = tables(activities=[late_row])
    changes = weekly_metrics_restatement(spark, data_dir, output_dir=output_dir)
    assert collect_sorted(changes.filter("restated")) == [
        (AUGUST, "new_leads", 1, 0, True)
    ]
    assert collect_sorted(table.read([AUGUST])) == [
        (AUGUST, "emails_sent", 1),
        (AUGUST, "new_leads", 0),
    ]
    assert get_data_files(table.read([JULY])) == july_files

    rerun = weekly_metrics_restatement(spark, data_dir, output_dir=output_dir)
    assert rerun.filter("restated").isEmpty() and table.version == 2


def test_action_latest_state_selects_single_row_from_latest_snapshot(spark, tables):
    latest_snapshot = {"action_id": 1, "snapshot": "2024-08-14"}
    rows = [
        make_action(
            "z", "z", snapshot="2024-08-12", action_id=1, trigger_type="REPLIED"
        ),
        make_action(
            "z", "z", status="PENDING", trigger_type="REPLIED", **latest_snapshot
        ),
        make_action("z", "z", **latest_snapshot),
        make_action("a", "a", trigger_type="NO_REPLY", **latest_snapshot),
        make_action("s", "L", snapshot="2024-08-15", action_id=2),
    ]
    states = action_latest_state(spark, tables(actions=rows)).drop(
        "created_at", "action_type"
    )
    assert collect_sorted(states) == [
        (
            1,
            "a",
            "a",
            "SUCCESS",
            "NO_REPLY",
            day("2024-08-12"),
            day("2024-08-14"),
            2,
            False,
        ),
        (2, "s", "L", "SUCCESS", None, day("2024-08-15"), day("2024-08-15"), 1, True),
    ]


def test_action_missing_from_one_snapshot_is_removed_then_added(spark, tables):
    rows = [
        make_action("s", "L", snapshot="2024-08-12", action_id=1),
        make_action("s", "L", snapshot="2024-08-16", action_id=1),
        make_action("s", "L", snapshot="2024-08-12", action_id=2),
        make_action("s", "L", snapshot="2024-08-13", action_id=2, message="is ignored"),
        make_action("s", "L", snapshot="2024-08-16", action_id=2),
        make_action("s", "L", snapshot="2024-08-16", action_id=2, status=None),
    ]
    assert collect_sorted(action_snapshot_changes(spark, tables(actions=rows))) == [
        (day("2024-08-13"), 1, day("2024-08-12"), "removed"),
        (day("2024-08-16"), 1, day("2024-08-13"), "added"),
        (day("2024-08-16"), 2, day("2024-08-13"), "changed"),
    ]


def test_change_feed_appends_new_snapshots_incrementally(spark, tables, output_dir):
    since = day("2024-08-19")
    dated_rows = [
        row for row in make_edge_case_rows(seed=2)["actions"] if row["updated_date"]
    ]
    initial_dir = tables(
        actions=[row for row in dated_rows if row["updated_date"] < since]
    )
    before = action_snapshot_changes(spark, initial_dir, output_dir=output_dir)
    data_dir = tables(
        actions=[row for row in dated_rows if row["updated_date"] >= since]
    )
    after = action_snapshot_changes(spark, data_dir, since=since, output_dir=output_dir)
    assert_matches_sql(action_snapshot_changes, after, data_dir)
    assert get_data_files(before) < get_data_files(after)


def test_missing_snapshot_does_not_split_ownership_interval(spark, tables):
    owners = {"12": 411, "14": 411, "15": 522, "16": 411}
    rows = [
        sequence("s", owner, f"2024-08-{day_of_month}")
        for day_of_month, owner in owners.items()
    ]
    assert collect_sorted(sequence_owner_history(spark, tables(sequences=rows))) == [
        ("s", 411, day("2024-08-12"), day("2024-08-15"), 2),
        ("s", 411, day("2024-08-16"), None, 1),
        ("s", 522, day("2024-08-15"), day("2024-08-16"), 1),
    ]
