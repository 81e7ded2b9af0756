"""Streaming jobs under out-of-order arrival, micro-batches, stops and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from reachtally.sources.stored_table import get_job_table
from reachtally.sources.tables import ACTIVITIES
from reachtally.streaming.campaign_runs import stream_campaign_runs
from reachtally.streaming.delivery_counts import stream_delivery_counts
from reachtally.streaming.monitoring import stream_monitoring
from reachtally.streaming.new_leads import stream_new_leads
from reachtally.streaming.reply_matches import stream_reply_matches
from reachtally.streaming.weekly_counts import stream_weekly_counts
from tests.rows import (
    make_action,
    make_activity,
    at,
    make_edge_case_rows,
    day,
    delivery,
    sequence,
)
from tests.support import get_data_files, collect_sorted


def make_micro_batches(num_batches: int) -> list[dict[str, list[dict]]]:
    """Shuffle the edge-case rows and split them into batches, with all sequences in the first."""
    rows_by_table = make_edge_case_rows(seed=3)
    sequences = rows_by_table.pop("sequences")
    for rows in rows_by_table.values():
        random.Random(num_batches).shuffle(rows)
    batches = [
        {name: rows[i::num_batches] for name, rows in rows_by_table.items()}
        for i in range(num_batches)
    ]
    return [batches[0] | {"sequences": sequences}, *batches[1:]]


def remove_last_checkpoint_commits(output_dir: str) -> None:
    """Simulate each stream stopping after writing a batch but before its checkpoint commit."""
    for commits_dir in Path(output_dir).glob("*/_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_file_with_old_modification_time_is_processed(spark, tables, output_dir):
    for _ in range(2):
        data_dir = tables(activities=[make_activity("2024-08-12 09:00")])
        for later_file in sorted(Path(ACTIVITIES.path(data_dir)).iterdir())[1:]:
            os.utime(later_file, (0, 0))
        weekly_df = stream_weekly_counts(spark, data_dir, output_dir=output_dir)
    assert collect_sorted(weekly_df) == [(day("2024-08-17"), 2, 0, 0, 0)]


def test_late_sends_update_lead_week_and_new_lead_status(spark, tables, output_dir):
    steps = [
        (make_activity("2024-08-12 09:00"), (day("2024-08-17"), 1, 1)),
        (make_activity("2024-07-01 09:00", campaign=None), (day("2024-07-06"), 1, 0)),
        (make_activity("2024-07-01 09:00"), (day("2024-07-06"), 1, 1)),
        (
            make_activity("2024-07-02 09:00", campaign="Enterprise"),
            (day("2024-07-06"), 1, 1),
        ),
    ]
    for send, expected_row in steps:
        weekly_df = stream_new_leads(
            spark, tables(activities=[send]), output_dir=output_dir
        )
        assert collect_sorted(weekly_df) == [expected_row]


def test_batch_rewrites_only_partitions_with_changed_first_sends(
    spark, tables, output_dir
):
    first_sends_table = get_job_table(spark, output_dir, "live_first_sends")
    sends = [
        make_activity("2024-05-01 09:00", email="b@x"),
        make_activity("2024-08-12 09:00"),
    ]
    stream_new_leads(spark, tables(activities=sends), output_dir=output_dir)
    files_before = get_data_files(first_sends_table.read())
    sends = [
        make_activity("2024-05-02 09:00", email="b@x"),
        make_activity("2024-07-01 09:00"),
    ]
    stream_new_leads(spark, tables(activities=sends), output_dir=output_dir)
    [unchanged_file] = files_before & get_data_files(first_sends_table.read())
    assert "week_ending=2024-05-04" in unchanged_file


def test_late_send_merges_two_runs_exactly_one_day_away(spark, tables, output_dir):
    initial_data_dir = tables(
        activities=[
            make_activity("2024-08-10 09:00"),
            make_activity("2024-08-12 09:00"),
        ]
    )
    assert (
        stream_campaign_runs(spark, initial_data_dir, output_dir=output_dir).count()
        == 2
    )
    updated_data_dir = tables(activities=[make_activity("2024-08-11 09:00")])
    assert collect_sorted(
        stream_campaign_runs(spark, updated_data_dir, output_dir=output_dir)
    ) == [("Web3 Founders", at("2024-08-10 09:00"), at("2024-08-12 09:00"), 3)]


def test_reply_matches_late_sends_within_preceding_168_hours(spark, tables, output_dir):
    reply = make_activity("2024-08-11 00:00", "emailsReplied", leadid=1)
    stream_reply_matches(spark, tables(activities=[reply]), output_dir=output_dir)
    send_times = [
        "08-03 23:59:59.999999",
        "08-04 00:00",
        "08-11 00:00",
        "08-11 00:00:00.000001",
    ]
    sends = [make_activity(f"2024-{send_time}", leadid=1) for send_time in send_times]
    matches_df = stream_reply_matches(
        spark, tables(activities=[*sends, reply]), output_dir=output_dir
    )
    assert collect_sorted(matches_df.select("sent_at")) == [
        (at("2024-08-04"),),
        (at("2024-08-11"),),
    ]


def test_actions_are_counted_when_sequences_arrive_late(spark, tables, output_dir):
    actions = [
        make_action("s1", "L1"),
        make_action("s2", "L1"),
        make_action("s2", "L2", trigger_type="REPLIED"),
    ]
    steps = [
        ({"actions": [*actions, make_action("s3", "L3")]}, (0, 0)),
        ({"sequences": [sequence("s1"), sequence("s3", account=999)]}, (1, 0)),
        (
            {"sequences": [sequence("s2"), sequence("s3", snapshot="2024-08-13")]},
            (2, 1),
        ),
    ]
    for batch, expected_counts in steps:
        report_df = stream_monitoring(
            spark, tables(**batch), run_date=day("2024-08-14"), output_dir=output_dir
        )
        assert collect_sorted(report_df.select("unique_x_dms", "x_responses")) == [
            expected_counts
        ]


def test_trigger_interval_processes_feed_until_a_query_stops(spark, tables, output_dir):
    hourly_table = get_job_table(spark, output_dir, "live_hourly_counts")
    payload = {
        "id": 1,
        "createdAt": "2024-08-20 09:15:00",
        "type": "t",
        "campaignName": "Web3",
    }
    data_dir = tables()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_delivery_counts,
            spark,
            data_dir,
            output_dir=output_dir,
            every="1 second",
        )
        try:
            for delivery_count in (1, 2):
                tables(deliveries=[delivery(payload), delivery("<html>")])
                expected = [(at("2024-08-20 09:00"), "t", delivery_count, 1)]
                deadline = time.time() + 90
                while not (
                    hourly_table.version
                    and collect_sorted(hourly_table.read()) == expected
                ):
                    assert time.time() < deadline and not future.done(), future
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        assert collect_sorted(future.result()) == expected
    assert not spark.streams.active
    quarantine_df = get_job_table(spark, output_dir, "live_quarantine").read()
    assert (
        collect_sorted(quarantine_df.select("verdict", "payload"))
        == [("bad_json", "<html>")] * 2
    )
