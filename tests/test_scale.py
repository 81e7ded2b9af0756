"""Test each job's scan and shuffle volume using metrics from the Spark event log."""

import json
import os
import time
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from reachtally.jobs import discover_jobs, get_reference_sql
from reachtally.operators import busy_keys
from reachtally.plans.loads.first_send_table import (
    merge_pending_loads,
    get_first_send_table,
    first_touch_incremental,
)
from reachtally.plans.quality.freshness import load_freshness
from reachtally.plans.quality.reconciliation import feed_reconciliation
from reachtally.plans.reports.metrics import emails_sent
from reachtally.plans.reports.monitoring import daily_report, scheduled_monitoring
from reachtally.rules import CAMPAIGN_METRICS
from reachtally.sources.tables import (
    ACTIONS,
    ACTIVITIES,
    DELIVERIES,
    SEQUENCES,
    with_partition_dates,
)
from reachtally.sources.workspace import materialise
from reachtally.streaming.reply_matches import stream_reply_matches
from tests.rows import make_activity, at
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    prefetch_results,
    settings,
    query_duckdb,
)

JOBS = discover_jobs()
ROWS = 210_000
HOT_ROWS = ROWS // 3

# Make Spark plan the small test tables as it would plan large tables on a cluster.
LARGE_SCALE_SETTINGS = {
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def collect_task_metrics(
    spark: SparkSession, run_job: Callable[[], DataFrame]
) -> list[dict]:
    """Run a job, force evaluation of its result and return the metrics for every task."""
    context, run_id = spark.sparkContext, uuid4().hex
    [path] = Path(context.getConf().get("spark.eventLog.dir")).glob(
        f"{context.applicationId}*"
    )
    with path.open("rb") as event_log:
        event_log.seek(0, os.SEEK_END)
        context.setLocalProperty("measured", run_id)
        run_job().write.format("noop").mode("append").save()

        # The event log is written asynchronously, so poll until a sentinel job appears in it.
        context.setLocalProperty("measured", f"after {run_id}")
        spark.range(1).collect()
        log_bytes, deadline = b"", time.time() + 120
        while f"after {run_id}".encode() not in log_bytes:
            assert time.time() < deadline
            time.sleep(0.05)
            log_bytes += event_log.read()

    def parse_events(event_type: str) -> list[dict]:
        prefix = f'{{"Event":"SparkListener{event_type}"'.encode()
        return [
            json.loads(line)
            for line in log_bytes.split(b"\n")[:-1]
            if line.startswith(prefix)
        ]

    stage_ids = {
        stage["Stage Info"]["Stage ID"]
        for stage in parse_events("StageSubmitted")
        if stage["Properties"].get("measured") == run_id
    }
    tasks = (task for task in parse_events("TaskEnd") if task["Stage ID"] in stage_ids)
    return [task["Task Metrics"] for task in tasks if "Task Metrics" in task]


def count_rows_read(spark: SparkSession, run_job: Callable[[], DataFrame]) -> int:
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, run_job)
    )


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write skewed tables where each key has one hot value covering a third of the rows."""
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    base_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS row_id",
        "if(id % 3 = 0, 0, id div 12) AS lead",
        "if(id % 3 = 0, 0, id div 120) AS parent",
        "pmod(hash(id), 20) AS draw",
        # One row per second for part of each day, from mid-June to the last run date.
        "TIMESTAMP_NTZ '2024-06-13' + make_dt_interval(id div 3000, 0, 0, id % 3000) AS moment",
        "TIMESTAMP_NTZ '2024-08-11' + id * INTERVAL 4 SECONDS AS recently",
        "DATE '2024-08-12' + int(pmod(xxhash64(id), 10)) AS snapshot",
    )
    # The hot enrolment only gets replies in its first hour, which limits the number of matches.
    activity_type_expr = """CASE
        WHEN draw = 0 AND (lead > 0 OR id < 120) THEN 'emailsReplied'
        WHEN draw = 1 THEN 'emailsUnsubscribed'
        WHEN id % 1000 = 1 THEN 'linkedinSent'
        WHEN id % 1000 = 2 THEN 'linkedinInviteDone'
        ELSE 'emailsSent'
    END"""
    columns = {
        ACTIVITIES.name: [
            "row_id AS activity_id",
            "moment AS createdat",
            f"{activity_type_expr} AS type",
            "lead || '@x' AS email",
            "'Web3 ' || if(draw = 2, -parent, parent) AS campaignname",
            "lead AS leadid",
            "0 AS sequencestep",
            "'' AS detail",
            "moment AS loaded_at",
        ],
        ACTIONS.name: [
            "row_id AS action_id",
            "string(parent) AS sequence_id",
            "string(id) AS lead_id",
            "recently AS created_at",
            "'SEND_TWITTER_DM' AS action_type",
            "'SUCCESS' AS status",
            "if(draw = 0, 'REPLIED', NULL) AS trigger_type",
            "'' AS message",
            "snapshot AS updated_date",
        ],
        SEQUENCES.name: [
            "string(nullif(parent, 1)) AS uuid",
            "411L AS twitter_oauth_id",
            "'' AS sequence_name",
            "'ACTIVE' AS status",
            "snapshot AS updated_date",
        ],
        DELIVERIES.name: [
            "id AS delivery_id",
            "moment AS received_at",
            """to_json(named_struct(
                'id', row_id, 'createdAt', '2024-08-20 09:00:00', 'type', '', 'campaignName', 'Web3'
            )) AS payload""",
        ],
    }
    for table in (ACTIVITIES, ACTIONS, SEQUENCES, DELIVERIES):
        base_df.selectExpr(*columns[table.name]).write.parquet(table.path(data_dir))
    return data_dir


@pytest.fixture(scope="module")
def skewed_runs(request, spark, skewed_dir, empty_dir):
    def run(name: str) -> tuple[list[dict], list[tuple], list[tuple]]:
        session = spark.newSession()
        job = JOBS[name]
        results = []

        def store_result() -> DataFrame:
            results.append(materialise(job(session, skewed_dir)))
            return results[0].limit(0)

        with settings(session, LARGE_SCALE_SETTINGS):
            tasks = collect_task_metrics(session, store_result)
        empty_input_rows = (
            query_duckdb(empty_dir, get_reference_sql(job))
            if get_reference_sql(job)
            else collect_sorted(job(spark, empty_dir))
        )
        return (
            tasks,
            collect_sorted(results[0].limit(len(empty_input_rows) + 1)),
            empty_input_rows,
        )

    yield from prefetch_results(request, test_no_task_is_handed_a_hot_key, run)


@pytest.mark.parametrize("name", JOBS)
def test_no_task_is_handed_a_hot_key(skewed_runs, name):
    tasks, actual_rows, empty_input_rows = skewed_runs(name=name)
    assert (
        actual_rows != empty_input_rows
    ), "the skewed tables gave the job nothing to do"
    max_shuffle_rows = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    assert max_shuffle_rows < 0.75 * HOT_ROWS
    assert max_shuffle_rows or not name.startswith(
        "stream"
    ), "the stream's own tasks were not measured"


def test_count_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    emails_sent(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<createdat:timestamp_ntz,type:string,campaignname:string>"
        in plan
    )
    assert (
        "StringContains(campaignname,Web3)" in plan
        and "GreaterThanOrEqual(createdat" in plan
    )


def test_scheduled_monitoring_scans_activities_only_twice(spark, sample_dir):
    activity_count, *snapshot_counts = (
        t.read(spark, sample_dir).count() for t in (ACTIVITIES, ACTIONS, SEQUENCES)
    )
    rows_read = count_rows_read(spark, lambda: scheduled_monitoring(spark, sample_dir))
    assert rows_read == pytest.approx(
        2 * activity_count + sum(snapshot_counts), rel=0.01
    )


def test_report_reads_one_week_with_partitioned_tables_and_stored_first_sends(
    spark, sample_dir, split_dir, output_dir
):
    first_touch_incremental(spark, split_dir, output_dir=output_dir)

    def run_report() -> DataFrame:
        return daily_report(spark, split_dir, first_sends_dir=output_dir)

    assert_matches_sql(daily_report, run_report(), sample_dir)
    assert (
        count_rows_read(spark, run_report)
        < ACTIVITIES.read(spark, split_dir).count() / 4
    )


@pytest.mark.parametrize(
    ("name", "first_week", "last_week", "seeks_first_sends"),
    [
        *(
            (metric, "08-17", "08-24", metric == "new_leads")
            for metric in CAMPAIGN_METRICS
        ),
        ("campaign_movers", "08-10", "08-17", False),
        ("volume_alerts", "03-09", "08-24", False),
        ("weekly_volume_forecast", "05-25", "08-17", False),
        ("volume_forecast_backtest", "03-02", "08-10", False),
        ("activity_weekly_rollup", "08-10", "12-31", True),
        ("activity_exact_rollup", "08-10", "12-31", True),
        ("activity_totals_as_written", "08-17", "08-17", True),
        ("daily_report", "08-17", "08-17", True),
        ("weekly_report", "08-24", "08-24", True),
        ("scheduled_monitoring", "08-17", "08-24", True),
        ("closed_week_summary", "08-10", "08-17", True),
    ],
)
def test_job_prunes_unneeded_week_partitions(
    spark,
    split_dir,
    empty_dir,
    tmp_path,
    name,
    first_week,
    last_week,
    seeks_first_sends,
):
    for table, source in (
        (ACTIVITIES, split_dir),
        (ACTIONS, empty_dir),
        (SEQUENCES, empty_dir),
    ):
        Path(table.path(tmp_path)).symlink_to(table.path(source))
    activities = ACTIVITIES.read(spark, split_dir)
    rows_in_range = activities.filter(
        activities.week_ending.between(f"2024-{first_week}", f"2024-{last_week}")
    ).count()
    result_rows = 20
    max_rows_read = rows_in_range + activities.count() * seeks_first_sends + result_rows
    assert (
        count_rows_read(spark, lambda: JOBS[name](spark, str(tmp_path)))
        <= max_rows_read
    )


def test_stream_monitoring_reads_each_activity_once(spark, sample_dir):
    activity_count, *snapshot_counts = (
        t.read(spark, sample_dir).count() for t in (ACTIVITIES, ACTIONS, SEQUENCES)
    )
    rows_read = count_rows_read(
        spark, lambda: JOBS["stream_monitoring"](spark, sample_dir)
    )
    assert activity_count < rows_read - sum(snapshot_counts) < 1.6 * activity_count


def test_incremental_merge_and_freshness_check_skip_old_loads(
    spark, sample_dir, tmp_path
):
    data_dir, activities = str(tmp_path), with_partition_dates(
        ACTIVITIES.read(spark, sample_dir)
    )
    activities.write.partitionBy("load_date").parquet(ACTIVITIES.path(data_dir))
    activities, table = ACTIVITIES.read(spark, data_dir), get_first_send_table(
        spark, f"{data_dir}/output"
    )
    merge_pending_loads(table, activities.filter("load_date < '2024-08-20'"))
    address_count = table.read().count()
    incremental_count = activities.filter("load_date >= '2024-08-19'").count()

    def merge() -> DataFrame:
        merge_pending_loads(table, activities)
        return activities.limit(0)

    assert (
        count_rows_read(spark, merge)
        < 2 * address_count + 3 * incremental_count
        < activities.count()
    )
    rows_in_range = activities.filter(
        "load_date BETWEEN '2024-08-12' AND '2024-08-21'"
    ).count()
    assert (
        count_rows_read(spark, lambda: load_freshness(spark, data_dir))
        <= rows_in_range + 1
    )


def test_reconciliation_shuffles_only_delivered_activities(spark, sample_dir):
    tasks = collect_task_metrics(spark, lambda: feed_reconciliation(spark, sample_dir))
    rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert rows_shuffled < 3 * DELIVERIES.read(spark, sample_dir).count()


@pytest.fixture(scope="module")
def even_dir(spark, tmp_path_factory):
    """Write a synthetic one-week activity log with six rows per lead and few unsubscribes."""
    data_dir = str(tmp_path_factory.mktemp("even"))
    lead_count = ROWS // 6
    spark.range(ROWS, numPartitions=8).selectExpr(
        "id AS activity_id",
        "TIMESTAMP_NTZ '2024-08-12' + id * INTERVAL 1 SECOND AS createdat",
        f"""CASE
            WHEN id < 300 THEN 'emailsUnsubscribed'
            WHEN id >= {ROWS - 300} THEN 'emailsReplied'
            ELSE 'emailsSent'
        END AS type""",
        f"(id % {lead_count}) || '@x' AS email",
        "'Web3' AS campaignname",
        f"id % {lead_count} AS leadid",
        "0 AS sequencestep",
        "'' AS detail",
        "TIMESTAMP_NTZ '2024-08-16' AS loaded_at",
    ).write.parquet(ACTIVITIES.path(data_dir))
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "reply_chance_by_activity",
        "send_time_recommendation",
        "reply_attribution",
        "over_contacted_leads",
    ],
)
def test_large_sort_keeps_rows_per_task_bounded(spark, even_dir, monkeypatch, name):
    rows_per_task, key_count = 10_000, ROWS // 6
    monkeypatch.setattr(busy_keys, "TASK_ROWS", rows_per_task, raising=False)
    session = spark.newSession()
    # With a single input partition, counting the keys shuffles each key once.
    with settings(session, {"spark.sql.files.minPartitionNum": "1"}):
        tasks = collect_task_metrics(session, lambda: JOBS[name](session, even_dir))
    shuffle_read_counts = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert sum(shuffle_read_counts) > ROWS
    assert (
        sum(count for count in shuffle_read_counts if count > 1.2 * rows_per_task)
        <= key_count
    )


def test_erasure_shuffles_activities_once_without_tokens(spark, even_dir):
    session = spark.newSession()
    token_bytes = 64 * ROWS
    conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(session, conf):
        tasks = collect_task_metrics(
            session, lambda: JOBS["lead_erasure"](session, even_dir)
        )
    shuffle_metrics = [task["Shuffle Write Metrics"] for task in tasks]
    assert sum(task["Shuffle Records Written"] for task in shuffle_metrics) < 2 * ROWS
    assert sum(task["Shuffle Bytes Written"] for task in shuffle_metrics) < token_bytes
    assert (
        sum(task["Output Metrics"]["Bytes Written"] for task in tasks)
        < 0.75 * token_bytes
    )


def enrolment(*type_counts: tuple[str, int]) -> list[dict]:
    """Build one enrolment's activities, one second apart, from (type, count) pairs."""
    activity_types = [
        activity_type for activity_type, count in type_counts for _ in range(count)
    ]
    timestamps = (
        at("2024-08-12") + timedelta(seconds=second)
        for second in range(len(activity_types))
    )
    return [
        make_activity(str(ts), activity_type, leadid=1)
        for ts, activity_type in zip(timestamps, activity_types)
    ]


def test_hot_enrolment_without_matches_stays_within_cpu_budget(spark, tables):
    data_dir = tables(
        activities=enrolment(("emailsReplied", 20_000), ("emailsSent", 20_000))
    )
    matches = []

    def match_replies() -> DataFrame:
        matches.append(stream_reply_matches(spark, data_dir))
        return matches[0]

    cpu_seconds = (
        sum(
            task["Executor CPU Time"]
            for task in collect_task_metrics(spark, match_replies)
        )
        / 1e9
    )
    assert matches[0].isEmpty() and cpu_seconds < 20


def test_hot_enrolment_matches_are_distributed_across_tasks(spark, tables, output_dir):
    data_dir = tables(
        activities=enrolment(("emailsSent", 2_000), ("emailsReplied", 100))
    )
    session = spark.newSession()
    with settings(session, {"spark.sql.shuffle.partitions": "16"}):
        tasks = collect_task_metrics(
            session,
            lambda: stream_reply_matches(session, data_dir, output_dir=output_dir),
        )
    assert (
        stream_reply_matches(spark, data_dir, output_dir=output_dir).count() == 200_000
    )
    assert (
        max(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 50_000
    )
