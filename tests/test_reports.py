"""Tests for the seven report metrics against hand-computed values, and for report publishing."""

from datetime import time
from pathlib import Path

import pytest

from reachtally.functions.dates import date_range
from reachtally.plans.loads.first_send_table import first_touch_incremental
from reachtally.plans.reports import metrics, rollups
from reachtally.plans.reports.closed_week import closed_week_summary
from reachtally.plans.reports.extracts import (
    first_touch,
    new_lead_list,
    selected_actions,
)
from reachtally.plans.reports.feed_report import feed_to_report
from reachtally.plans.reports.monitoring import (
    daily_report,
    scheduled_monitoring,
    weekly_report,
)
from reachtally.plans.reports.numbers import (
    ReportSources,
    ReportTables,
    compute_report_metrics,
)
from reachtally.plans.reports.redelivery import report_redelivery
from reachtally.plans.reports.run_log import monitoring_restart
from reachtally.rules import Rules
from reachtally.sources.stored_table import get_job_table
from reachtally.sources.tables import ACTIONS, ACTIVITIES, SEQUENCES, SchemaError
from tests.rows import (
    make_action,
    make_activity,
    at,
    day,
    delivery,
    sequence,
    write_tables,
)
from tests.support import collect_sorted, stopped_at

WEDNESDAY = day("2024-08-14")
MONDAY = day("2024-08-19")

EDGE_ROWS = {
    "activities": [
        # Week boundaries: the start and end of the week, and the start of the next.
        make_activity("2024-08-11 00:00", email="a@x"),
        make_activity("2024-08-13 10:30", email="a@x"),
        make_activity("2024-08-17 23:59:59", "emailsReplied", "a@x", "Web2 SaaS"),
        make_activity("2024-08-18 00:00", email="b@x", campaign="Web2 SaaS"),
        # At the rolling cutoff, and just before it; the latter is still d's first send.
        make_activity("2024-08-06 17:00", email="c@x", campaign="Web2 SaaS"),
        make_activity("2024-08-06 16:59:59", email="d@x", campaign="Web2 SaaS"),
        make_activity("2024-08-14 09:00", email="d@x", campaign="Web2 SaaS"),
        # Sends that are not new leads: another campaign sent first, or the email is null.
        make_activity("2024-08-12 08:00", email="e@x", campaign="Enterprise"),
        make_activity("2024-08-12 09:00", email="e@x"),
        make_activity("2024-08-12 09:00", email=None),
        # Campaign names: wrong case, keyword as a substring, both keywords, and null.
        make_activity("2024-08-12 11:00", "linkedinSent", "f@x", "web3 lower"),
        make_activity("2024-08-12 11:00", "linkedinSent", "f@x", "My Web3 list"),
        make_activity("2024-08-15 00:00", "linkedinInviteDone", "f@x", "Web2+Web3"),
        make_activity("2024-08-12 12:00", email="f@x", campaign=None),
        # A tie for the first send, and an activity type that no metric counts.
        make_activity("2024-08-13 12:00", email="g@x"),
        make_activity("2024-08-13 12:00", email="g@x", campaign="Web2 SaaS"),
        make_activity("2024-08-13 00:00", "emailsOpened", "g@x"),
    ],
    "sequences": [
        sequence("s1"),
        sequence("s2", account=522),
        sequence("s3", account=999),
        sequence("s4", snapshot="2024-08-13"),
        sequence(None),
    ],
    "actions": [
        make_action("s1", "twice"),
        make_action("s1", "twice", "2024-08-13 10:00"),
        make_action("s2", "both", "2024-08-11 00:00", trigger_type="REPLIED"),
        make_action("s2", "response only", status="FAILED"),
        make_action(
            "s2",
            "response only",
            action_type="FOLLOW",
            status=None,
            trigger_type="REPLIED",
        ),
        make_action("s3", "other account"),
        make_action("s4", "stale sequence"),
        make_action("s1", "stale action", snapshot="2024-08-13"),
        make_action("s1", "last week", "2024-08-10 23:59:59"),
        make_action("s1", None),
        make_action(None, "no sequence"),
    ],
}

EXPECTED_DAILY_MESSAGE = """\
Daily outreach report for 2024-08-14 (week of 2024-08-11 to 2024-08-17)

Campaigns:
- Total Emails Sent: 7
- Total Replies: 1
- Total Unique Leads: 2
- Total LI Requests Sent: 1
- Total LI Messages Sent: 1

X:
- Total Unique X DMs: 2
- Total X Responses: 2
"""


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edges"), **EDGE_ROWS)


def read_published_files(output_dir: str) -> dict[str, str]:
    """Return each published file's text, keyed by its path relative to the reports directory."""
    reports_dir = Path(output_dir, "reports")
    return {
        str(path.relative_to(reports_dir)): path.read_text()
        for path in reports_dir.rglob("*.txt")
    }


@pytest.mark.parametrize(
    ("job", "this_week", "silent_week"),
    [
        (metrics.emails_sent, 7, None),
        (metrics.replies, 1, None),
        (metrics.new_leads, 2, None),
        (metrics.li_requests_sent, 1, None),
        (metrics.li_messages_sent, 1, None),
        (metrics.unique_x_dms, 2, 0),
        (metrics.x_responses, 2, 0),
    ],
)
def test_metric_values_for_active_and_empty_weeks(
    spark, edge_dir, job, this_week, silent_week
):
    result = job(spark, edge_dir, run_date=WEDNESDAY, weekly_run_date=day("2024-08-28"))
    assert collect_sorted(result) == [(this_week, silent_week)]


def test_metric_is_zero_not_null_when_week_has_other_activity(spark, edge_dir):
    assert collect_sorted(metrics.replies(spark, edge_dir, weekly_run_date=MONDAY)) == [
        (1, 0)
    ]


def test_weekly_rollup_starts_at_rolling_cutoff(spark, edge_dir):
    assert collect_sorted(rollups.activity_weekly_rollup(spark, edge_dir)) == [
        (day("2024-08-10"), 1, 0, 1, 0, 0),
        (day("2024-08-17"), 7, 1, 2, 1, 1),
        (day("2024-08-24"), 1, 0, 1, 0, 0),
    ]


def test_timestamp_week_key_matches_only_midnight_rows(spark, edge_dir):
    assert collect_sorted(rollups.activity_exact_rollup(spark, edge_dir)) == [
        (at("2024-08-10 17:00"), 1, 0, 1, 0, 0),
        (at("2024-08-17 00:00"), 1, 0, 1, 0, 1),
        (at("2024-08-17 09:00"), 3, 0, 0, 0, 0),
        (at("2024-08-17 10:30"), 1, 0, 0, 0, 0),
        (at("2024-08-17 11:00"), 0, 0, 0, 1, 0),
        (at("2024-08-17 12:00"), 2, 0, 1, 0, 0),
        (at("2024-08-17 23:59:59"), 0, 1, 0, 0, 0),
        (at("2024-08-24 00:00"), 1, 0, 1, 0, 0),
    ]
    assert collect_sorted(rollups.activity_totals_as_written(spark, edge_dir)) == [
        (1, 0, 1, 0, 1)
    ]


def test_new_lead_list_includes_first_campaign(spark, edge_dir):
    leads = new_lead_list(spark, edge_dir).filter("week_ending = '2024-08-17'")
    assert collect_sorted(leads.select("email", "campaignname", "tied_campaigns")) == [
        ("a@x", "Web3 Founders", 1),
        ("g@x", "Web2 SaaS", 2),
    ]


def test_campaign_metrics_are_stable_all_week_but_x_metrics_require_run_date_snapshot(
    spark, edge_dir
):
    run_dates = date_range(day("2024-08-11"), day("2024-08-17"))
    assert collect_sorted(
        compute_report_metrics(ReportSources.read(spark, edge_dir), run_dates)
    ) == [
        (run_date, 7, 1, 2, 1, 1, *((2, 2) if run_date == WEDNESDAY else (0, 0)))
        for run_date in run_dates
    ]


def test_rules_filter_campaigns_and_accounts(spark, edge_dir):
    rules = Rules(campaign_words=["Enterprise", "%"], accounts=[999])
    result = daily_report(spark, edge_dir, rules=rules).drop("message")
    assert collect_sorted(result) == [(1, 0, 1, 0, 0, 1, 0)]


def test_converts_sources_with_string_timestamps_and_uppercase_columns(spark, edge_dir):
    def round_trip_as_strings(table):
        cast_exprs = (
            f"string({name}) AS {name.upper()}" for name in table.report_columns
        )
        return table.convert(table.read(spark, edge_dir).selectExpr(*cast_exprs))

    sources = ReportSources(
        *map(round_trip_as_strings, (ACTIVITIES, ACTIONS, SEQUENCES))
    )
    assert collect_sorted(compute_report_metrics(sources, [WEDNESDAY])) == [
        (WEDNESDAY, 7, 1, 2, 1, 1, 2, 2)
    ]


def test_rules_reject_bare_string_for_campaign_words():
    with pytest.raises(ValueError, match="campaign_words"):
        Rules(campaign_words="Web3")


def test_closed_week_summary_covers_previous_week(spark, edge_dir):
    summary = closed_week_summary(spark, edge_dir, run_date=WEDNESDAY).filter(
        "value > 0"
    )
    assert collect_sorted(summary) == [
        (day("2024-08-10"), "emails_sent", 2, 0, None),
        (day("2024-08-10"), "new_leads", 2, 0, None),
        (day("2024-08-10"), "unique_x_dms", 1, 0, None),
    ]


def test_on_published_is_called_after_message_is_fully_written(
    spark, edge_dir, output_dir
):
    messages = []
    result = daily_report(
        spark,
        edge_dir,
        output_dir=output_dir,
        on_published=lambda publication: messages.append(
            Path(publication.path).read_text()
        ),
    )
    assert messages == [EXPECTED_DAILY_MESSAGE]
    assert read_published_files(output_dir) == {
        "daily/2024-08-14/000000001.txt": EXPECTED_DAILY_MESSAGE
    }
    metric_lines = "\n".join(
        line for line in EXPECTED_DAILY_MESSAGE.splitlines() if line.startswith("-")
    )
    assert collect_sorted(result) == [(7, 1, 2, 1, 1, 2, 2, metric_lines)]


def test_weekly_report_uses_weekly_labels_and_path(spark, edge_dir, output_dir):
    weekly_report(spark, edge_dir, output_dir=output_dir)
    [(path, text)] = read_published_files(output_dir).items()
    assert path == "weekly/2024-08-19/000000001.txt"
    assert text.startswith("Weekly outreach report for 2024-08-19")
    assert (
        "- Weekly Emails Sent: 1\n- Weekly New Leads: 1\n- Weekly Replies: 0\n" in text
    )


def test_rerun_republishes_only_when_metrics_change(spark, tables, output_dir):
    publications = []
    for new_rows in (
        EDGE_ROWS,
        {},
        {"activities": [make_activity("2024-08-14 10:00")]},
    ):
        daily_report(
            spark,
            tables(**new_rows),
            output_dir=output_dir,
            on_published=publications.append,
        )
    assert [publication.is_new for publication in publications] == [True, False, True]
    assert read_published_files(output_dir) == {
        "daily/2024-08-14/000000001.txt": EXPECTED_DAILY_MESSAGE,
        "daily/2024-08-14/000000002.txt": EXPECTED_DAILY_MESSAGE.replace(
            "Sent: 7", "Sent: 8"
        ),
    }


def test_schema_error_is_logged_and_nothing_is_published(
    spark, edge_dir, output_dir, caplog
):
    for table in (ACTIVITIES, ACTIONS, SEQUENCES):
        table.read(spark, edge_dir).drop("trigger_type").write.parquet(
            table.path(output_dir)
        )
    publications = []
    with pytest.raises(
        SchemaError, match="sequence_actions_history.trigger_type is missing"
    ):
        daily_report(
            spark, output_dir, output_dir=output_dir, on_published=publications.append
        )
    assert not publications and not read_published_files(output_dir)
    assert "daily report for 2024-08-14 failed" in caplog.text


def test_schedule_runs_only_given_dates_and_adds_weekly_report_on_monday(
    spark, edge_dir, output_dir
):
    run_dates = [MONDAY, WEDNESDAY, MONDAY]
    result = scheduled_monitoring(
        spark, edge_dir, run_dates=run_dates, output_dir=output_dir
    )
    expected = [(WEDNESDAY, "daily"), (MONDAY, "daily"), (MONDAY, "weekly")]
    assert collect_sorted(result.select("run_date", "report")) == expected
    assert set(read_published_files(output_dir)) == {
        f"{name}/{run_date}/000000001.txt" for run_date, name in expected
    }


def test_failed_daily_report_does_not_block_weekly_report(spark, edge_dir, output_dir):
    publications = []
    with stopped_at("daily"):
        scheduled_monitoring(
            spark,
            edge_dir,
            run_dates=[MONDAY],
            output_dir=output_dir,
            on_published=publications.append,
        )
    assert [publication.report for publication in publications] == ["weekly"]
    assert list(read_published_files(output_dir)) == ["weekly/2024-08-19/000000001.txt"]


def test_publication_stays_new_until_callback_succeeds(spark, edge_dir, output_dir):
    is_new_flags = []

    def flaky_callback(publication) -> None:
        is_new_flags.append(publication.is_new)
        if len(is_new_flags) == 1:
            raise ConnectionError("down")

    with pytest.raises(ConnectionError):
        daily_report(
            spark, edge_dir, output_dir=output_dir, on_published=flaky_callback
        )
    for _ in range(2):
        daily_report(
            spark, edge_dir, output_dir=output_dir, on_published=flaky_callback
        )
    assert (
        is_new_flags == [True, True, False]
        and len(read_published_files(output_dir)) == 1
    )


def test_report_supports_named_tables_epoch_timestamps_and_x_owner(
    spark, edge_dir, output_dir
):
    epoch_millis_expr = (
        "bigint(createdat - TIMESTAMP_NTZ '1970-01-01') * 1000 AS createdat"
    )
    activities = ACTIVITIES.read(spark, edge_dir).selectExpr(
        epoch_millis_expr, "type", "email", "campaignname"
    )
    activities.createOrReplaceTempView("exported_log")
    table_overrides = {"activities": "exported_log", "actions": ACTIONS.path(edge_dir)}
    with pytest.raises(SchemaError, match="createdat is bigint"):
        daily_report(spark, edge_dir, tables=ReportTables(**table_overrides))
    with pytest.raises(FileNotFoundError, match="no_such_table"):
        daily_report(spark, edge_dir, tables=ReportTables(sequences="no_such_table"))

    tables = ReportTables(**table_overrides, convert=True)
    daily_report(
        spark, edge_dir, output_dir=output_dir, x_owner="Sales team", tables=tables
    )
    assert list(read_published_files(output_dir).values()) == [
        EXPECTED_DAILY_MESSAGE.replace("X:", "X (Sales team):")
    ]


def test_feed_report_is_published_once_and_only_after_merge(spark, tables, output_dir):
    send_event = {
        "createdAt": "2024-08-20 09:00:00",
        "type": "emailsSent",
        "campaignName": "Web2",
    }
    # The first payload updates the lead's only earlier send; the last is intentionally malformed.
    feed = [
        send_event | {"id": 1, "email": "a@x"},
        send_event | {"id": 2},
        send_event | {"id": 2},
        "<html>",
    ]
    activities = [make_activity("2024-07-01 09:00", activity_id=1)]
    data_dir = tables(activities=activities, deliveries=list(map(delivery, feed)))
    with stopped_at("merged_activities"):
        feed_to_report(spark, data_dir, output_dir=output_dir)
    assert not read_published_files(output_dir)

    for _ in range(2):
        report_metrics = feed_to_report(spark, data_dir, output_dir=output_dir)
        assert collect_sorted(report_metrics) == [
            (day("2024-08-21"), 2, 0, 1, 0, 0, 0, 0)
        ]
    assert list(read_published_files(output_dir)) == ["daily/2024-08-21/000000001.txt"]
    quarantine = get_job_table(spark, output_dir, "quarantined_deliveries").read()
    assert collect_sorted(quarantine.select("payload")) == [("<html>",)]

    report_kwargs = {
        "tables": ReportTables(f"{output_dir}/merged_activities"),
        "run_date": MONDAY,
    }
    assert daily_report(spark, data_dir, **report_kwargs).first().total_emails_sent == 2
    with pytest.raises(ValueError, match="amended"):
        daily_report(spark, data_dir, first_sends_dir=output_dir, **report_kwargs)


def test_failed_report_delivery_is_retried_each_run_until_accepted(
    spark, tables, output_dir, caplog
):
    late_send = make_activity("2024-08-18 09:00", loaded_at=at("2024-08-19 00:10"))
    data_dir = tables(activities=[late_send])
    delivered = []

    def flaky_destination(post) -> None:
        if post.report == "daily" and post.run_at.minute < 10:
            raise ConnectionError("down")
        delivered.append(post)

    for until in (time(0, 0), time(0, 7), time(0, 55), time(0, 55)):
        attempts = report_redelivery(
            spark,
            data_dir,
            until=until,
            output_dir=output_dir,
            destination=flaky_destination,
        )
    assert collect_sorted(
        attempts.select("report", "run_at", "accepted", "emails_sent")
    ) == [
        ("daily", at("2024-08-19 00:00"), False, 0),
        ("daily", at("2024-08-19 00:05"), False, 0),
        ("daily", at("2024-08-19 00:10"), True, 1),
        ("weekly", at("2024-08-19 00:00"), True, 0),
    ]
    assert [post.report for post in delivered] == ["weekly", "daily"]
    assert "- Total Emails Sent: 1\n" in delivered[1].text
    assert caplog.text.count("was not accepted") == 2


def test_report_includes_loads_missing_from_first_send_table(spark, tables, output_dir):
    def load_and_count_new_leads(*new_rows: dict) -> int:
        data_dir = tables(activities=new_rows)
        return (
            daily_report(spark, data_dir, first_sends_dir=output_dir)
            .first()
            .total_unique_leads
        )

    initial_rows = [
        make_activity("2024-08-12 09:00"),
        make_activity("2024-07-01 09:00", email="old@x"),
    ]
    first_touch_incremental(
        spark, tables(activities=initial_rows), output_dir=output_dir
    )
    assert (
        load_and_count_new_leads(
            make_activity("2024-08-13 09:00", email="in the same load@x")
        )
        == 2
    )
    later_load = {"loaded_at": at("2024-08-14")}
    assert (
        load_and_count_new_leads(
            *(
                make_activity("2024-08-13", email=email, **later_load)
                for email in ("old@x", "c@x")
            )
        )
        == 3
    )
    assert (
        load_and_count_new_leads(make_activity("2024-06-01 09:00", **later_load)) == 2
    )


def test_first_send_table_rejects_mismatched_campaign_words(
    spark, edge_dir, output_dir
):
    first_touch_incremental(spark, edge_dir, output_dir=output_dir)
    rules = Rules(campaign_words=["Enterprise"])
    with pytest.raises(ValueError, match="campaign words"):
        daily_report(spark, edge_dir, first_sends_dir=output_dir, rules=rules)
    with pytest.raises(ValueError, match="campaign words"):
        first_touch_incremental(spark, edge_dir, output_dir=output_dir, rules=rules)


def test_first_touch_covers_all_campaigns_and_preserves_nulls(spark, tables):
    rows = [
        make_activity("2024-08-12 09:00"),
        make_activity("2024-08-05 09:00", campaign=None),
        make_activity("2024-08-01 09:00", "emailsOpened"),
        make_activity(None, email="A@x"),
        *(
            make_activity(timestamp, email=None)
            for timestamp in ("2024-08-03 09:00", "2024-08-02 09:00")
        ),
    ]
    assert collect_sorted(first_touch(spark, tables(activities=rows))) == [
        (None, at("2024-08-02 09:00")),
        ("A@x", None),
        ("a@x", at("2024-08-05 09:00")),
    ]


def test_selected_actions_include_all_weeks_in_run_date_snapshot(spark, edge_dir):
    current_week = day("2024-08-17")
    previous_week = day("2024-08-10")
    assert collect_sorted(
        selected_actions(spark, edge_dir).select("lead_id", "week_ending")
    ) == [
        (None, current_week),
        ("both", current_week),
        ("last week", previous_week),
        *[("response only", current_week)] * 2,
        *[("twice", current_week)] * 2,
    ]


def test_late_arriving_earlier_send_removes_new_lead_from_later_runs(spark, tables):
    late_send = make_activity(
        "2024-07-01 09:00", campaign="Enterprise", loaded_at=at("2024-08-14 00:30")
    )
    runs = monitoring_restart(
        spark, tables(activities=[make_activity("2024-08-12 09:00"), late_send])
    )
    assert [
        lead_count
        for _, lead_count in collect_sorted(runs.select("run_at", "new_leads"))
    ] == [1] * 6 + [0] * 6
