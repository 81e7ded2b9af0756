"""Test the data quality checks against hand-computed results."""

from reachtally.plans.quality.audits import new_leads_normalised, send_count_audit
from reachtally.plans.quality.freshness import load_freshness
from reachtally.plans.quality.reconciliation import feed_reconciliation
from reachtally.plans.quality.snapshots import orphan_actions, snapshot_readiness
from reachtally.plans.quality.validation import source_validation
from reachtally.plans.quality.volume import volume_alerts
from tests.rows import make_action, make_activity, at, day, delivery, sequence
from tests.support import collect_sorted


def test_column_profile_counts_rows_and_distinct_values(spark, tables):
    rows = [
        make_activity(None, email=email)
        for email in (None, "", "", " ", "a ", "a\t", "a", "A")
    ]
    profile = source_validation(spark, tables(activities=rows)).filter(
        "column_name = 'email'"
    )
    assert collect_sorted(profile) == [("campaign_activities", "email", 8, 1, 2, 2, 6)]


def test_snapshot_is_flagged_short_only_when_it_shrinks_over_ten_percent(spark, tables):
    ids_by_day = {
        12: range(10),
        13: range(9),
        14: [*range(8), 0],
        15: [*range(8), 0],
        16: range(8),
    }
    data_dir = tables(
        sequences=[
            sequence("s", snapshot=f"2024-08-{day_of_month}")
            for day_of_month in (13, 14, 15)
        ],
        actions=[
            make_action(
                "s", "L", snapshot=f"2024-08-{day_of_month}", action_id=action_id
            )
            for day_of_month in ids_by_day
            for action_id in ids_by_day[day_of_month]
        ],
    )
    assert collect_sorted(
        snapshot_readiness(spark, data_dir, last_date=day("2024-08-17"))
    ) == [
        (day("2024-08-13"), 1, 9, 9, 1, "ok"),
        (day("2024-08-14"), 1, 9, 8, 1, "short"),
        (day("2024-08-15"), 1, 9, 8, 0, "repeated"),
        (day("2024-08-16"), 0, 8, 8, 0, "missing"),
        (day("2024-08-17"), 0, 0, 0, 8, "missing"),
    ]


def test_orphan_actions_report_latest_prior_sequence_snapshot(spark, tables):
    snapshots = [
        sequence("gone", snapshot=f"2024-08-{day_of_month}")
        for day_of_month in (11, 12, 15)
    ]
    data_dir = tables(
        sequences=[*snapshots, sequence("here", account=None), sequence(None)],
        actions=[
            make_action(sequence_id, lead)
            for sequence_id in ("gone", "here", None)
            for lead in ("L", None)
        ],
    )
    assert collect_sorted(orphan_actions(spark, data_dir)) == [
        (day("2024-08-14"), None, 2, 1, None),
        (day("2024-08-14"), "gone", 2, 1, day("2024-08-12")),
    ]


def test_send_count_audit_reports_each_rule_in_separate_column(spark, tables):
    rows = [
        *[make_activity("2024-08-12 00:00")] * 2,
        make_activity("2024-08-17 17:00"),
        make_activity("2024-08-12 09:00", campaign="wEB2"),
        make_activity("2024-08-12 09:00", campaign="Ｗｅｂ3"),
    ]
    assert collect_sorted(send_count_audit(spark, tables(activities=rows))) == [
        (day("2024-08-17"), 3, 2, 2, 2, 4),
        (day("2024-08-24"), 0, 0, 0, 1, 0),
    ]


def test_first_sends_are_recomputed_for_normalised_emails(spark, tables):
    rows = [
        make_activity("2024-08-12 09:00", email=email)
        for email in ("a@x", "", "b@x", "B@x ")
    ]
    rows.append(make_activity("2024-07-01 09:00", email="A@X", campaign="Enterprise"))
    result = new_leads_normalised(spark, tables(activities=rows))
    assert collect_sorted(result) == [(day("2024-08-17"), 4, 1)]


def test_no_volume_alert_at_exactly_half_or_double_baseline(spark, tables):
    counts = {
        "emailsReplied": 0,
        "emailsSent": 1,
        "linkedinInviteDone": 4,
        "linkedinSent": 5,
    }
    rows = [make_activity("2024-07-15 09:00", event_type) for event_type in counts] * 8
    rows += [
        make_activity("2024-08-12 09:00", event_type)
        for event_type in counts
        for _ in range(counts[event_type])
    ]
    monday = day("2024-08-12")
    result = volume_alerts(
        spark, tables(activities=rows), first_date=monday, last_date=monday
    )
    expected_alerts = ["low", "none", "none", "high"]
    assert [row[3:] for row in collect_sorted(result)] == [
        (2.0, alert) for alert in expected_alerts
    ]


def test_freshness_reports_idle_minutes_for_stalled_loader(spark, tables):
    load_times = ("00:05", "00:05", "14:05", "20:00")
    rows = [
        make_activity(None, loaded_at=at(f"2024-08-12 {load_time}"))
        for load_time in load_times
    ]
    assert collect_sorted(
        load_freshness(spark, tables(activities=rows), last_date=day("2024-08-14"))
    ) == [
        (day("2024-08-13"), 4, 3, 840, 240),
        (day("2024-08-14"), 0, 0, 1440, 1440),
    ]


def test_delivery_reconciles_if_any_logged_row_matches(spark, tables):
    created_at = "2024-08-20 09:00:00"
    logged = [(1, None), (1, "renamed"), (2, "renamed"), (4, None)]
    data_dir = tables(
        activities=[
            make_activity(created_at, None, None, campaign, activity_id=key)
            for key, campaign in logged
        ],
        deliveries=[
            delivery({"id": key, "createdAt": created_at}) for key in (1, 1, 2, 3)
        ],
    )
    assert collect_sorted(feed_reconciliation(spark, data_dir)) == [
        (day("2024-08-20"), 3, 1, 1, 1)
    ]
