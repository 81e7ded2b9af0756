"""Tests for lead analytics against hand-computed results."""

from reachtally.plans.leads.cohorts import new_lead_cohorts
from reachtally.plans.leads.contact_rules import (
    over_contacted_leads,
    sends_after_opt_out,
)
from reachtally.plans.leads.identity import lead_identity_groups
from reachtally.plans.leads.reach import lead_lifecycle, rolling_reach
from tests.rows import make_activity, at, day
from tests.support import collect_sorted


def test_rolling_reach_counts_lead_for_7_and_28_days_after_last_email(spark, tables):
    rows = [make_activity("2024-07-01 23:59"), make_activity("2024-07-11 00:00")]
    dates, reach_1d, reach_7d, reach_28d = zip(
        *collect_sorted(rolling_reach(spark, tables(activities=rows)))
    )
    assert (dates[0], dates[-1]) == (day("2024-07-01"), day("2024-08-07"))
    assert reach_1d == (1,) + (0,) * 9 + (1,) + (0,) * 27
    assert reach_7d == (1,) * 7 + (0,) * 3 + (1,) * 7 + (0,) * 21
    assert reach_28d == (1,) * 38


def test_lifecycle_tracks_new_retained_lapsed_and_reactivated_leads(spark, tables):
    rows = [
        make_activity(f"2024-07-{day_of_month} 09:00")
        for day_of_month in ("06", "07", "22")
    ]
    assert collect_sorted(lead_lifecycle(spark, tables(activities=rows))) == [
        (day("2024-07-06"), 1, 0, 0, 0),
        (day("2024-07-13"), 0, 1, 0, 0),
        (day("2024-07-20"), 0, 0, 0, 1),
        (day("2024-07-27"), 0, 0, 1, 0),
        (day("2024-08-03"), 0, 0, 0, 1),
    ]


def test_reply_at_exactly_168_hours_falls_in_second_week(spark, tables):
    replies = {
        "at once": ["2024-07-01 09:00"],
        "just in time": ["2024-07-08 08:59:59.999999"],
        "on the edge": ["2024-07-08 09:00"],
        "before and after": ["2024-06-30 09:00", "2024-07-20 09:00"],
        "only before": ["2024-06-30 09:00"],
    }
    rows = [make_activity("2024-07-01 09:00", email=email) for email in replies]
    rows += [
        make_activity(ts, "emailsReplied", email)
        for email in replies
        for ts in replies[email]
    ]
    assert collect_sorted(
        new_lead_cohorts(spark, tables(activities=rows), weeks=3)
    ) == [
        (day("2024-07-06"), 1, 5, 2, 0.4),
        (day("2024-07-06"), 2, 5, 3, 0.6),
        (day("2024-07-06"), 3, 5, 4, 0.8),
    ]


def test_rolling_window_excludes_sends_exactly_168_hours_old(spark, tables):
    def make_sends(email, first_sent_at):
        return [
            make_activity(ts, email=email)
            for ts in (first_sent_at, *["2024-07-08 09:00"] * 4)
        ]

    rows = (
        make_sends("over", "2024-07-01 09:00:00.000001")
        + make_sends("edge", "2024-07-01 09:00") * 2
    )
    flagged_df = over_contacted_leads(spark, tables(activities=rows))
    assert collect_sorted(flagged_df) == [("over", 5, at("2024-07-08 09:00"), 5)]


def test_opt_out_applies_to_normalized_email_across_campaigns(spark, tables):
    rows = [
        make_activity("2024-07-01 09:00", "emailsUnsubscribed", "É@x "),
        make_activity("2024-07-05 09:00", "emailsUnsubscribed", "é@x"),
        make_activity("2024-07-01 09:00", email="é@x"),
        *[make_activity("2024-07-02 09:00", email=" É@X", campaign="Enterprise")] * 2,
        make_activity("2024-07-03 09:00", email="é@x", campaign=None),
        make_activity("2024-07-01 09:00", "emailsUnsubscribed", " "),
        make_activity("2024-07-02 09:00", email=""),
    ]
    assert collect_sorted(sends_after_opt_out(spark, tables(activities=rows))) == [
        ("é@x", at("2024-07-01 09:00"), 2, 1, at("2024-07-03 09:00"))
    ]


def test_identity_groups_link_emails_by_lead_id_ignoring_nulls_and_blanks(
    spark, tables
):
    emails_by_lead_id = {
        1: ["c@x", "B@x"],
        2: ["b@x ", "a@x", " "],
        3: [" ", "d@x"],
        None: ["a@x", "e@x"],
    }
    rows = [
        make_activity(None, "emailsOpened", email, leadid=lead_id)
        for lead_id, emails in emails_by_lead_id.items()
        for email in emails
    ]
    rows.append(make_activity("2024-07-01 09:00", email="C@X"))
    assert collect_sorted(lead_identity_groups(spark, tables(activities=rows))) == [
        *(
            (address, "a@x", 3, at("2024-07-01 09:00"))
            for address in ("a@x", "b@x", "c@x")
        ),
        ("d@x", "d@x", 1, None),
        ("e@x", "e@x", 1, None),
    ]
