"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import pytest

from reachtally.functions.dates import week_end
from reachtally.plans.estimates.load_delay import QUANTILES, approx_load_delay
from reachtally.plans.estimates.reach import approx_weekly_reach, approx_x_reach
from reachtally.plans.estimates.recipients import approx_frequent_recipients
from tests.rows import make_activity, day
from tests.support import collect_sorted, query_duckdb


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def assert_frequent_recipients(spark, data_dir: str) -> None:
    query = "SELECT email FROM campaign_activities WHERE type = 'emailsSent' AND email IS NOT NULL"
    exact_counts = Counter(email for (email,) in query_duckdb(data_dir, query))
    total = exact_counts.total()
    actual = collect_sorted(approx_frequent_recipients(spark, data_dir))
    actual_emails = {email for email, _, _ in actual}
    assert len(actual_emails) == len(actual)
    assert {
        email for email, count in exact_counts.items() if count >= 0.003 * total
    } <= actual_emails
    for email, estimate, total_sends in actual:
        assert exact_counts[email] >= 0.002 * total
        assert abs(estimate - exact_counts[email]) <= 0.001 * total
        assert total_sends == total


def test_weekly_and_cumulative_reach(spark, data_dir):
    emails_by_week = defaultdict(list)
    query = """
        SELECT CAST(createdat AS DATE), email FROM campaign_activities
        WHERE type = 'emailsSent' AND regexp_matches(campaignname, 'Web[23]')
            AND email IS NOT NULL AND createdat IS NOT NULL
    """
    for sent_on, email in query_duckdb(data_dir, query):
        emails_by_week[week_end(sent_on)].append(email)
    expected, seen_emails = [], set()
    for week, emails in emails_by_week.items():
        seen_emails.update(emails)
        expected.append(
            (week, len(emails), about(len(set(emails))), about(len(seen_emails)))
        )
    assert collect_sorted(approx_weekly_reach(spark, data_dir)) == expected


def test_cumulative_reach_uses_persisted_sketches(spark, tables, output_dir):
    def make_sends(sent_at, recipient_ids):
        return [make_activity(sent_at, email=f"p{i}@x") for i in recipient_ids]

    july_dir = tables(activities=make_sends("2024-07-01 09:00", range(30)))
    approx_weekly_reach(spark, july_dir, output_dir=output_dir)
    ignored_late_rows = make_sends("2024-07-01 09:00", range(100, 200))
    data_dir = tables(
        activities=make_sends("2024-08-12 09:00", range(20, 60)) + ignored_late_rows
    )
    reach_df = approx_weekly_reach(
        spark, data_dir, weeks=[day("2024-08-12")], output_dir=output_dir
    )
    assert collect_sorted(reach_df) == [
        (day("2024-07-06"), 30, 30, 30),
        (day("2024-08-17"), 40, 40, 60),
    ]


def test_reach_per_account(spark, data_dir):
    query = """
        SELECT
            twitter_oauth_id,
            count(DISTINCT a.updated_date),
            count(DISTINCT lead_id)
                FILTER (action_type = 'SEND_TWITTER_DM' AND a.status = 'SUCCESS'),
            count(DISTINCT lead_id) FILTER (trigger_type = 'REPLIED')
        FROM sequence_actions_history AS a
        JOIN outreach_sequences AS s ON uuid = sequence_id AND a.updated_date = s.updated_date
        WHERE twitter_oauth_id IS NOT NULL
        GROUP BY twitter_oauth_id
    """
    assert collect_sorted(approx_x_reach(spark, data_dir)) == [
        (account, snapshots, about(messaged), about(responding))
        for account, snapshots, messaged, responding in query_duckdb(data_dir, query)
    ]


def test_load_delay_quantile_rank_error_is_within_half_percent(spark, data_dir):
    delays_by_week = defaultdict(list)
    query = "SELECT createdat, loaded_at FROM campaign_activities WHERE createdat IS NOT NULL"
    for created, loaded in query_duckdb(data_dir, query):
        delay = loaded.replace(tzinfo=UTC) - created.replace(
            tzinfo=ZoneInfo("America/Los_Angeles")
        )
        delays_by_week[week_end(created.date())].append(delay / timedelta(minutes=1))
    actual = collect_sorted(approx_load_delay(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (week, len(delays)) for week, delays in delays_by_week.items()
    ]
    for week, count, *estimates in actual:
        delays = sorted(delays_by_week[week])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            lower_bound = delays[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = delays[min(math.ceil((quantile + 0.005) * count), count - 1)]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_frequent_recipients(spark, data_dir):
    assert_frequent_recipients(spark, data_dir)


def test_recipients_near_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, tables
):
    emails = [""] * 300 + [f"over{i}@x" for i in range(40)] * 300
    emails += [f"under{i}@x" for i in range(40)] * 199
    emails += [f"once{i}@x" for i in range(100_000 - len(emails))]
    random.Random(1).shuffle(emails)
    for part in range(4):
        data_dir = tables(
            activities=[make_activity(None, email=email) for email in emails[part::4]]
        )
    assert_frequent_recipients(spark, data_dir)
