"""Tests for X account analytics against hand-computed results."""

from reachtally.plans.accounts.backlog import x_message_backlog
from reachtally.plans.accounts.outcomes import x_lead_outcomes
from reachtally.plans.accounts.performance import account_weekly_metrics, top_sequences
from tests.rows import make_action, at, day, sequence
from tests.support import collect_sorted

RUN_DATE = day("2024-08-14")
RESPONSE = {"action_type": "FOLLOW", "trigger_type": "REPLIED"}


def test_sequence_is_counted_once_per_account(spark, tables):
    data_dir = tables(
        sequences=[sequence("s", account) for account in (411, 411, 999, None)],
        actions=[
            make_action("s", "both"),
            make_action("s", "both", **RESPONSE),
            make_action("s", "silent"),
        ],
    )
    assert collect_sorted(
        account_weekly_metrics(spark, data_dir, run_date=RUN_DATE)
    ) == [(account, day("2024-08-17"), 2, 1, 1) for account in (411, 999)]


def test_top_sequences_breaks_ties_by_fewest_messages(spark, tables):
    dm_counts = {"a": 2, "b": 1, "c": 1, "d": 0}
    actions = [
        make_action(seq_id, str(lead))
        for seq_id in dm_counts
        for lead in range(dm_counts[seq_id])
    ]
    actions += [make_action(seq_id, "0", **RESPONSE) for seq_id in dm_counts]
    data_dir = tables(sequences=list(map(sequence, dm_counts)), actions=actions)
    top_df = top_sequences(spark, data_dir, run_date=RUN_DATE)
    ranked = collect_sorted(top_df["place", "sequence_id", "response_rate"])
    assert ranked == [(1, "d", None), (2, "b", 1.0), (3, "c", 1.0)]


def test_ignores_responses_before_first_message(spark, tables):
    actions = [
        make_action("s", "later", "2024-08-11 10:00", **RESPONSE),
        *[make_action("s", "later", "2024-08-12 10:00")] * 2,
        make_action("t", "later", "2024-08-12 11:30", **RESPONSE),
        make_action("s", "own row", trigger_type="REPLIED"),
        make_action("s", "never"),
        make_action("s", "not messaged", **RESPONSE),
    ]
    data_dir = tables(sequences=[sequence("s"), sequence("t", 522)], actions=actions)
    outcomes_df = x_lead_outcomes(spark, data_dir, run_date=RUN_DATE)
    response_times = collect_sorted(outcomes_df["lead_id", "dms", "hours_to_response"])
    assert response_times == [
        ("later", 1, 1.5),
        ("never", 1, None),
        ("own row", 1, 0.0),
    ]


def test_message_deduplication_prefers_terminal_status(spark, tables):
    actions = [
        make_action("s", "L", "2024-08-01 10:00", action_id=1, status="PENDING"),
        make_action("s", "L", "2024-08-01 10:00", action_id=1),
        make_action("s", "L", "2024-08-02 10:00", status="PENDING"),
        make_action("s", "L", status="FAILED"),
    ]
    data_dir = tables(sequences=[sequence("s")], actions=actions)
    backlog_df = x_message_backlog(spark, data_dir, run_date=RUN_DATE)
    assert collect_sorted(backlog_df) == [
        (411, 1, 1, 0, 1, 0.5, at("2024-08-02 10:00"))
    ]
