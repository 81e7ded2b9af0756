"""Model tests using brute-force references, holdout data and injected signals."""

import random
from collections import Counter, defaultdict
from itertools import groupby, zip_longest
from statistics import fmean

import pandas as pd
import pytest

from reachtally.functions.dates import date_range
from reachtally.plans.models.anomalies import campaign_anomaly_scores
from reachtally.plans.models.forecast import (
    volume_forecast_backtest,
    weekly_volume_forecast,
)
from reachtally.plans.models.propensity import (
    fit_reply_model,
    build_lead_outcomes,
    load_reply_model,
    reply_propensity,
    score_leads,
)
from reachtally.plans.models.send_times import (
    recommend_slots,
    send_time_recommendation,
    aggregate_slot_stats,
)
from reachtally.plans.models.transitions import REPLY_TYPES, reply_chance_by_activity
from reachtally.sources.tables import ACTIVITIES
from tests.rows import make_activity, day
from tests.support import assert_same_rows, sort_rows, collect_sorted, query_duckdb


def iterate_reply_probabilities(data_dir: str) -> list[tuple]:
    """Compute reference reply probabilities by fixed-point iteration over transition counts."""
    steps_sql = """
        SELECT DISTINCT campaignname, leadid, createdat, type FROM campaign_activities
        WHERE COLUMNS(['campaignname', 'leadid', 'createdat', 'type']) IS NOT NULL
    """
    transitions = defaultdict(Counter)
    for (campaign, _), path in groupby(
        query_duckdb(data_dir, steps_sql), key=lambda step: step[:2]
    ):
        event_types = [step[3] for step in path]
        for event_type, next_type in zip_longest(event_types, event_types[1:]):
            if event_type in REPLY_TYPES:
                break
            transitions[campaign, event_type][campaign, next_type] += 1
    probabilities = defaultdict(float)
    probabilities.update(
        {
            (campaign, event_type): 1.0
            for campaign, _ in transitions
            for event_type in REPLY_TYPES
        }
    )
    for _ in range(1000):
        for state, counts in transitions.items():
            probabilities[state] = fmean(
                [probabilities[next_state] for next_state in counts], counts.values()
            )
    return sort_rows(
        (*state, counts.total(), probabilities[state])
        for state, counts in transitions.items()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_reply_probabilities_match_fixed_point_iteration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = collect_sorted(reply_chance_by_activity(spark, data_dir))
    expected = iterate_reply_probabilities(data_dir)
    assert_same_rows(actual, expected)
    assert [row[3] == 0 for row in actual] == [row[3] == 0 for row in expected]


def test_reply_model_ranks_holdout_leads_and_is_persisted(
    spark, large_sample_dir, output_dir
):
    outcomes_sql = """
        WITH leads AS (
            SELECT email, min(createdat) AS first_sent FROM campaign_activities
            WHERE type = 'emailsSent' AND email IS NOT NULL GROUP BY email
        )
        SELECT email, first_sent, EXISTS (
            SELECT 1 FROM campaign_activities AS a
            WHERE a.email = leads.email AND type = 'emailsReplied'
                AND createdat BETWEEN first_sent AND first_sent + INTERVAL 336 HOUR
        )
        FROM leads WHERE CAST(first_sent AS DATE) BETWEEN '2024-07-15' AND '2024-08-04'
    """
    leads = query_duckdb(large_sample_dir, outcomes_sql)
    scored = collect_sorted(
        reply_propensity(spark, large_sample_dir, output_dir=output_dir)
    )
    assert [row[:2] for row in scored] == [row[:2] for row in leads]

    scores = pd.Series([row[2] for row in scored])
    replied = pd.Series([row[2] for row in leads])
    roc_auc = (scores.rank()[replied].mean() - (replied.sum() + 1) / 2) / (
        ~replied
    ).sum()
    assert roc_auc >= 0.6
    assert scores.mean() == pytest.approx(replied.mean(), abs=0.05)

    model, metrics = load_reply_model(spark, output_dir)
    assert metrics["roc_auc"] == pytest.approx(roc_auc, abs=0.005)
    rescored = score_leads(
        model, build_lead_outcomes(ACTIVITIES.read(spark, large_sample_dir))
    )
    assert set(scored) <= set(
        collect_sorted(rescored.select("email", "first_email_sent", "score"))
    )


def test_reply_model_converges_in_few_iterations(spark, large_sample_dir):
    leads = build_lead_outcomes(ACTIVITIES.read(spark, large_sample_dir))
    assert fit_reply_model(leads).regression.summary.numIterations <= 12


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_reply_model_converges_with_few_or_no_replies(spark, request, folder):
    leads = build_lead_outcomes(ACTIVITIES.read(spark, request.getfixturevalue(folder)))
    regression = fit_reply_model(leads).regression
    assert regression.summary.numIterations < regression.getMaxIter()


def test_reply_scores_ignore_replies_after_training_period(spark, tables):
    rows = [
        make_activity("2024-07-20 09:00", email=email, campaign=None)
        for email in ("", "info@new")
    ]
    rows.append(make_activity("2024-07-20 09:00", email="ann@new"))
    for i in range(80):
        rows += [
            make_activity("2024-06-30 09:00", email=f"{local_part}@{i}")
            for local_part in ("ann", "info")
        ]
        rows.append(make_activity("2024-07-14 09:00", "emailsReplied", f"ann@{i}"))
    before = collect_sorted(reply_propensity(spark, tables(activities=rows)))
    scores = {email: score for email, _, score in before}
    assert 0 < scores["info@new"] < scores[""] < scores["ann@new"] < 1

    later_replies = [
        make_activity("2024-07-21 09:00", "emailsReplied", f"info@{domain}")
        for domain in ("new", 1)
    ]
    assert_same_rows(
        collect_sorted(reply_propensity(spark, tables(activities=later_replies))),
        before,
    )


def test_smallest_campaign_affects_scores_at_high_cardinality(spark, tables):
    rows = []
    for i in range(1_200):
        campaign, num_leads, num_replies = f"Web3 {i}", *((24, 4) if i else (8, 8))
        for lead in range(num_leads):
            email = f"{i}.{lead}@x"
            rows.append(
                make_activity("2024-06-03 09:00", email=email, campaign=campaign)
            )
            rows += [make_activity("2024-06-04 09:00", "emailsReplied", email)] * (
                lead < num_replies
            )
        rows.append(
            make_activity("2024-07-22 09:00", email=f"{i}.99@x", campaign=campaign)
        )
    scored = reply_propensity(spark, tables(activities=rows))
    scores = {email: score for email, _, score in collect_sorted(scored)}
    assert scores.pop("0.99@x") > 0.25
    assert list(scores.values()) == pytest.approx([1 / 6] * 1_199, abs=0.01)


def test_next_week_forecast_error_is_within_tolerance(spark, large_sample_dir):
    forecasts = weekly_volume_forecast(spark, large_sample_dir).toPandas()
    actuals_sql = """
        SELECT CAST(createdat AS DATE) AS day, type, count(*) FROM campaign_activities
        WHERE regexp_matches(campaignname, 'Web[23]') AND day BETWEEN '2024-08-11' AND '2024-08-17'
            AND type IN ('emailsSent', 'emailsReplied', 'linkedinSent', 'linkedinInviteDone')
        GROUP BY ALL
    """
    daily_counts = forecasts[["activity_date", "type", "actual"]].itertuples(
        index=False, name=None
    )
    assert sort_rows(daily_counts) == query_duckdb(large_sample_dir, actuals_sql)
    forecasts["error"] = (forecasts.forecast - forecasts.actual).abs()
    totals = forecasts.groupby("type")[["actual", "error"]].sum().query("actual >= 400")
    assert len(totals) and (totals.error <= 0.2 * totals.actual).all()


def test_forecast_beats_seasonal_naive_baseline_in_backtest(spark, large_sample_dir):
    backtest = volume_forecast_backtest(spark, large_sample_dir).toPandas()
    assert len(backtest) == 12 * 4 and backtest.week_ending.max() == day("2024-08-10")
    assert backtest.forecast_error.sum() < backtest.repeat_error.sum()


def test_forecast_ignores_outliers_and_target_week_data(spark, tables):
    outliers = {day("2024-08-06"): 0, day("2024-08-08"): 400, day("2024-08-12"): 900}
    rows = [
        make_activity(f"{date} 09:00")
        for date in date_range(day("2024-06-30"), day("2024-08-12"))
        for _ in range(outliers.get(date, 50 if date.weekday() < 5 else 5))
    ]
    forecasts = weekly_volume_forecast(spark, tables(activities=rows))
    sends = collect_sorted(forecasts.where("type = 'emailsSent'"))
    assert [row[3] for row in sends] == pytest.approx([5, 50, 50, 50, 50, 50, 5])
    assert [
        row[2:] for row in collect_sorted(forecasts.where("type != 'emailsSent'"))
    ] == [(0, 0.0)] * 21


def test_anomaly_scores_flag_distribution_shifts_but_not_volume_spikes(spark, tables):
    rng = random.Random(7)
    event_types = ["emailsSent", "emailsOpened", "emailsBounced", "emailsReplied"]
    baselines = {"steady": [60, 33, 2, 5], "always bouncing": [55, 15, 28, 2]}
    anomalies = {("steady", 10): [55, 15, 28, 2], ("steady", 20): [93, 0, 2, 5]}
    rows = [
        make_activity("2024-07-01 09:00", "emailsBounced", campaign="one row"),
        make_activity(None),
    ]
    for campaign, weights in baselines.items():
        for day_of_month in range(1, 31):
            volume = 2000 if day_of_month == 5 else 200
            for event_type in rng.choices(
                event_types, anomalies.get((campaign, day_of_month), weights), k=volume
            ):
                rows.append(
                    make_activity(
                        f"2024-07-{day_of_month:02} 09:00",
                        event_type,
                        campaign=campaign,
                    )
                )
    scored = campaign_anomaly_scores(spark, tables(activities=rows)).toPandas()
    assert len(scored) == 61 and scored.score.is_monotonic_decreasing
    alerts = scored[scored.alert][["campaignname", "activity_date", "signal"]]
    assert sort_rows(alerts.itertuples(index=False, name=None)) == [
        ("steady", day("2024-07-10"), "bounces high"),
        ("steady", day("2024-07-20"), "opens low"),
    ]


def make_sends_and_replies(
    campaign: str, sent_at: str, num_sends: int, num_replies: int
) -> list[dict]:
    """Build sends to unique addresses at `sent_at`, plus replies from the first `num_replies`."""
    emails = [f"{campaign} {sent_at} {i}" for i in range(num_sends)]
    return [
        make_activity(sent_at, "emailsSent", email, campaign) for email in emails
    ] + [
        make_activity("2024-07-08 12:00", "emailsReplied", email, campaign)
        for email in emails[:num_replies]
    ]


def test_send_time_separates_slot_effect_from_campaign_effect(spark, tables):
    rows = [
        *make_sends_and_replies("cold", "2024-07-02 09:30", 1000, 200),
        *make_sends_and_replies("cold", "2024-07-04 16:30", 1000, 50),
        *make_sends_and_replies("warm", "2024-07-04 16:30", 1000, 500),
        *make_sends_and_replies("warm", "2024-07-05 20:30", 1000, 400),
        *make_sends_and_replies("young", "2024-07-05 20:30", 1, 0),
        *make_sends_and_replies("cut", "2024-07-06 00:00", 1, 0),
    ]
    recommendations = send_time_recommendation(spark, tables(activities=rows))
    assert collect_sorted(
        recommendations.select("campaignname", "weekday", "hour")
    ) == [(campaign, "Tuesday", 9) for campaign in ("cold", "cut", "warm", "young")]


def test_send_time_uses_campaign_rates_but_discounts_small_samples(spark, tables):
    rows = [
        *make_sends_and_replies("usual", "2024-07-02 09:30", 10_000, 2300),
        *make_sends_and_replies("usual", "2024-07-02 16:30", 10_000, 1700),
        *make_sends_and_replies("night", "2024-07-02 09:30", 2000, 300),
        *make_sends_and_replies("night", "2024-07-02 16:30", 2000, 500),
        *make_sends_and_replies("night", "2024-07-02 03:30", 20, 12),
    ]
    recommendations = send_time_recommendation(spark, tables(activities=rows))
    assert collect_sorted(recommendations.select("campaignname", "hour")) == [
        ("night", 16),
        ("usual", 9),
    ]


def test_reply_is_attributed_to_send_with_same_lead_id(spark, tables):
    morning = make_activity("2024-07-02 09:30", leadid=1)
    evening = make_activity("2024-07-02 21:30", leadid=2)
    reply = make_activity("2024-07-03 07:00", "emailsReplied", leadid=1)
    activities = ACTIVITIES.read(
        spark, tables(activities=[morning, morning, evening, reply])
    )
    assert collect_sorted(
        aggregate_slot_stats(activities)["hour", "sends", "answered"]
    ) == [(9, 1, 1), (21, 1, 0)]


def test_recommended_hours_improve_holdout_reply_rate(spark, large_sample_dir):
    activities = ACTIVITIES.read(spark, large_sample_dir)
    recommendations = recommend_slots(
        aggregate_slot_stats(activities.where("createdat < '2024-06-16'"))
    ).toPandas()
    holdout = aggregate_slot_stats(
        activities.where("createdat >= '2024-06-16'")
    ).toPandas()
    hourly_totals = holdout.groupby("hour")[["sends", "answered"]].sum()
    recommended_reply_rate = recommendations.hour.map(
        hourly_totals.answered / hourly_totals.sends
    ).mean()
    assert recommended_reply_rate > 1.05 * holdout.answered.sum() / holdout.sends.sum()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "in_range"),
    [
        (reply_propensity, "score BETWEEN 0 AND 1"),
        (weekly_volume_forecast, "forecast BETWEEN 0 AND 1000"),
        (campaign_anomaly_scores, "score BETWEEN 0 AND 1000"),
        (send_time_recommendation, "expected_reply_rate BETWEEN 0 AND 1 AND hour < 24"),
    ],
)
def test_model_outputs_stay_in_range_on_degenerate_input(
    spark, request, folder, job, in_range
):
    range_checks = collect_sorted(
        job(spark, request.getfixturevalue(folder)).selectExpr(in_range)
    )
    assert set(range_checks) <= {(True,)} and (range_checks or folder == "empty_dir")
