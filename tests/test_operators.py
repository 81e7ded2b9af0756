"""Test shared operators against brute-force references on random rows with ties and nulls."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, zip_longest

import pytest
from pyspark.sql import functions as F

from reachtally.operators import joins
from reachtally.operators.busy_keys import apply_with_skew_handling
from reachtally.operators.components import connected_components
from reachtally.operators.follow_ups import get_first_follow_ups
from reachtally.operators.timelines import (
    find_peak_windows,
    build_path_steps,
    with_latest_event,
)
from reachtally.sources.tables import ACTIVITIES
from tests.rows import at, write_tables
from tests.support import sort_rows, collect_sorted

COLUMNS = ("email", "createdat", "type", "activity_id")

# These thresholds treat all keys, only the largest key and no keys as skewed, respectively.
parametrize_skew_threshold = pytest.mark.parametrize("busy_rows", [0, 100, 10_000])


def random_events() -> list[tuple]:
    """Generate events within minutes of the Unix epoch, with about a third on one hot key."""
    rng = random.Random(5)
    events = []
    for _ in range(700):
        key = (
            "hot" if rng.random() < 1 / 3 else rng.choice([None, *map(str, range(40))])
        )
        offset = timedelta(
            seconds=15 * rng.randint(-20, 30), microseconds=rng.choice([0, 0, 1])
        )
        ts = None if rng.random() < 0.05 else at("1970-01-01") + offset
        [event_type] = rng.choices(["send", "open", "click", "reply"], [30, 15, 15, 1])
        events.append((key, ts, event_type, rng.choice([None, 1, 2])))
    return events + rng.sample(events, 100)


EVENTS = random_events()


def group_events_by_key() -> dict[str, list[tuple]]:
    """Group distinct `(time, type, id)` events by key, skipping null keys and timestamps."""
    timelines = defaultdict(list)
    for key, *event in sort_rows(set(EVENTS)):
        if key and event[0]:
            timelines[key].append(tuple(event))
    return timelines


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    rows = [dict(zip(COLUMNS, event)) for event in EVENTS]
    data_dir = write_tables(tmp_path_factory.mktemp("timelines"), activities=rows)
    return ACTIVITIES.read(spark, data_dir).select(*COLUMNS)


def test_skew_handling_routes_each_row_to_exactly_one_branch(events):
    def with_skew_flag(is_skewed):
        return lambda df: df.withColumn("is_busy", F.lit(is_skewed))

    result = apply_with_skew_handling(
        events, ["email"], with_skew_flag(False), with_skew_flag(True), busy_rows=100
    )
    assert collect_sorted(result) == sort_rows(
        (*event, event[0] == "hot") for event in EVENTS
    )


@pytest.mark.parametrize("filter_words", [1, 2**18])
@pytest.mark.parametrize("known", [[], ["hot", *map(str, range(30, 200))]])
def test_bloom_lookup_join_is_exact_regardless_of_filter_saturation(
    spark, events, monkeypatch, filter_words, known
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    lookup_df = spark.createDataFrame(
        [(key, 1) for key in (*known, None)], "email string, n int"
    )
    result = joins.bloom_lookup_join(events, lookup_df, ["email"])
    assert collect_sorted(result) == sort_rows(
        (*row, 1 if row[0] in known else None) for row in EVENTS
    )


@parametrize_skew_threshold
def test_attaches_latest_event_at_or_before_each_row(events, busy_rows):
    timelines, expected = group_events_by_key(), []
    for key, ts, event_type, activity_id in EVENTS:
        if event_type != "send":
            sends = [
                (other_ts, other_id)
                for other_ts, other_type, other_id in timelines[key]
                if other_type == "send"
            ]
            prior_sends = [
                (None, None),
                *(send for send in sends if ts and send[0] <= ts),
            ]
            expected.append((key, ts, event_type, activity_id, *prior_sends[-1]))
    is_send = F.col("type") == "send"
    result = with_latest_event(
        events, "email", "createdat", is_send, ["activity_id"], busy_rows
    )
    latest = result.select(*COLUMNS, "latest.*").toDF(*COLUMNS, "sent_at", "send_id")
    assert collect_sorted(latest) == sort_rows(expected)


@parametrize_skew_threshold
def test_path_steps_stop_at_terminal_event(events, busy_rows):
    expected = []
    for key, timeline in group_events_by_key().items():
        path = sorted({event[:2] for event in timeline})
        for (ts, event_type), next_event in zip_longest(path, path[1:]):
            if event_type == "reply":
                break
            expected.append((key, ts, event_type, next_event and next_event[1]))
    result = build_path_steps(
        events, ["email"], "createdat", "type", F.col("type") == "reply", busy_rows
    )
    assert collect_sorted(result) == sort_rows(expected)


@parametrize_skew_threshold
@pytest.mark.parametrize("length", [timedelta(seconds=15), timedelta(seconds=150)])
def test_finds_peak_window_per_key(events, busy_rows, length):
    expected = []
    for key, timeline in group_events_by_key().items():
        timestamps = [event[0] for event in timeline]
        counts = [
            sum(end - length < ts <= end for ts in timestamps) for end in timestamps
        ]
        expected.append(
            (key, max(counts), timestamps[counts.index(max(counts))], len(timestamps))
        )
    result = find_peak_windows(events, "email", "createdat", length, busy_rows)
    assert collect_sorted(result) == sort_rows(expected)


def test_finds_first_follow_up_at_or_after_start_event(events):
    expected = []
    for key, timeline in group_events_by_key().items():
        start = min(
            (ts for ts, event_type, _ in timeline if event_type == "click"),
            default=None,
        )
        follow_ups = (
            ts
            for ts, event_type, _ in timeline
            if event_type == "open" and start and ts >= start
        )
        expected.append((key, start, min(follow_ups, default=None)))
    event_type = F.col("type")
    result = get_first_follow_ups(
        events, ["email"], "createdat", event_type == "click", event_type == "open"
    )
    assert collect_sorted(result) == sort_rows(expected)


def test_connected_components_on_chain_star_ring_and_pair(spark):
    chain = range(2000)
    star = range(3000, 3500)
    ring = range(4000, 4050)
    pair = (5000, 5001)
    edges = [
        *pairwise(chain),
        *((node, star[7]) for node in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges += [pair, pair[::-1], (6000, 6000)]
    components = defaultdict(set)
    for node, label in collect_sorted(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        set(chain),
        set(star),
        set(ring),
        set(pair),
    ]
    assert all(label in nodes for label, nodes in components.items())
