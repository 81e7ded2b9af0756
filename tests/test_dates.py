"""Tests for reporting weeks and wall-clock timestamp arithmetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reachtally.functions import dates
from reachtally.functions.dates import timestamp_ntz_literal
from tests.rows import at, day
from tests.support import collect_sorted, settings

ZONE = "America/Los_Angeles"


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/Los_Angeles"])
def evaluate(spark, request):
    """Yield a function that evaluates column expressions, parametrized by session time zone."""
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield lambda *columns: collect_sorted(spark.range(1).select(F.array(*columns)))[
            0
        ][0]


def test_weeks_run_from_sunday_to_saturday(spark):
    days = dates.date_range(date(1969, 12, 20), date(1970, 1, 10))
    days += dates.date_range(date(2024, 2, 20), date(2024, 3, 20))
    weeks_df = spark.createDataFrame(zip(days), "day date").select(
        "day", dates.week_ending("day")
    )
    for input_date, saturday in collect_sorted(weeks_df):
        assert (
            saturday
            == dates.week_end(input_date)
            == dates.sunday_of(input_date) + 6 * dates.DAY
        )
        assert saturday.isoweekday() == 6
        assert 0 <= (saturday - input_date).days <= 6


def test_week_ends_at_last_microsecond_of_saturday(evaluate):
    boundary_times = [
        timestamp_ntz_literal(at("2024-08-17 23:59:59.999999")),
        timestamp_ntz_literal(at("2024-08-18")),
    ]
    assert evaluate(*map(dates.week_ending, boundary_times)) == [
        day("2024-08-17"),
        day("2024-08-24"),
    ]
    assert evaluate(
        *(dates.is_in_run_weeks([day("2024-08-11")], ts) for ts in boundary_times)
    ) == [1, 0]


@pytest.mark.parametrize("skipped_on", ["2024-03-10", "2024-03-31"])
def test_timestamps_in_dst_gap_are_not_shifted(evaluate, skipped_on):
    timestamp = at(f"{skipped_on} 02:30:00.000001")
    timestamp_col = timestamp_ntz_literal(timestamp)
    assert evaluate(
        dates.week_ending_moment(timestamp_col), dates.hour_start(timestamp_col)
    ) == [
        timestamp + 6 * dates.DAY,
        at(f"{skipped_on} 02:00"),
    ]
    interval = timestamp_ntz_literal(day(skipped_on)), timestamp_ntz_literal(
        at(f"{skipped_on} 04:30")
    )
    assert evaluate(dates.hours_between(*interval)) == [4.5]


def test_to_utc_uses_pre_transition_offset_for_dst_gap_and_overlap(evaluate):
    local_times = [
        timestamp_ntz_literal(at("2024-03-10 02:30")),
        timestamp_ntz_literal(at("2024-11-03 01:30")),
    ]
    utc_times = evaluate(*(dates.to_utc(ts, ZONE) for ts in local_times))
    assert utc_times == [at("2024-03-10 10:30"), at("2024-11-03 08:30")]


@pytest.mark.parametrize(
    ("zone", "cutoff"), [(ZONE, "2024-08-06 17:00"), ("Asia/Tokyo", "2024-08-07 09:00")]
)
def test_rolling_cutoff_is_midnight_utc_one_week_earlier(evaluate, zone, cutoff):
    boundary_times = [at(cutoff) - at(cutoff).resolution, at(cutoff)]
    predicates = (
        dates.is_since_rolling_cutoff(
            timestamp_ntz_literal(ts), day("2024-08-14"), zone
        )
        for ts in boundary_times
    )
    assert evaluate(*predicates) == [False, True]
