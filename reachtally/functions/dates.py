"""Reporting weeks and wall-clock arithmetic.

Weeks run from Sunday to Saturday and are labelled by their Saturday. Times are `timestamp_ntz`.
`date_trunc`, `timestampdiff` and `datetime` literals convert these through the session time zone
and shift values near a DST transition, so jobs use the expressions in this module instead.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = date(1970, 1, 1)


def sunday_of(day: date) -> date:
    """Return the Sunday that starts the week containing `day`."""
    return day - DAY * (day.isoweekday() % 7)


def week_end(day: date) -> date:
    """Return the Saturday that ends the week containing `day`."""
    return sunday_of(day) + 6 * DAY


def date_range(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    return [start + DAY * offset for offset in range((end - start).days + 1)]


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(moment: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return _to_column(moment).cast("date")


def week_ending(moment: Column | str) -> Column:
    """Return the week-ending date (Saturday) for a timestamp or date."""
    return F.next_day(F.date_sub(to_calendar_date(moment), 1), "Sat")


def week_ending_moment(moment: Column | str) -> Column:
    """Shift a timestamp forward to its week's Saturday, keeping the time of day."""
    return _to_column(moment) + F.make_dt_interval(
        F.datediff(week_ending(moment), to_calendar_date(moment))
    )


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def epoch_seconds(moment: Column | str) -> Column:
    """Return wall-clock seconds since the epoch as an exact decimal, for window frame bounds."""
    return (_to_column(moment) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")


def minute_bucket(moment: Column | str) -> Column:
    """Return a timestamp's one-minute bucket index, which is non-decreasing over time."""
    return F.floor(
        (_to_column(moment) - timestamp_ntz_literal(_EPOCH)).cast("long") / 60
    )


def is_midnight(moment: Column | str) -> Column:
    """Check whether a timestamp is exactly 00:00:00.000000."""
    return _to_column(moment) == to_calendar_date(moment).cast("timestamp_ntz")


def is_in_date_range(moment: Column | str, start: date, end: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    return (_to_column(moment) >= timestamp_ntz_literal(start)) & is_on_or_before(
        moment, end
    )


def is_in_run_weeks(
    run_dates: Sequence[date], moment: Column | str = "createdat"
) -> Column:
    """Check whether a timestamp is in the weeks spanning the earliest to the latest run date."""
    return is_in_date_range(moment, sunday_of(min(run_dates)), week_end(max(run_dates)))


def is_on_or_before(moment: Column | str, end: date) -> Column:
    """Check whether a timestamp falls on or before the date `end`."""
    return _to_column(moment) < timestamp_ntz_literal(end + DAY)


def to_utc(moment: Column | str, zone: str) -> Column:
    """Convert a wall-clock timestamp in `zone` to UTC.

    Nonexistent or ambiguous times at a DST transition use the offset in effect before it.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), moment)


def is_since_rolling_cutoff(moment: Column | str, run_date: date, zone: str) -> Column:
    """Check whether a local timestamp is at or after midnight UTC one week before `run_date`.

    UTC offsets are always under a day, so the extra lower bound does not change the result. Unlike
    the time zone conversion, it can be pushed down to the scan.
    """
    cutoff = run_date - WEEK
    pushdown_filter = _to_column(moment) >= timestamp_ntz_literal(cutoff - DAY)
    return pushdown_filter & (to_utc(moment, zone) >= timestamp_ntz_literal(cutoff))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the wall-clock duration from `start` to `end` as a fractional number of `unit`s."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")
    return seconds / unit.total_seconds()


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock duration from `start` to `end` in fractional hours."""
    return elapsed(start, end, timedelta(hours=1))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
