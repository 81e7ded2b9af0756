"""Parsers for wall-clock timestamps that sources store as strings or Unix epoch values."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachtally.functions.dates import timestamp_ntz_literal

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
# Seconds in 1,000 years of 365 days. Larger values are assumed to be in a smaller unit.
_MAX_EPOCH_SECONDS = 31_536_000_000


def parse_iso_timestamp(text: Column) -> Column:
    """Text like `2024-08-20T09:15:00.25` as `timestamp_ntz`; null for any other.

    A space may stand for the `T`, the fraction is optional, and the date and time must exist.
    """
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_epoch_timestamp(value: Column) -> Column:
    """Convert epoch seconds, milliseconds or microseconds to `timestamp_ntz`.

    The unit is inferred from the magnitude. Timestamps outside the years 1 to 9999 become null.
    """

    def is_abs_below(limit: int) -> Column:
        return value.between(1 - limit, limit - 1)

    min_us, max_us = (
        (bound - _EPOCH) // _MICROSECOND for bound in (datetime.min, datetime.max)
    )
    microseconds = (
        F.when(is_abs_below(_MAX_EPOCH_SECONDS), value * 1_000_000)
        .when(is_abs_below(_MAX_EPOCH_SECONDS * 1_000), value * 1_000)
        .when(value.between(min_us, max_us), value)
    )
    return timestamp_ntz_literal(_EPOCH) + microseconds * F.lit(_MICROSECOND)


def parse_timestamp(raw: Column) -> Column:
    """Parse a string or integer column as timezone-naive `timestamp_ntz`; null if unparseable."""
    text = raw.cast("string")
    is_integer = text.rlike(_INTEGER_PATTERN)
    return F.when(is_integer, parse_epoch_timestamp(text.try_cast("long"))).otherwise(
        parse_iso_timestamp(text)
    )
