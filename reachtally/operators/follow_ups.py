"""Find the first follow-up to a start event, such as the first reply after the first email."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachtally.functions.outreach import is_type, all_not_null
from reachtally.operators.joins import lookup_join
from reachtally.rules import EMAIL_REPLIED, EMAIL_SENT


def get_first_follow_ups(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    starts: Column,
    follows: Column,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per non-null key with `started_at`, `followed_at` and any extra `aggregates`.

    `started_at` is the earliest timestamp of an event matching `starts`. `followed_at` is the
    earliest timestamp at or after it of an event matching `follows`. Either is null if there is no
    such event.

    A single aggregation resolves keys whose follow-ups all fall on one side of the start, which
    covers nearly all keys. Only the remaining keys are joined back to their events.
    """
    events = events.filter(all_not_null(*keys, time_col))
    event_time = F.col(time_col)
    started_at = F.col("started_at")
    earliest = F.col("_earliest")
    latest = F.col("_latest")
    summary = events.groupBy(*keys).agg(
        F.min(F.when(starts, event_time)).alias("started_at"),
        F.min(F.when(follows, event_time)).alias("_earliest"),
        F.max(F.when(follows, event_time)).alias("_latest"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    spans_start = F.coalesce(
        (earliest < started_at) & (started_at <= latest), F.lit(False)
    )
    columns = [*keys, "started_at", *aggregates]
    resolved_by_agg = summary.filter(~spans_start).select(
        *columns, F.when(earliest >= started_at, earliest).alias("followed_at")
    )
    resolved_by_join = (
        lookup_join(
            events.filter(follows).select(*keys, time_col),
            summary.filter(spans_start),
            keys,
        )
        .groupBy(*columns)
        .agg(F.min(F.when(event_time >= started_at, event_time)).alias("followed_at"))
    )
    return resolved_by_agg.unionByName(resolved_by_join)


def get_first_replies(activities: DataFrame, **aggregates: Column) -> DataFrame:
    """Return `first_email_sent` and the next reply (`replied_at`) per `email`, across campaigns."""
    return get_first_follow_ups(
        activities.filter(is_type(EMAIL_SENT, EMAIL_REPLIED)),
        ["email"],
        "createdat",
        starts=is_type(EMAIL_SENT),
        follows=is_type(EMAIL_REPLIED),
        **aggregates,
    ).withColumnsRenamed(
        {"started_at": "first_email_sent", "followed_at": "replied_at"}
    )
