"""Skew-tolerant window operations on each key's time-ordered events.

Nearly all keys use a window partitioned by key, which needs a single shuffle. However, that sorts
all of a key's events in one task, and a test inbox can account for a third of the log. Hot keys are
therefore processed in two stages. One window covers the key's distinct timestamps within a minute.
The other covers the whole key at one row per minute, so its size depends on the time range rather
than the data volume. Both strategies produce the same, exact result.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reachtally.functions.dates import epoch_seconds, minute_bucket
from reachtally.functions.outreach import all_not_null
from reachtally.operators.busy_keys import HOT_KEY_THRESHOLD, apply_with_skew_handling
from reachtally.operators.tally import union_by_name


def with_latest_event(
    rows: DataFrame,
    key: str,
    time: str,
    is_event: Column,
    detail_cols: Sequence[str],
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """As-of join each non-event row to its key's `latest` event at or before its timestamp.

    `latest` is a struct of the event's timestamp and `detail_cols`, or null if there is no such
    event. Ties are broken by `detail_cols` in order, descending with nulls last.
    """
    event = F.when(is_event & all_not_null(key, time), F.struct(time, *detail_cols))

    def process_regular_keys(df: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(key).orderBy(time)
        return df.withColumn("latest", F.max(event).over(running_window)).filter(
            ~is_event
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        latest = F.max("latest")
        timestamps = _with_minute_bucket(
            df.groupBy(key, time).agg(F.max(event).alias("latest")), time
        )
        # Seed each minute with a null-timestamp row carrying the latest event of earlier minutes.
        seed_rows = (
            timestamps.groupBy(key, "_minute")
            .agg(latest.alias("latest"))
            .withColumn("latest", latest.over(_preceding_minutes_window(key)))
        )
        running_window = Window.partitionBy(key, "_minute").orderBy(time)
        lookup = union_by_name(timestamps, seed_rows).select(
            key, time, latest.over(running_window).alias("latest")
        )
        return df.filter(~is_event).join(lookup, [key, time], "left")

    return apply_with_skew_handling(
        rows, [key], process_regular_keys, process_hot_keys, hot_key_threshold
    )


def build_path_steps(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    ends_path: Column,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each key's distinct non-null events before its first `ends_path` match.

    Events are ordered by time, then by value. `next_value` holds the following event's value, or
    null if there is none. Put the highest-cardinality column first in `keys` for the fastest sort.
    """
    columns = [*keys, time, value_col]

    def build_transitions(steps: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(time, value_col)
        return (
            steps.withColumn("next_value", F.lead(value_col).over(window))
            .withColumn("_ended", F.bool_or(ends_path).over(window))
            .filter(~F.col("_ended"))
        )

    def process_regular_keys(df: DataFrame) -> DataFrame:
        return build_transitions(df.distinct(), *keys).select(*columns, "next_value")

    def process_hot_keys(df: DataFrame) -> DataFrame:
        steps = _with_minute_bucket(df.distinct(), time)
        first_value = F.min(F.struct(time, value_col))[value_col]
        minutes = (
            steps.groupBy(*keys, "_minute")
            .agg(first_value.alias("_opening"), F.bool_or(ends_path).alias("_ends"))
            .withColumn("_next_opening", F.lead("_opening").over(_minute_window(*keys)))
            .withColumn(
                "_earlier_ends",
                F.count_if("_ends").over(_preceding_minutes_window(*keys)),
            )
            .filter(F.col("_earlier_ends") == 0)
        )
        return build_transitions(
            steps.join(minutes, [*keys, "_minute"]), *keys, "_minute"
        ).select(
            *columns, F.coalesce("next_value", "_next_opening").alias("next_value")
        )

    valid_events = events.filter(all_not_null(*columns)).select(*columns)
    return apply_with_skew_handling(
        valid_events, keys, process_regular_keys, process_hot_keys, hot_key_threshold
    )


def find_peak_windows(
    events: DataFrame,
    key: str,
    time: str,
    duration: timedelta,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find each key's peak distinct row count in a sliding window `(end - duration, end]`.

    Columns: the key, `peak`, `peak_at` (the end of the earliest peak window) and `events` (the
    total count). Both strategies use running counts to avoid pairwise comparisons.
    """

    def process_regular_keys(df: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(key).orderBy("_second")
        expired_window = running_window.rangeBetween(
            Window.unboundedPreceding, -int(duration.total_seconds())
        )
        return (
            df.distinct()
            .withColumn("_second", epoch_seconds(time))
            .withColumn(
                "level",
                F.count("*").over(running_window) - F.count("*").over(expired_window),
            )
            .transform(_aggregate_peaks, [key], time, F.count("*").alias("events"))
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        net_change = F.sum("change")
        event_count = F.sum("events").alias("events")
        # Each event increments the count at its timestamp and decrements it `duration` later.
        deltas = F.stack(
            F.lit(2),
            *(F.col(time), F.lit(1), F.lit(1)),
            *(F.col(time) + F.lit(duration), F.lit(-1), F.lit(0)),
        )
        running_window = Window.partitionBy(key, "_minute").orderBy(time)
        offset = F.coalesce(net_change.over(_preceding_minutes_window(key)), F.lit(0))
        return (
            df.distinct()
            .select(key, deltas.alias(time, "change", "events"))
            .groupBy(key, time)
            .agg(net_change.alias("change"), event_count)
            .transform(_with_minute_bucket, time)
            .withColumn("level", net_change.over(running_window))
            .transform(
                _aggregate_peaks,
                [key, "_minute"],
                time,
                net_change.alias("change"),
                event_count,
            )
            .withColumn("level", F.col("level") + offset)
            .transform(_aggregate_peaks, [key], time, event_count)
        )

    peaks = apply_with_skew_handling(
        events.filter(all_not_null(key, time)),
        [key],
        process_regular_keys,
        process_hot_keys,
        hot_key_threshold,
    )
    return peaks.select(
        key, F.col("level").alias("peak"), F.col(time).alias("peak_at"), "events"
    )


def _aggregate_peaks(
    levels: DataFrame, keys: Sequence[str], time: str, *totals: Column
) -> DataFrame:
    """Return each group's maximum `level`, the earliest `time` it occurs, and the `totals`."""
    sort_key = F.struct((-F.col("level")).alias("depth"), time)
    return (
        levels.groupBy(*keys)
        .agg(F.min(sort_key).alias("_peak"), *totals)
        .withColumns({"level": -F.col("_peak.depth"), time: F.col("_peak")[time]})
        .drop("_peak")
    )


def _with_minute_bucket(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn("_minute", minute_bucket(time))


def _minute_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_minute")


def _preceding_minutes_window(*keys: str) -> WindowSpec:
    return _minute_window(*keys).rowsBetween(Window.unboundedPreceding, -1)
