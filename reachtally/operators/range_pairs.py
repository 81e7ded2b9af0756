"""A time-range join whose cost scales with the number of matching pairs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import minute_bucket
from reachtally.operators.tally import explode_literals, union_by_name
from reachtally.sources.workspace import materialise

# Sort order for equal timestamps: interval starts, then `earlier` events, then interval ends.
_OPENS, _EARLIER, _CLOSES = range(3)
_ROWS_PER_BIN = 32


def range_join(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    span: timedelta,
) -> DataFrame:
    """Join each `earlier` row on `keys` to the `later` rows from 0 to `span` after it, inclusive.

    Both sides must have distinct rows, a non-null timestamp column named in `times`, and no shared
    columns except the keys. Each key's earlier rows are numbered chronologically, so a later row
    matches a contiguous range of row numbers, found by an equi-join on bins of those numbers.
    Non-matching rows are compared only in the two boundary bins, and a hot key's bins are
    distributed across tasks.
    """
    kind, (earlier_ts, later_ts) = F.col("kind"), map(F.col, times)
    points = union_by_name(
        earlier.select(
            *keys,
            _non_key_struct(earlier, keys).alias("earlier"),
            earlier_ts.alias("at"),
        ),
        later.withColumn("kind", explode_literals([_OPENS, _CLOSES])).select(
            *keys,
            kind,
            _non_key_struct(later, keys).alias("later"),
            F.when(kind == _OPENS, later_ts - F.lit(span))
            .otherwise(later_ts)
            .alias("at"),
        ),
    )
    numbered = materialise(_with_running_count(points.fillna({"kind": _EARLIER}), keys))
    ranges = (
        numbered.filter(kind != _EARLIER)
        .groupBy(*keys, "later")
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
        .filter(F.col("first") <= F.col("last"))
        .withColumn(
            "page", F.explode(F.sequence(_bin_index("first"), _bin_index("last")))
        )
    )
    binned = (
        numbered.filter(kind == _EARLIER)
        .drop("later")
        .withColumn("page", _bin_index("number"))
    )
    # Bins are small but can produce many pairs, so prevent size-based partition coalescing.
    num_partitions = int(earlier.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        ranges.join(binned.repartition(num_partitions, *keys, "page"), [*keys, "page"])
        .filter(F.col("number").between(F.col("first"), F.col("last")))
        .select(*keys, "earlier.*", "later.*")
    )


def _with_running_count(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `number`, the running count of `earlier` rows per key, computed in minute buckets."""
    minute_keys = [*keys, "minute"]
    earlier_count = F.count_if(F.col("kind") == _EARLIER)
    points = points.withColumn("minute", minute_bucket("at"))
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("minute"))
    offsets = (
        points.groupBy(*minute_keys)
        .agg(earlier_count.alias("count"))
        .select(*minute_keys, (cumulative_count - F.col("count")).alias("before"))
    )
    window = Window.partitionBy(*minute_keys).orderBy("at", "kind")
    running_count = earlier_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        points.withColumn("within", running_count)
        .join(offsets, minute_keys)
        .select(
            *keys,
            "kind",
            "earlier",
            "later",
            (F.col("before") + F.col("within")).alias("number"),
        )
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _bin_index(row_number_col: str) -> Column:
    return F.floor(F.col(row_number_col) / _ROWS_PER_BIN)
