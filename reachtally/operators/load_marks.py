"""High-water marks for incremental processing of the append-only activity log."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachtally.functions.dates import timestamp_ntz_literal


def filter_by_load_time(
    activities: DataFrame, start: datetime = datetime.min, end: datetime = datetime.max
) -> DataFrame:
    """Filter to activities loaded between `start` (inclusive) and `end` (exclusive).

    Spark does not push `timestamp_ntz` range filters down to Parquet. If the log has a `load_date`,
    as either a partition column or a regular one, it is filtered on too so older loads are skipped.
    """
    if "load_date" in activities.columns:
        start_date, end_date = (
            timestamp_ntz_literal(bound).cast("date")
            for bound in (start, end - end.resolution)
        )
        activities = activities.filter(F.col("load_date").between(start_date, end_date))
    loaded_at = F.col("loaded_at")
    return activities.filter(
        (loaded_at >= timestamp_ntz_literal(start))
        & (loaded_at < timestamp_ntz_literal(end))
    )


class LoadMark(NamedTuple):
    """A high-water mark: the latest processed load and its row count when it was processed."""

    loaded_at: str = str(datetime.min)
    rows: int = 0

    @classmethod
    def of(cls, activities: DataFrame) -> "LoadMark":
        """Compute the high-water mark of `activities`."""
        latest_load = (
            activities.groupBy("loaded_at")
            .count()
            .orderBy(F.desc("loaded_at"))
            .limit(1)
        )
        return cls(
            *latest_load.select(F.col("loaded_at").cast("string"), "count").first()
            or ()
        )

    def onwards(self, activities: DataFrame) -> DataFrame:
        """Return later loads plus the marked load, which may have late-arriving files."""
        return filter_by_load_time(activities, datetime.fromisoformat(self.loaded_at))
