"""Parquet result tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot overwrite a table
that it is reading. Here each change is an ordinary Parquet write to a new directory, followed by a
small commit record that lists the directories making up the table:

    <table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/commits/000000001.json

A job that stops before committing leaves the previous version intact. Files are never modified or
deleted, so a DataFrame keeps showing the version it was read from. Concurrent writers are not
supported.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachtally.sources.files import RevisionStore, get_directory_size, glob_names
from reachtally.sources.workspace import resolve_output_dir

Dates = Iterable[date | str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_SIZE_THRESHOLD_BYTES = 64 * 2**20


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version, including the last committed micro-batch ID."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batch_id: int = -1
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at `path`, optionally partitioned by the date column `partition_by`.

    Streaming writers pass their `batch_id`. A batch that is already committed is skipped, which
    makes writes idempotent when a batch is replayed after a restart.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist yet."""
        return self._current().version

    @property
    def notes(self) -> dict:
        """The latest job metadata saved with the table, such as a source's high-water mark."""
        return self._current().notes

    def read(self, partitions: Dates | None = None) -> DataFrame:
        """Read the current version. With `partitions`, prune all others before listing files."""
        current = self._current()
        if not current.version:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        if partitions is None:
            return self._read(current, current.folders)
        return self._read(
            current, filter(_make_partition_filter(partitions), current.folders)
        )

    def together_with(
        self, df: DataFrame, partitions: Dates | None = None
    ) -> DataFrame:
        """Union `df` with `read(partitions)`, or return `df` if the table does not exist yet."""
        return df.unionByName(self.read(partitions)) if self.version else df

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values in `df`, at most one per calendar day.

        Values are strings because the week containing a date like 9999-12-31 ends after `date.max`.
        """
        values = df.select(self.partition_by).distinct()
        return [row[0] for row in values.select(values[0].cast("string")).collect()]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by this table's partition column in preparation for a write."""
        # Rebalancing splits a large partition over many tasks and gives a small one a single file.
        return df.hint("rebalance", self.partition_by)

    def replace(
        self, df: DataFrame, batch_id: int | None = None, *, arranged: bool = False
    ) -> None:
        """Overwrite the whole table with `df`.

        Set `arranged` if `df` was already rebalanced with `arrange`. This skips the shuffle, so any
        sort order applied since is preserved, and columns added since are never shuffled.
        """
        self._commit(df, lambda folder: True, batch_id, arranged)

    def replace_partitions(
        self, df: DataFrame, partitions: Dates, batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, leaving other partitions' files untouched."""
        self._commit(df, _make_partition_filter(partitions), batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` to the table."""
        self._commit(df, lambda folder: False, batch_id)

    def note(self, **metadata: object) -> None:
        """Replace the table's `notes` with these JSON values, which later commits carry forward."""
        current = self._current()
        if metadata != current.notes:
            self._add(replace(current, version=current.version + 1, notes=metadata))

    def merge_small_files(self, min_writes: int = 2) -> None:
        """Compact the small writes in each partition that has at least `min_writes` of them."""
        current = self._current()
        by_partition = defaultdict(list)
        to_compact = set()
        for folder in current.folders:
            by_partition[folder.partition("/")[2]].append(folder)
        for folders in by_partition.values():
            small = (
                list(filter(self._is_small, folders))
                if len(folders) >= min_writes
                else []
            )
            if len(small) >= min_writes:
                to_compact.update(small)
        if to_compact:
            self._commit(
                self._read(current, to_compact),
                lambda folder: folder in to_compact,
                None,
            )

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version, for a retention job to delete."""
        referenced = {folder.partition("/")[0] for folder in self._current().folders}
        written = glob_names(self.spark, f"{self.path}/write=*")
        return [
            f"{self.path}/{folder}" for folder in written if folder not in referenced
        ]

    def _read(self, commit: _Commit, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            *schema.names
        )

    def _is_small(self, folder: str) -> bool:
        return (
            get_directory_size(self.spark, f"{self.path}/{folder}")
            < _SMALL_SIZE_THRESHOLD_BYTES
        )

    def _commit(
        self,
        df: DataFrame,
        should_replace: Callable[[str], bool],
        batch_id: int | None,
        arranged: bool = False,
    ) -> None:
        current = self._current()
        if batch_id == current.batch_id:
            return
        if batch_id is not None and batch_id < current.batch_id:
            raise ValueError(
                f"{self.path} includes batch {current.batch_id} but was given batch {batch_id}: "
                "the stream's checkpoint does not belong to this table"
            )
        retained_folders = [
            folder for folder in current.folders if not should_replace(folder)
        ]
        commit = _Commit(
            version=current.version + 1,
            schema=df.schema.jsonValue(),
            folders=retained_folders + self._write(df, arranged),
            batch_id=current.batch_id if batch_id is None else batch_id,
            notes=current.notes,
        )
        self._add(commit)

    def _add(self, commit: _Commit) -> None:
        self._commits().add(commit.version, json.dumps(asdict(commit)))

    def _write(self, df: DataFrame, arranged: bool) -> list[str]:
        folder = f"write={uuid4().hex}"
        target_path = f"{self.path}/{folder}"
        if not self.partition_by:
            df.write.parquet(target_path)
            return [folder]
        rebalanced = df if arranged else self.arrange(df)
        rebalanced.write.partitionBy(self.partition_by).parquet(target_path)
        partitions = glob_names(self.spark, f"{target_path}/{self.partition_by}=*")
        return [f"{folder}/{partition}" for partition in partitions]

    def _current(self) -> _Commit:
        _, record = self._commits().latest()
        return _Commit(**json.loads(record)) if record else _Commit()

    def _commits(self) -> RevisionStore:
        return RevisionStore(self.spark, f"{self.path}/commits", "json")


def get_job_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    partition_by: str | None = None,
) -> StoredTable:
    """Return the table `name` in a job's output directory."""
    return StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/{name}", partition_by
    )


def _make_partition_filter(partitions: Dates) -> Callable[[str], bool]:
    values = {_NULL_PARTITION if value is None else str(value) for value in partitions}
    return lambda folder: folder.rpartition("=")[2] in values
