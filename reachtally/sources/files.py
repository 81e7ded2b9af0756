"""Utilities for directories and small text files on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path)]


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it recursively on exit."""
    temp_dir = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


class RevisionStore:
    """An append-only directory of numbered text files, each written atomically.

    The highest-numbered file is the current revision. Published messages, stored models and table
    commit records use this store so that they are never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = "txt") -> None:
        self._spark = spark
        self._folder = folder
        self._suffix = suffix

    def path_of(self, revision: int) -> str:
        """Return the file path for a revision."""
        return f"{self._folder}/{revision:09d}.{self._suffix}"

    def latest(self) -> tuple[int, str | None]:
        """Return the latest revision number and its text, or `(0, None)` if the store is empty."""
        fs, pattern = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{'[0-9]' * 9}.{self._suffix}"
        )
        sorted_statuses = fs.globStatus(pattern)
        if not sorted_statuses:
            return 0, None
        latest_path = sorted_statuses[len(sorted_statuses) - 1].getPath()
        stream = fs.open(latest_path)
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return int(latest_path.getName().partition(".")[0]), text

    def add(self, revision: int, text: str) -> None:
        """Write `text` to a hidden temporary file, then rename it to the revision's path.

        Raises:
            FileExistsError: if another writer has already created this revision.
        """
        fs, temp_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/_draft-{uuid4().hex}"
        )
        _, target_path = _resolve_hadoop_path(self._spark, self.path_of(revision))
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{self.path_of(revision)} was written by another job"
            )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path via the JVM, since PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
