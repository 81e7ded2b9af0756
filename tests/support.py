"""Test helpers for collecting results, comparing them with reference SQL and injecting failures."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from reachtally.jobs import Job, get_reference_sql
from reachtally.sources.files import RevisionStore
from tests.rows import TABLES


def prefetch_results(
    request, test_func: Callable, run_case: Callable
) -> Iterator[Callable]:
    """Submit `run_case` to a thread pool for each selected case of a parametrized test.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    Yields a function that takes a case's parameters and returns its result.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    ]
    pool = ThreadPoolExecutor(4)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return the sorted rows."""
    with _connect_duckdb(data_dir) as connection:
        return sort_rows(connection.sql(query).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two ordered lists of rows are equal, using a relative tolerance for floats."""

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert actual == [tuple(map(approx_if_float, row)) for row in expected]


def assert_matches_sql(job: Job, result_df: DataFrame, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL."""
    with _connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(job))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted(result_df), sort_rows(expected.fetchall()))


def get_data_files(df: DataFrame) -> set[str]:
    """Return the paths of the data files backing a DataFrame."""
    return set(df.inputFiles())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(folder: str, *, committed: bool = False) -> Iterator[None]:
    """Fail the enclosed job before its next commit to `folder`, or just after if `committed`."""
    original_add = RevisionStore.add

    def failing_add(store: RevisionStore, revision: int, text: str) -> None:
        should_fail = f"/{folder}/" in store.path_of(revision)
        if committed or not should_fail:
            original_add(store, revision, text)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(RevisionStore, "add", failing_add)
        yield


def _connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for table in TABLES.values():
        path = Path(table.path(data_dir))
        files = path / "**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
    return connection
