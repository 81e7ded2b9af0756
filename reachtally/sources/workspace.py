"""Shared storage for intermediate results, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reachtally.sources.files import temporary_folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Where that is unset, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory.

    Generated paths are grouped by application ID so they can be deleted after the application ends.
    """
    if output_dir:
        return str(output_dir)
    return f"{_scratch_dir.get() or _get_application_dir(spark)}/{uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back to truncate their lineage.

    Unlike a checkpoint, the copy also gives Spark size statistics for choosing a join strategy.
    """
    path = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `compute` and delete the intermediate results that it wrote.

    Cleanup also runs on failure. No other DataFrame created by `compute` may be used afterwards.
    Data written to an explicit `output_dir` is preserved.
    """
    with temporary_folder(spark, _get_application_dir(spark)) as temp_dir:
        token = _scratch_dir.set(temp_dir)
        try:
            result = compute()
        finally:
            _scratch_dir.reset(token)
        return materialise(result)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_application_dir(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/reachtally-{spark.sparkContext.applicationId}"


@cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='reachtally-')}"
