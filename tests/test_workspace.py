"""Cleanup removes only intermediate results, once the final result is materialised."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from reachtally.sources.workspace import (
    materialise_with_cleanup,
    materialise,
    resolve_output_dir,
)
from tests.support import collect_sorted


def get_input_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cleanup_removes_only_intermediate_results(spark, output_dir):
    existing_df = materialise(spark.range(6))
    intermediate_dfs = []

    def compute_evens() -> DataFrame:
        intermediate_dfs.append(materialise(existing_df.filter("id % 2 = 0")))
        intermediate_dfs[0].write.parquet(resolve_output_dir(spark, output_dir))
        return intermediate_dfs[0]

    def compute_positive_evens() -> DataFrame:
        intermediate_dfs.append(materialise_with_cleanup(spark, compute_evens))
        return intermediate_dfs[1].filter("id > 0")

    assert collect_sorted(materialise_with_cleanup(spark, compute_positive_evens)) == [
        (2,),
        (4,),
    ]
    assert [get_input_dir(df).exists() for df in intermediate_dfs] == [False, False]
    assert (existing_df.count(), spark.read.parquet(output_dir).count()) == (6, 3)


def test_cleanup_removes_intermediate_results_on_failure(spark):
    intermediate_dfs = []

    def materialise_then_fail() -> DataFrame:
        intermediate_dfs.append(materialise(spark.range(3)))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        materialise_with_cleanup(spark, materialise_then_fail)
    assert materialise(spark.range(3)).count() == 3
    assert not get_input_dir(intermediate_dfs[0]).parent.exists()
