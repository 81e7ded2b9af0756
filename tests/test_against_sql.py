"""Compare each job's output with its reference SQL."""

import pytest

from reachtally.jobs import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql, prefetch_results, query_duckdb

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def compare(request, spark, sample_dir, split_dir, awkward_dir, empty_dir):
    data_dirs = {
        "sample": sample_dir,
        "split": split_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def run(name: str, folder: str) -> None:
        reference_dir = sample_dir if folder == "split" else data_dirs[folder]
        assert_matches_sql(
            JOBS[name], JOBS[name](spark, data_dirs[folder]), reference_dir
        )

    yield from prefetch_results(request, test_job_matches_its_sql, run)


@pytest.mark.parametrize("folder", ["sample", "split", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql(compare, name, folder):
    compare(name=name, folder=folder)


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_result_differs_from_empty_input_result(awkward_dir, empty_dir, name):
    reference_sql = get_reference_sql(JOBS[name])
    assert query_duckdb(awkward_dir, reference_sql) != query_duckdb(
        empty_dir, reference_sql
    )
