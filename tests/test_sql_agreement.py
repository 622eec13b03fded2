"""Tests that every job expressible in SQL returns exactly the same result as its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import SQL_FILES, assert_same_rows, run_reference_sql
from tillbook.cli import JOBS

DATASETS = ("sample_dir", "hostile_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently, since a single job leaves most cores idle."""

    def run_job(job: str, source_dir: str):
        return JOBS[job](spark, source_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["dataset"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job", SQL_FILES)
def test_job_matches_reference_sql(request, results, job, dataset):
    expected = run_reference_sql(job, request.getfixturevalue(dataset))
    actual = results[job, dataset].result()
    assert_same_rows(actual, expected)
    assert actual.schema.types == expected.schema.types
