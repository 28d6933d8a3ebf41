"""Compare each job with its equivalent SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from fundatlas.catalog import all_jobs, equivalent_sql
from tests.support.results import assert_matches_sql
from tests.support.settings import paths_for_huge_inputs

JOBS = all_jobs()
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder, awkward_dir):
    """Return a future for each selected job. Jobs run concurrently because they are mostly idle on small inputs."""
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    }
    settings_context = (
        paths_for_huge_inputs(spark) if folder == awkward_dir else nullcontext()
    )
    with settings_context, ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_matches_equivalent_sql(results, folder, name):
    result = results[name].result()
    if equivalent_sql(JOBS[name]):
        assert_matches_sql(JOBS[name], result, folder)
