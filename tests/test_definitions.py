"""Test that every job with an SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coachlake.catalog import jobs
from coachlake.definitions import list_query_names
from tests.support import LARGE_SCALE_CONFIG, assert_matches_definition, settings

JOBS = jobs()
JOBS_WITH_DEFINITIONS = [name for name in list_query_names() if name in JOBS]
CASES = {"business": {}, "odd": LARGE_SCALE_CONFIG}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    """Run the selected comparisons on one database concurrently, since small jobs mostly wait."""
    folder = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def compare(name: str) -> None:
        assert_matches_definition(JOBS[name](spark, folder), name, folder)

    with settings(spark, CASES[request.param]), ThreadPoolExecutor(6) as pool:
        job_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        return {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
