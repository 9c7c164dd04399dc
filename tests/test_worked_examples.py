"""Tests for jobs against hand-computed results, covering nulls, ties and boundary values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coachlake.catalog import jobs
from tests.support import rows, write_database
from tests.worked import checks, clients, revenue, sessions
from tests.worked.notation import written

CASES = checks.CASES | clients.CASES | revenue.CASES | sessions.CASES
JOBS = jobs()


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since small jobs spend most of their time waiting."""
    base_dir = tmp_path_factory.mktemp("worked")
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def run_case(name: str) -> list[str]:
        source = write_database(base_dir / name, **CASES[name].tables)
        return sorted(map(written, rows(JOBS[name](spark, source))))

    with ThreadPoolExecutor(6) as pool:
        names = [item.callspec.params["name"] for item in selected_tests]
        return {name: pool.submit(run_case, name) for name in names}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected_rows
