"""Tests that every job with a reference SQL query matches that query's result in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from starweigh.cli import discover_jobs
from tests.compare import assert_matches_sql

SCENARIOS = {
    "generated": ("spark", "small_site"),
    "awkward": ("spark", "awkward_site"),
    "awkward-at-scale": ("spark_at_scale", "awkward_site"),
    "empty": ("spark", "empty_site"),
}


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest):
    """Run the selected cases concurrently, since a job uses only one core on tiny tables."""

    def run_job(job, session, data_dir):
        return job(session, data_dir).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = (item.callspec.params for item in module_tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["setting"]): pool.submit(
            run_job,
            JOBS_WITH_SQL[case["name"]],
            *map(request.getfixturevalue, SCENARIOS[case["setting"]]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SCENARIOS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, setting, results, request):
    data_dir = request.getfixturevalue(SCENARIOS[setting][1])
    assert_matches_sql(
        results[name, setting].result(),
        get_reference_sql(JOBS_WITH_SQL[name]),
        data_dir,
    )
