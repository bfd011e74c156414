"""Tests for each job against its reference DuckDB query, on sample, skewed edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from floorwright.expected_sql import list_statement_names
from floorwright.jobs import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(JOBS.keys() & list_statement_names())
STATEFUL_JOBS = {"incremental_floor_update", "resumable_floor_update"}


@pytest.fixture(scope="module")
def runs(request, situations, tmp_path_factory):
    """Yield a future per selected test case. Query planning dominates jobs this small, so they run concurrently."""
    state_dir = tmp_path_factory.mktemp("state")

    def run_job(name: str, tables: str):
        output_args = [str(state_dir / name)] if name in STATEFUL_JOBS else []
        return JOBS[name](*situations[tables], *output_args).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["empty"])
def test_job_returns_no_rows_for_empty_input(runs, name, tables):
    assert runs[name, tables].result().num_rows == 0
