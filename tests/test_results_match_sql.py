"""Tests that every job and report with a reference SQL query matches that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import SqlReferenceResults
from tests.made_up import EDGE_CASE_ROWS, write_sources
from wardlake import crosscheck
from wardlake.registry import entry_points

JOBS = entry_points()
JOBS_WITH_SQL = sorted(JOBS.keys() & crosscheck.load_statements().keys())

# These jobs round to four decimals, and the two engines may break rounding ties differently.
JOBS_WITH_ROUNDING = {
    "lab_statistics",
    "key_lab_five_point_summary",
    "analytics_summary",
}


@pytest.fixture(scope="module")
def expected(tmp_path_factory, data_root):
    """Return the reference SQL results for the smallest dataset plus the edge-case rows."""
    source_dir = write_sources(
        tmp_path_factory.mktemp("mixed"), EDGE_CASE_ROWS, data_root / "sf0.001"
    )
    return SqlReferenceResults(source_dir)


@pytest.fixture(scope="module")
def results(spark, expected, request):
    """Run the selected jobs concurrently and yield futures of (dtypes, rows), keyed by job name."""

    def run_job(name):
        df = JOBS[name](spark, expected.folder)
        return df.dtypes, df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        job_names = [item.callspec.params["name"] for item in selected_tests]
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_sql(name, results, expected):
    tolerance = 1.01e-4 if name in JOBS_WITH_ROUNDING else 1e-9
    expected.assert_matches(name, *results[name].result(), tolerance)
