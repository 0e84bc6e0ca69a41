"""Tests that every job matches its reference SQL, if it has any, and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import get_all_jobs
from tallyhouse.definitions import list_definition_names
from tests.support import assert_same_rows, run_reference_query

JOBS = get_all_jobs()

# Expected row counts for jobs that produce output even when every input table is empty.
EXPECTED_ROWS_ON_EMPTY_INPUT = {
    "unique_customers_approx": 1,
    "delivery_report": 1,
    "revenue_with_extras": 1,
    "net_income": 1,
    "pizza_menu_extend": 1,
    "listings_column_overview": 13,
    "listings_describe": 3,
    "house_column_overview": 34,
    "house_describe": 11,
    "house_box_stats": 6,
    "house_regression_metrics": 1,
    "fraud_confusion_matrix": 4,
    "card_describe": 31,
    "card_quartiles_approx": 124,
    "segment_elbow_curve": 19,
    "spend_correlations": 28,
    "spend_describe": 8,
    "csv_type_inference": 34,
    "missing_cell_summary": 4,
    "table_first_look": 79,
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the jobs for all selected tests concurrently; each test waits on its own future."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    cases = [(params["name"], params["folder"]) for params in test_params]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, folder): pool.submit(run_job, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_definition_names()]
)
def test_job_matches_reference_sql(runs, request, name, folder):
    expected = run_reference_query(request.getfixturevalue(folder), name)
    assert expected.num_rows > 0
    assert_same_rows(runs[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(runs, name, folder):
    assert runs[name, folder].result().num_rows == EXPECTED_ROWS_ON_EMPTY_INPUT.get(
        name, 0
    )
