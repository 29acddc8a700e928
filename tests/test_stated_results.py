"""Test every job with an exact result against its reference SQL, on typical, adversarial and empty data."""

import contextvars
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from voxtally.expected import expected_sql, list_expected_results
from voxtally.jobs import JOBS

# hostile_data has skewed keys, so it runs on large_spark to exercise salted joins and many partitions.
SESSION_BY_DATASET = {
    "typical_data": "spark",
    "hostile_data": "large_spark",
    "empty_data": "spark",
}


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), expected_sql(name), data_dir)


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    futures = {}
    for case in cases:
        session, data_dir = map(
            request.getfixturevalue, (SESSION_BY_DATASET[case["data"]], case["data"])
        )
        run_in_context = contextvars.copy_context().run
        futures[case["name"], case["data"]] = pool.submit(
            run_in_context, compare, session, case["name"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_BY_DATASET)
@pytest.mark.parametrize("name", list_expected_results())
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
