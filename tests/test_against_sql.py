"""Check that each job with a SQL equivalent returns the same rows as DuckDB on the same feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskengine import crosscheck
from riskengine.bronze.ingest import EmptyDeliveryError
from riskengine.cli import discover_jobs
from tests.support.compare import assert_same_rows, run_crosscheck_sql, values

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in crosscheck.names()]


@pytest.fixture(scope="module")
def result_of(
    request, spark, spark_without_broadcast, sample_dir, awkward_dir, empty_dir
):
    """Run the jobs for all selected tests concurrently, as each is too small to use all cores."""
    inputs_by_test = {
        test_sample_feeds: (spark, sample_dir),
        test_awkward_feeds_without_broadcasts: (spark_without_broadcast, awkward_dir),
        test_empty_feeds: (spark, empty_dir),
    }

    def run_job(item):
        return JOBS[item.callspec.params["job"]](
            *inputs_by_test[item.function]
        ).toArrow()

    selected = [
        item
        for item in request.session.items
        if getattr(item, "function", None) in inputs_by_test
    ]
    pool = ThreadPoolExecutor(4)
    futures = {item: pool.submit(run_job, item) for item in selected}
    yield lambda test_request: futures[test_request.node].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_sample_feeds(job, request, result_of, sample_dir):
    expected = run_crosscheck_sql(job, sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_of(request), expected)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_awkward_feeds_without_broadcasts(job, request, result_of, awkward_dir):
    expected = run_crosscheck_sql(job, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_of(request), expected)


@pytest.mark.parametrize("job", JOBS)
def test_empty_feeds(job, request, result_of, empty_dir):
    if job == "bronze_ingest_stocks":
        with pytest.raises(EmptyDeliveryError):
            result_of(request)
    elif job == "source_profile":
        assert set(values(result_of(request), "row_count", "min_text")) == {(0, None)}
    elif job in JOBS_WITH_SQL:
        assert_same_rows(result_of(request), run_crosscheck_sql(job, empty_dir))
    else:
        expected_row_counts = {
            "detection_summary": 1,
            "contamination_sweep": 4,
            "approx_balance_thresholds": 15,
            "serve_stored_reports": 15,
            "observability_report": 24,
            "run_audit_history": 17,
        }
        assert result_of(request).num_rows == expected_row_counts.get(job, 0)
