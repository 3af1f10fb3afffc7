"""Check that each job with a reference SQL query matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from freshet.catalog import JOBS
from freshet.sql_files import has_sql, load_sql
from tests.support import assert_matches_sql

# Streaming jobs must produce the same final result as their batch equivalents.
_SHARED_STATEMENTS = {
    "stream_calls_refresh": "calls_refresh",
    "stream_time_entries_upsert": "time_entries_load",
    "stream_newest_photo": "newest_photos",
}
SQL_NAME_BY_JOB = {
    job: name
    for job in JOBS
    if has_sql(name := _SHARED_STATEMENTS.get(job.__name__, job.__name__))
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Futures for the selected test cases, run concurrently because small jobs leave most cores idle."""

    def assert_job_matches_sql(job, data_dir):
        assert_matches_sql(
            job(spark, data_dir), data_dir, load_sql(SQL_NAME_BY_JOB[job])
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                assert_job_matches_sql,
                case["job"],
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_NAME_BY_JOB)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
