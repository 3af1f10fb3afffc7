"""Tests for jobs whose tasks fail partway through their first attempt, simulating executor loss."""

from datetime import datetime

from pyspark import TaskContext

from freshet.jobs.hr.fetch import fetch_employee_documents
from freshet.sinks.store import Store
from freshet.sources.remote import HttpResponse, RateLimitPolicy
from freshet.sources.tables import read_table
from tests.support import assert_rows_equal


def test_retried_fetch_task_lands_each_document_exactly_once(spark):
    def fetch(endpoint, employee_id):
        if employee_id > 1500 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return HttpResponse(200, "{}")

    landed_df = fetch_employee_documents(
        spark.range(2000),
        fetch,
        Store(spark),
        datetime(2024, 5, 16),
        RateLimitPolicy(2),
    )
    assert_rows_equal(
        landed_df.groupBy("employee_id").count(),
        [(employee_id, 2) for employee_id in range(2000)],
    )
