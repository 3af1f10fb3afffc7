import json
import time
from datetime import date, datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from freshet.jobs.hr.fetch import (
    DETAILS_ENDPOINT,
    fetch_employee_documents,
    fetch_wide_employees,
    land_responses,
)
from freshet.jobs.hr.loads import job_lookups_load
from freshet.jobs.reports.landing import fetch_report, land_pulls
from freshet.jobs.reports.refresh import projects_refresh
from freshet.jobs.reports.runs import fetch_and_load
from freshet.plans.requests import slice_date_ranges
from freshet.sinks.store import Store
from freshet.sources.remote import (
    UNREACHABLE_STATUS,
    HttpResponse,
    RateLimitPolicy,
    Page,
    fetch_report_pages,
)
from tests.support import assert_rows_equal, create_df, write_tables

TODAY = date(2024, 5, 16)
RANGE_SCHEMA = "tenant_id string, date_from date, date_to date, allow_slicing boolean"
NO_BACKOFF_POLICY = RateLimitPolicy(
    connections=2, backoff_seconds=0, throttle_seconds=0
)


def test_pagination_and_slicing_do_not_drop_or_duplicate_rows(spark):
    def fetch_page(request, page_no, page_size):
        num_days = (request["date_to"] - request["date_from"]).days + 1
        records = [
            [str(request["date_from"] + timedelta(offset)), "x"]
            for offset in range(num_days)
        ]
        return Page(
            ["Day", "Extra"],
            records[(page_no - 1) * page_size : page_no * page_size],
            len(records),
        )

    lookback_days = {"old": 91, "recent": 90, "today": 0, "inverted": -1}
    ranges_df = create_df(
        spark,
        RANGE_SCHEMA,
        [
            (tenant, TODAY - timedelta(days), TODAY, True)
            for tenant, days in lookback_days.items()
        ],
    )
    report_df = fetch_report(
        ranges_df, TODAY, fetch_page, StructType.fromDDL("day date"), page_size=5
    )
    expected = [
        (tenant, TODAY - timedelta(offset))
        for tenant, days in lookback_days.items()
        for offset in range(days + 1)
    ]
    assert_rows_equal(report_df.select("tenant_id", "day"), expected)
    assert_rows_equal(
        report_df.groupBy("tenant_id").max("slice_no"),
        [("old", 9), ("recent", 0), ("today", 0)],
    )


def test_large_request_is_split_across_connections_in_contiguous_page_ranges(spark):
    def fetch_page(request, page_no, page_size):
        return Page(
            ["Connection", "Time"],
            [[str(TaskContext.get().partitionId()), str(time.monotonic_ns())]],
            1801,
        )

    pages_df = fetch_report_pages(
        create_df(spark, "tenant_id string", [("a",)]),
        fetch_page,
        page_size=1,
        connections=3,
    )
    calls = sorted(
        (*map(int, page.data[0]), page.page_no)
        for page in pages_df.filter("page_no > 1").collect()
    )
    assert [page_no for _, _, page_no in calls] == list(range(2, 1802))
    assert {connection for connection, _, _ in calls} == {0, 1, 2}


def test_landing_fetches_each_page_once_regardless_of_size(spark, tmp_path):
    log_path = tmp_path / "asked"
    page_sizes = {1: 2, 2: 6000, 3: 0, 4: 3000, 5: 3000} | dict.fromkeys(
        range(6, 60), 1
    )

    def fetch_page(request, page_no, page_size):
        with log_path.open("a") as log_file:
            log_file.write(f"{page_no}\n")
        return Page(
            [str(page_no)],
            [["x"]] * page_sizes[page_no],
            sum(page_sizes.values()),
            pages=len(page_sizes),
        )

    ranges_df = create_df(spark, RANGE_SCHEMA, [("a", TODAY, TODAY, True)]).selectExpr(
        "*", "'projects' AS spec_name"
    )
    land_pulls(
        slice_date_ranges(ranges_df, TODAY),
        fetch_page,
        datetime(2024, 5, 16),
        str(tmp_path),
    )
    landed_df = spark.read.parquet(str(tmp_path / "report_pages.parquet"))
    assert_rows_equal(
        landed_df.selectExpr(
            "int(fields[0].label) AS page_no", "size(data) AS records"
        ),
        list(page_sizes.items()),
    )
    assert sorted(map(int, log_path.read_text().split())) == list(page_sizes)


def test_each_connection_fetches_an_employee_id_range_in_order(spark):
    def fetch(endpoint, employee_id):
        return HttpResponse(
            200,
            json.dumps(
                [TaskContext.get().partitionId(), time.monotonic_ns(), employee_id]
            ),
        )

    landed_df = fetch_employee_documents(
        spark.range(200),
        fetch,
        Store(spark),
        datetime(2024, 5, 16),
        NO_BACKOFF_POLICY,
        steps=1,
    )
    calls = sorted(json.loads(row.body) for row in landed_df.collect())
    assert [employee_id for _, _, employee_id in calls] == sorted([*range(200)] * 2)


def test_fetch_report_raises_on_failed_page(spark):
    def fetch_page(request, page_no, page_size):
        return Page(["Id"], [["1"]], 2) if page_no == 1 else None

    ranges_df = create_df(spark, RANGE_SCHEMA, [("a", TODAY, TODAY, True)])
    with pytest.raises(PySparkException, match="could not be fetched"):
        fetch_report(
            ranges_df, TODAY, fetch_page, StructType.fromDDL("id int"), page_size=1
        ).collect()


def test_slices_land_as_separate_pulls_and_refresh_uses_latest_valid_pull(
    spark, tmp_path
):
    def fetch_page(request, page_no, page_size):
        if (request["slice_no"], page_no) == (9, 2):
            return None
        return Page(
            ["Project Number", "Job ID"],
            [["P-1", f"{request['slice_no']}{page_no}"]],
            2,
        )

    ranges_df = create_df(
        spark, RANGE_SCHEMA, [("a", TODAY - timedelta(365), TODAY, True)]
    ).selectExpr("*", "'projects' AS spec_name")
    for _ in range(2):
        land_pulls(
            slice_date_ranges(ranges_df, TODAY),
            fetch_page,
            datetime(2024, 5, 16),
            str(tmp_path),
            page_size=1,
        )
    assert_rows_equal(
        projects_refresh(spark, str(tmp_path)).select("job_id"), [(81,), (82,)]
    )


@pytest.mark.parametrize(
    "statuses, expected, left",
    [
        ([503, 429, 200, 0], 200, 1),
        ([404, 0], 404, 1),
        ([500] * 5, 500, 1),
        ([OSError, 200], 200, 0),
        ([OSError] * 4, UNREACHABLE_STATUS, 0),
    ],
)
def test_only_transient_failures_are_retried(statuses, expected, left):
    def send_request():
        if (status := statuses.pop(0)) is OSError:
            raise OSError
        return HttpResponse(status, None)

    assert (NO_BACKOFF_POLICY.paced(send_request)().status, len(statuses)) == (
        expected,
        left,
    )


def test_each_connection_respects_its_share_of_the_rate_limit():
    throttled_request = RateLimitPolicy(connections=4, requests_per_second=200).paced(
        lambda: HttpResponse(200, None)
    )
    start_time = time.monotonic()
    for _ in range(6):
        throttled_request()
    assert time.monotonic() - start_time >= 5 * 4 / 200


def test_refetched_responses_load_as_a_single_pull(spark, tmp_path):
    def fetch(request):
        return HttpResponse(
            200, json.dumps({"items": [{"display_name": f"Page {request['page']}"}]})
        )

    requests_df = create_df(
        spark, "endpoint string, page int", [("job_lookups", 1), ("job_lookups", 2)]
    )
    for _ in range(2):
        land_responses(
            requests_df, fetch, datetime(2024, 5, 16), str(tmp_path), NO_BACKOFF_POLICY
        )
    assert_rows_equal(
        job_lookups_load(spark, str(tmp_path)).select("display_name"),
        [("Page 1",), ("Page 2",)],
    )


def test_rerun_refetches_only_transient_failures(spark):
    def flaky_fetch(endpoint, employee_id):
        # The Social Security number is a dummy value.
        body = json.dumps(
            {"id": employee_id, "personal": {"social_security": "000-00-0000"}}
        )
        return {
            1: HttpResponse(200, body),
            2: HttpResponse(404, "gone"),
            3: HttpResponse(503, None),
            4: HttpResponse(200, body[:-1]),
        }[employee_id]

    employees_df = create_df(spark, "id bigint", zip([1, 1, 2, 3, 4, None]))
    store = Store(spark)
    now = datetime(2024, 5, 16)
    landed_df = fetch_employee_documents(
        employees_df, flaky_fetch, store, now, NO_BACKOFF_POLICY
    )
    assert landed_df.filter("http_status = 503").count() == 2
    landed_df = fetch_employee_documents(
        employees_df, lambda *_: HttpResponse(200, "{}"), store, now, NO_BACKOFF_POLICY
    )
    assert_rows_equal(
        landed_df.filter(landed_df.endpoint == DETAILS_ENDPOINT).select(
            "employee_id", "http_status", "body"
        ),
        [
            (1, 200, '{"id":1,"personal":{}}'),
            (2, 404, None),
            (3, 200, "{}"),
            (4, 200, None),
        ],
    )


def test_interrupted_fetch_keeps_committed_batches(spark):
    employees_df = spark.range(20)
    store = Store(spark)
    now = datetime(2024, 5, 16)
    second_batch_ids = {
        row.id for row in employees_df.filter("pmod(xxhash64(id), 2) = 1").collect()
    }

    def failing_fetch(endpoint, employee_id):
        if employee_id in second_batch_ids:
            raise RuntimeError("stopped")
        return HttpResponse(200, "1")

    with pytest.raises(PySparkException, match="stopped"):
        fetch_employee_documents(
            employees_df, failing_fetch, store, now, NO_BACKOFF_POLICY, steps=2
        )
    landed_df = fetch_employee_documents(
        employees_df,
        lambda *_: HttpResponse(200, "2"),
        store,
        now,
        NO_BACKOFF_POLICY,
        steps=2,
    )
    assert_rows_equal(
        landed_df.select("employee_id", "body"),
        [
            (employee_id, "12"[employee_id in second_batch_ids])
            for employee_id in range(20)
        ]
        * 2,
    )


def test_fetched_documents_populate_wide_table(spark, tmp_path):
    def fetch(endpoint, employee_id):
        document = (
            {"id": employee_id, "first_name": f"No\n{employee_id}"}
            if endpoint == DETAILS_ENDPOINT
            else {"default_job": {"id": 7}}
        )
        return HttpResponse(
            (
                200
                if employee_id == 1 or (employee_id, endpoint) == (2, DETAILS_ENDPOINT)
                else 404
            ),
            json.dumps(document),
        )

    list_response = (
        1,
        "employees",
        None,
        datetime(2024, 5, 1),
        200,
        '{"employees":[{"id":1},{"id":2},{"id":3},{}]}',
    )
    wide_df = fetch_wide_employees(
        spark,
        write_tables(tmp_path, hr_responses=[list_response]),
        fetch,
        list_response[3],
        NO_BACKOFF_POLICY,
    )
    assert_rows_equal(
        wide_df.select("id", "first_name", "job_id"), [(1, "No1", 7), (2, "No2", None)]
    )


def test_fetch_and_load_runs_end_to_end_and_is_idempotent(spark, tmp_path):
    def fetch_page(request, page_no, page_size):
        project_name = f"{request['report']} {request['parameters']['unit']} {request['date_from']}"
        return Page(
            ["Project Name", "Job ID"], [[project_name, str(page_no)]], 2, pages=2
        )

    spec = {
        "spec_name": "own",
        "report": "projects",
        "cadence": "daily",
        "from_offset": -2,
        "to_offset": 0,
    }
    data_dir = write_tables(
        tmp_path, report_specs=[spec | {"parameters": {"unit": "north"}}]
    )
    tenants_df = create_df(spark, "tenant_id string", zip("aab"))
    now = datetime(2024, 5, 16)
    for _ in range(2):
        run = fetch_and_load(
            data_dir,
            str(tmp_path / "out"),
            TODAY,
            now,
            ["daily"],
            tenants_df,
            fetch_page,
        )
    projects_df = (
        run.targets["projects"].rows().select("tenant_id", "project_name", "job_id")
    )
    assert_rows_equal(
        projects_df,
        [
            (tenant, "projects north 2024-05-13", page)
            for tenant in "ab"
            for page in (1, 2)
        ],
    )
