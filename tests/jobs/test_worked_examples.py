"""Tests that run jobs on small inputs and compare the output with hand-computed results."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from freshet.functions.measures import round_to_cents
from freshet.jobs.hr.organisation import cost_center_headcount
from freshet.jobs.periods.performance import timeframe_rollup
from freshet.jobs.periods.restatement import period_restatement
from freshet.jobs.pricebook.materials import price_book_load
from freshet.jobs.reports.quality import feed_freshness
from freshet.jobs.reports.refresh import open_target
from freshet.jobs.reports.runs import overlapping_cadence_runs, report_run_restart
from freshet.jobs.staged.insights import span_edge_gaps
from freshet.sinks.store import Store
from tests.support import assert_rows_equal, create_df, write_tables


def may_datetime(day, hour=0):
    return datetime(2024, 5, day, hour)


def page(day, records, spec_name="jobs_scheduled", tenant="a"):
    """Build a single-page pull for the given day of May. Each record holds a job ID, completion time and revenue."""
    labels = [
        {"label": label} for label in ("Job ID", "Completion Date", "Total Revenue")
    ]
    return (
        day,
        tenant,
        spec_name,
        may_datetime(day),
        date(2024, 5, 1),
        date(2024, 5, 1),
        labels,
        records,
    )


def make_spec(name, cadence):
    return {"spec_name": name, "report": "jobs", "cadence": cadence, "id_col": "job_id"}


def test_resumed_run_processes_each_pull_exactly_once(spark, tmp_path):
    pages = [
        page(12, [["1"], ["2"], [""]]),
        page(13, None),
        *[page(14, [["2"]])] * 2,
        page(15, []),
    ]
    data_dir = write_tables(
        tmp_path, report_pages=pages, service_jobs=[{"job_id": 1}, {"job_id": 3}]
    )
    pulls_df = report_run_restart(spark, data_dir, f"{tmp_path}/out").drop(
        "tenant_id", "date_from", "date_to"
    )
    outcomes = [
        (1, "applied", 3, 2),
        (1, "broken", 0, 0),
        (2, "applied", 1, 1),
        (2, "empty", 0, 0),
    ]
    assert_rows_equal(
        pulls_df,
        [
            (may_datetime(day), *outcome)
            for day, outcome in enumerate(outcomes, start=12)
        ],
    )
    jobs_df = open_target(spark, data_dir, "jobs", f"{tmp_path}/out").rows()
    assert_rows_equal(
        jobs_df.select("job_id", "pulled_at"),
        [
            (1, may_datetime(12)),
            (None, may_datetime(12)),
            (2, may_datetime(14)),
            (3, None),
        ],
    )


def test_overlapping_runs_keep_latest_records_without_lost_updates(spark, tmp_path):
    specs = [
        make_spec("often", "15min"),
        make_spec("seldom", "weekly"),
        make_spec("by_hand", "manual"),
    ]
    pages = [
        page(10, [["1"], ["2"]], "often"),
        page(11, [["2"], ["3"]], "seldom"),
        page(12, [["4"]], "by_hand"),
    ]
    data_dir = write_tables(tmp_path, report_specs=specs, report_pages=pages)
    jobs_df = overlapping_cadence_runs(spark, data_dir, cadences=["15min", "weekly"])
    assert_rows_equal(
        jobs_df.select("job_id", "_etl_update_datetime_utc"),
        [(1, may_datetime(10)), (2, may_datetime(11)), (3, may_datetime(11))],
    )


def test_freshness_is_measured_from_last_successful_pull(spark, tmp_path):
    specs = [
        make_spec("daily", "daily"),
        make_spec("weekly", "weekly"),
        make_spec("by_hand", "manual"),
    ]
    pages = [
        page(10, None, "daily"),
        page(11, [], "daily"),
        page(15, [["x"]], "daily"),
        page(16, None, "daily"),
    ]
    pages += [
        page(12, [["1"]], "weekly"),
        page(17, None, "weekly"),
        page(13, None, "by_hand"),
        page(14, [], "unknown"),
    ]
    assert_rows_equal(
        feed_freshness(
            spark, write_tables(tmp_path, report_specs=specs, report_pages=pages)
        ),
        [
            ("a", "daily", "daily", may_datetime(16), may_datetime(11), 2, True),
            ("a", "weekly", "weekly", may_datetime(12), may_datetime(12), 0, False),
            ("a", "by_hand", "manual", may_datetime(13), None, 1, False),
        ],
    )


def test_jobs_in_request_window_but_outside_batch_span_are_unconfirmed(spark, tmp_path):
    window = date(2024, 5, 1), date(2024, 5, 10)
    pulled_jobs = [
        (11, 1, may_datetime(3, 12)),
        (11, 2, may_datetime(7)),
        (12, 1, None),
    ]
    staged_rows = [
        (row_id, "a", may_datetime(pull_day), *window, job_id, None, None, scheduled_at)
        for row_id, (pull_day, job_id, scheduled_at) in enumerate(pulled_jobs)
    ]
    existing_rows = [
        (2, "a", may_datetime(1)),
        (3, "a", may_datetime(3, 11)),
        (4, "a", may_datetime(5)),
        (None, "a", may_datetime(10, 23)),
        (5, "b", may_datetime(2)),
    ]
    jobs = [
        dict(zip(("job_id", "tenant_id", "scheduled_date"), job))
        for job in existing_rows
    ]
    gaps_df = span_edge_gaps(
        spark, write_tables(tmp_path, job_stage=staged_rows, service_jobs=jobs)
    )
    assert_rows_equal(
        gaps_df,
        [("a", may_datetime(11), 2, 3, 2), ("a", may_datetime(12), None, None, 4)],
    )


def test_cost_center_headcount_counts_distinct_employees(spark, tmp_path):
    parents = {1: None, 2: 1, 3: 1, 4: 5, 5: 4, 6: 5, 7: 99}
    body = json.dumps(
        {
            "cost_centers": [
                {"id": center_id, "parent": {"id": parent_id}}
                for center_id, parent_id in parents.items()
            ]
        }
    )
    employees = [
        {
            "id": employee_id,
            "cost_centers_info": {
                "defaults": [{"value": {"id": center_id}} for center_id in center_ids]
            },
        }
        for employee_id, center_ids in enumerate([[2, 3], [3, 3], [4, 5], [6], [7, 99]])
    ]
    responses = [(1, "cost_centers_dept", None, may_datetime(1), 200, body)]
    headcount_df = cost_center_headcount(
        spark,
        write_tables(tmp_path, hr_responses=responses, employee_details=employees),
    )
    assert_rows_equal(
        headcount_df.drop("tree", "parent_id"),
        [(1, 0, 2), (2, 1, 1), (3, 2, 2), (4, 1, 2), (5, 1, 2), (6, 1, 1), (7, 1, 1)],
    )


def test_later_load_restates_period_without_changing_snapshot(spark, tmp_path):
    completed_at = "2024-05-07T09:00:00"
    pages = [
        page(13, [["1", completed_at, "10.005"]]),
        page(15, [["1", completed_at, "12"], ["2", completed_at, "0.5"]]),
    ]
    for _ in range(2):
        metrics_df = period_restatement(
            spark,
            write_tables(tmp_path, report_pages=pages),
            f"{tmp_path}/out",
            "restated",
        )
        assert_rows_equal(
            metrics_df,
            [
                (period, "a", None, 1, Decimal("10.01"), 2, Decimal("12.5"))
                for period in "LWK MTD L30 L90 YTD".split()
            ],
        )
    snapshot_df = spark.table("restated.service_jobs_snapshot")
    assert_rows_equal(
        snapshot_df.select("job_id", "_snapshot_report_date"), [(1, date(2024, 5, 13))]
    )
    rollup_df = timeframe_rollup(spark, "catalog:restated").filter(
        "data_timeframe = 'MTD'"
    )
    assert_rows_equal(rollup_df.select("completed_jobs"), [(2,)])


def test_price_book_parses_dates_as_midnight_and_quarantines_unparseable_times(
    spark, tmp_path
):
    materials = [
        {"id": material_id, "modified_on": text}
        for material_id, text in enumerate(["2022-09-12", "last week", "", None])
    ]
    price_book_df = price_book_load(
        spark, write_tables(tmp_path, materials=materials), f"{tmp_path}/out"
    )
    assert_rows_equal(
        price_book_df.select("id", "modified_on").dropna(), [(0, datetime(2022, 9, 12))]
    )
    assert_rows_equal(
        Store(spark, f"{tmp_path}/out").read("unreadable_times"),
        [(1, "modified_on", "last week")],
    )


def test_round_to_cents_defaults_only_null_and_non_finite_amounts_to_zero(spark):
    amounts_df = create_df(
        spark, "amount double", zip([None, math.nan, -math.inf, 1.005])
    )
    assert_rows_equal(
        amounts_df.select(round_to_cents(col("amount"))),
        [(0,), (0,), (0,), (Decimal("1.01"),)],
    )
    with pytest.raises(PySparkException, match="too large"):
        amounts_df.select(round_to_cents(col("amount") * 1e26)).collect()
