"""Tests for job outputs, idempotency and argument validation."""

import json
from datetime import UTC, date, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from freshet.catalog import JOBS
from freshet.cli import main
from freshet.jobs.files.avatars import avatar_sync
from freshet.jobs.files.folders import employee_folder_creation
from freshet.jobs.hr.employees import wide_employee_table
from freshet.jobs.hr.hours import hours_reconciliation
from freshet.jobs.hr.loads import hr_daily_run
from freshet.jobs.reports.first_load import first_load_inferred_target
from freshet.jobs.reports.runs import ReportRun, scheduled_report_run
from freshet.jobs.staged.merges import monthly_target_refresh, refresh_and_snapshot
from freshet.jobs.warehouse.tables import table_probe
from freshet.plans.hr import ENDPOINTS
from freshet.sinks.store import Store
from freshet.sources.tables import read_table
from freshet.sql_files import load_sql
from freshet.streaming.targets import stream_calls_refresh
from tests.awkward_tables import SPEC_ROWS
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, write_tables


@pytest.mark.parametrize(
    "job",
    [
        hr_daily_run,
        wide_employee_table,
        avatar_sync,
        refresh_and_snapshot,
        stream_calls_refresh,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert first_result.num_rows
    assert_rows_equal(job(spark, awkward_dir, str(tmp_path)), first_result)


def test_monthly_refresh_rerun_rewrites_no_partitions(spark, awkward_dir, tmp_path):
    first_df = monthly_target_refresh(spark, awkward_dir, str(tmp_path)).filter(
        "rows_after > 0"
    )
    second_df = monthly_target_refresh(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        second_df,
        first_df.selectExpr(
            "scheduled_month",
            "rows_after AS before",
            "0",
            "0 AS added",
            "rows_after",
            "false",
        ),
    )


def test_national_ids_are_not_persisted(spark, awkward_dir, tmp_path):
    wide_employee_table(spark, awkward_dir, str(tmp_path))
    file_contents = [
        str(pq.read_table(path).to_pylist()) for path in tmp_path.rglob("*.parquet")
    ]
    assert file_contents and not any("000-00-0000" in text for text in file_contents)


def test_filtered_run_followed_by_full_run_matches_reference_sql(
    spark, awkward_dir, tmp_path
):
    partial_df = scheduled_report_run(
        spark, awkward_dir, str(tmp_path), ["weekly"], ["a"]
    ).dropna(subset="last_pulled_at")
    assert_rows_equal(
        partial_df.select("report", "tenant_id"),
        [("jobs", "a"), ("estimates", "a"), ("invoice_items", "a")],
    )
    full_df = scheduled_report_run(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(full_df, awkward_dir, load_sql("scheduled_report_run"))


@pytest.mark.parametrize(
    "options, named",
    [({"tenants": ["a", "nobody"]}, "nobody"), ({"cadences": ["yearly"]}, "yearly")],
)
def test_rejects_unknown_tenants_and_cadences(
    spark, awkward_dir, tmp_path, options, named
):
    with pytest.raises(ValueError, match=named):
        scheduled_report_run(spark, awkward_dir, str(tmp_path), **options)


def test_spec_constants_override_values_only_for_that_spec(spark, tmp_path):
    specs = [
        {"spec_name": "plain", "report": "projects", "cadence": "daily"},
        {
            "spec_name": "fixed",
            "report": "projects",
            "cadence": "daily",
            "constants": {"job_id": "7", "project_name": "n/a"},
        },
    ]
    day = date(2024, 5, 1)
    pages = [
        (
            page_id,
            "a",
            spec["spec_name"],
            datetime(2024, 5, 1),
            day,
            day,
            [{"label": "Job ID"}],
            [["1"]],
        )
        for page_id, spec in enumerate(specs)
    ]
    data_dir = write_tables(tmp_path, report_specs=specs, report_pages=pages)
    run = ReportRun(spark, data_dir, reports=["projects"])
    run.load(read_table(spark, data_dir, "report_pages"))
    projects_df = run.targets["projects"].rows()
    assert_rows_equal(
        projects_df.select("spec_name", "job_id", "project_name"),
        [("plain", 1, None), ("fixed", 7, "n/a")],
    )


def test_rejects_duplicate_spec_names(spark, tmp_path):
    with pytest.raises(ValueError, match="jobs_scheduled"):
        scheduled_report_run(
            spark,
            write_tables(tmp_path, report_specs=SPEC_ROWS + SPEC_ROWS[:1]),
            str(tmp_path / "out"),
        )


def test_schema_inferred_from_first_pull_does_not_evolve(spark, tmp_path):
    def make_page(day, labels, *records):
        request = "a", "new", datetime(2024, 5, day), date(2024, 5, 1), date(2024, 5, 1)
        return day, *request, [{"label": label} for label in labels], list(records)

    def load_pages(*pages):
        data_dir = write_tables(tmp_path / "in", report_pages=pages)
        return first_load_inferred_target(
            spark, data_dir, str(tmp_path / "out"), "new", ["no."]
        )

    first_page = make_page(
        3,
        ["No.", "Rate %", "Seen", "Blank", "Tenant ID"],
        ["1", "0.5", "2024-05-01T08:00:00Z", "", "x"],
        ["2", "7"],
    )
    inferred_dtypes = load_pages(make_page(2, ["Empty"]), first_page).dtypes
    assert inferred_dtypes[:4] == [
        ("no.", "bigint"),
        ("rate_pct", "double"),
        ("seen", "timestamp_ntz"),
        ("blank", "string"),
    ]

    late_page = make_page(1, ["No."], ["3"])
    extra_column_page = make_page(4, ["Extra", "NO."], ["x", "2.0"])
    invalid_page = make_page(5, ["No."], ["1"], ["junk"])
    target_df = load_pages(
        late_page,
        first_page,
        extra_column_page,
        invalid_page,
        make_page(6, ["No."], ["19.99"]),
    )
    rejected_df = Store(spark, f"{tmp_path}/out/new/layout").read("refused_cells")
    assert_rows_equal(
        rejected_df.select("page_id", "cell_value"), [(5, "junk"), (6, "19.99")]
    )
    assert target_df.dtypes == inferred_dtypes
    assert_rows_equal(
        target_df.select("`no.`", "rate_pct", "tenant_id"),
        [(1, 0.5, "a"), (2, None, "a"), (3, None, "a")],
    )


def test_hours_reconciliation_uses_latest_applied_pulls_regardless_of_age(
    spark, tmp_path
):
    header = ",".join(ENDPOINTS["time_summary"].layout.columns)
    entries = [{"date": f"2024-05-0{day}", "total": 3_600_000} for day in (1, 2, 3)]
    summaries = [
        f"{header}\n1,,,05/01/2024,9",
        f"{header}\n1,,,05/01/2024,1.01\n1,,,05/02/2024,1.02",
        header,
        None,
        None,
    ]
    pulls = [("time_summary", day, body) for day, body in enumerate(summaries, start=1)]
    entry_sets = [{"employee": {"account_id": 1}, "time_entries": entries}]
    pulls.append(("time_entries", 1, json.dumps({"time_entry_sets": entry_sets})))
    responses = [
        (response_id, endpoint, None, datetime(2024, 5, day), 200, body)
        for response_id, (endpoint, day, body) in enumerate(pulls)
    ]
    mismatches_df = hours_reconciliation(
        spark, write_tables(tmp_path, hr_responses=responses)
    )
    assert_rows_equal(mismatches_df, [(1, date(2024, 5, 2), 1.02, 1.0)])


def test_avatar_checksums_match_stored_objects(spark, sample_dir, tmp_path):
    copied_df = (
        avatar_sync(spark, sample_dir, str(tmp_path))
        .select("entity_id", "copied_sha256")
        .dropna()
    )
    stored_checksums = [
        (int(path.stem), sha256(path.read_bytes()).hexdigest())
        for path in tmp_path.glob("avatars/*/*")
    ]
    assert stored_checksums
    assert_rows_equal(copied_df, stored_checksums)


def test_folder_creation_skips_existing_folders(spark, awkward_dir, tmp_path):
    assert employee_folder_creation(spark, awkward_dir, str(tmp_path / "out")).count()
    listing = (
        Store(spark, str(tmp_path / "out")).read("file_listing").toArrow().to_pylist()
    )
    employees = run_sql(awkward_dir, "FROM employees").to_pylist()
    assert employee_folder_creation(
        spark, write_tables(tmp_path / "in", file_listing=listing, employees=employees)
    ).isEmpty()


def test_table_probe_returns_one_source_row(spark, awkward_dir, empty_dir):
    (probe_row,) = table_probe(spark, awkward_dir).toArrow().to_pylist()
    assert (
        probe_row
        in run_sql(
            awkward_dir,
            "SELECT 0 copy_rows, 23 copy_columns, job_id, tenant_id, status FROM service_jobs",
        ).to_pylist()
    )
    assert table_probe(spark, empty_dir).isEmpty()


def test_cli_passes_typed_options_to_job(spark, awkward_dir, tmp_path):
    main(
        [
            "pull_plan",
            "--data-dir",
            awkward_dir,
            "--today",
            "2025-01-10",
            "--result-dir",
            str(tmp_path / "plan"),
        ]
    )
    calls_df = spark.read.parquet(str(tmp_path / "plan")).filter(
        "spec_name = 'calls' AND tenant_id = 'a'"
    )
    assert_rows_equal(
        calls_df.select("date_from", "date_to"), [(date(2025, 1, 6), date(2025, 1, 10))]
    )


def test_cli_defaults_to_current_time(spark, awkward_dir, tmp_path):
    started_at = datetime.now(UTC)
    main(
        [
            "take_snapshot",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--table",
            "materials",
        ]
    )
    timestamps = (
        Store(spark, str(tmp_path))
        .read("materials_snapshot")
        .toArrow()["_snapshot_timestamp"]
        .to_pylist()
    )
    assert started_at <= min(timestamps) == max(timestamps) <= datetime.now(UTC)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert [job.__name__ for job in JOBS if f"| `{job.__name__}` |" not in readme] == []
