"""Tests for incremental runs that build on the state persisted by earlier runs."""

from datetime import UTC, datetime, timedelta

import pytest

from freshet.jobs.files.folders import (
    SYNC_TIME,
    employee_folder_creation,
    terminated_folder_archive,
)
from freshet.jobs.files.runs import file_hourly_run
from freshet.jobs.hr.loads import job_lookups_load
from freshet.jobs.reports.runs import late_page_refresh, spec_reset_reload
from freshet.jobs.staged import merges
from freshet.jobs.staged.batches import JOBS_TABLE
from freshet.jobs.warehouse.snapshots import append_snapshot
from freshet.sinks.store import Store
from freshet.sources.listing import FOLDER_MIME_TYPE
from tests.support import assert_rows_equal, write_tables


def make_staged_row(job_id, day, status="Scheduled"):
    """Build a staging row pulled on the given day of May, with a scheduled date and request window unique to the job."""
    scheduled_at = datetime(2024, 5, 20 + job_id)
    return (
        100 * day + job_id,
        "a",
        datetime(2024, 5, day, 12),
        scheduled_at.date(),
        scheduled_at.date(),
        job_id,
        status,
        None,
        scheduled_at,
    )


@pytest.mark.parametrize(
    "job",
    [
        merges.upsert_by_composite_key,
        merges.replace_requested_window,
        merges.lookback_refresh,
        merges.update_on_conflict,
        merges.refresh_and_snapshot,
    ],
)
def test_merges_daily_batches_incrementally(spark, tmp_path, job):
    seed_rows = [
        {"job_id": 2, "tenant_id": "a", "status": "Old"},
        {"job_id": 9, "tenant_id": "b", "status": "Old"},
    ]
    for day, staged_rows in {
        14: [make_staged_row(1, 14), make_staged_row(2, 14)],
        15: [make_staged_row(2, 15, "Hold"), make_staged_row(3, 15)],
    }.items():
        job(
            spark,
            write_tables(
                tmp_path / str(day), service_jobs=seed_rows, job_stage=staged_rows
            ),
            str(tmp_path / "out"),
        )
    jobs_df = Store(spark, str(tmp_path / "out")).read(JOBS_TABLE)
    assert_rows_equal(
        jobs_df.select("job_id", "status"),
        [(1, "Scheduled"), (2, "Hold"), (3, "Scheduled"), (9, "Old")],
    )


@pytest.mark.parametrize(
    "job", [merges.upsert_by_composite_key, merges.update_on_conflict]
)
def test_late_arriving_batch_does_not_overwrite_newer_rows(spark, tmp_path, job):
    newer_batch = [make_staged_row(1, 15, "Hold")]
    late_batch = [make_staged_row(1, 14), make_staged_row(2, 14)]
    for staged_rows in (
        newer_batch,
        newer_batch + late_batch,
        newer_batch + late_batch,
    ):
        jobs_df = job(
            spark,
            write_tables(tmp_path / "in", job_stage=staged_rows),
            str(tmp_path / "out"),
        )
    assert_rows_equal(
        jobs_df.select("job_id", "status"), [(1, "Hold"), (2, "Scheduled")]
    )
    assert Store(spark, str(tmp_path / "out")).latest().number == 2


def test_upsert_rewrites_only_bucket_with_changed_key(spark, tmp_path):
    def load_lookups(day, lookup_ids):
        items = ",".join(
            f'{{"id":{lookup_id},"display_name":"day {day}"}}'
            for lookup_id in lookup_ids
        )
        response = (
            day,
            "job_lookups",
            None,
            datetime(2024, 5, day),
            200,
            f'{{"items":[{items}]}}',
        )
        return job_lookups_load(
            spark,
            write_tables(tmp_path / "in", hr_responses=[response]),
            str(tmp_path / "out"),
        )

    before_df = load_lookups(1, range(20))
    after_df = load_lookups(2, [7])
    assert (
        len(set(before_df.inputFiles()) - set(after_df.inputFiles()))
        == 1
        < len(before_df.inputFiles())
    )
    assert_rows_equal(
        after_df.select("id", "display_name"),
        [(lookup_id, f"day {1 + (lookup_id == 7)}") for lookup_id in range(20)],
    )


def test_snapshot_retry_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", invoice_items=[{"invoice_id": 1}])
    run_times = [SYNC_TIME, SYNC_TIME, SYNC_TIME + timedelta(hours=1)]
    assert [
        append_snapshot(spark, data_dir, str(tmp_path / "out"), now).count()
        for now in run_times
    ] == [1, 1, 2]


@pytest.fixture
def file_store(tmp_path):
    """Employee 1 has a photo, 2 is terminated and has two folders, and 3 has no folder and is both active and terminated."""

    def make_item(item_id, parent_id, user_id=None):
        timestamp = "2024-05-01T00:00:00.000Z"
        return (
            item_id,
            item_id,
            timestamp,
            timestamp,
            FOLDER_MIME_TYPE if user_id else "image/png",
            user_id and {"user_id": user_id},
            [parent_id],
        )

    return write_tables(
        tmp_path / "in",
        employees=[
            (1, "One", "Active"),
            (2, "Two", "Terminated"),
            (3, "Three", "Active"),
            (3, "Three", "Terminated"),
        ],
        file_listing=[
            *(
                make_item(folder_id, "root-live", folder_id[1])
                for folder_id in ("f1", "f2a", "f2b")
            ),
            make_item("photo", "f1"),
        ],
        file_contents=[("photo", b"bytes")],
    )


def test_folder_jobs_share_state_across_runs(spark, file_store, tmp_path):
    def archive_folders():
        items_df = terminated_folder_archive(spark, file_store, str(tmp_path / "out"))
        return items_df.filter("parent_id = 'root-archive'").select("name")

    assert_rows_equal(
        employee_folder_creation(spark, file_store, str(tmp_path / "out")).select(
            "entity_id"
        ),
        [(3,)],
    )
    assert_rows_equal(archive_folders(), [("f2a",), ("Three",)])
    assert_rows_equal(archive_folders(), [("f2a",), ("Three",), ("f2b",)])
    assert employee_folder_creation(
        spark, file_store, str(tmp_path / "out"), SYNC_TIME + timedelta(hours=1)
    ).isEmpty()


def test_hourly_runs_are_incremental_and_restartable(spark, file_store, tmp_path):
    expected = [
        (1, "create", 3, None, None),
        (1, "copy", 1, "photo", 5),
        (1, "archive", 2, "f2a", None),
        (2, "archive", 2, "f2b", None),
        (2, "archive", 3, None, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            file_hourly_run(spark, file_store, str(tmp_path / "out")), expected
        )
    registry_df = Store(spark, str(tmp_path / "out")).read("avatar_registry")
    assert_rows_equal(
        registry_df.select("drive_id", "updated_on"),
        [("photo", datetime(2024, 5, 16, 12, tzinfo=UTC))],
    )
    assert [path.read_bytes() for path in tmp_path.glob("out/avatars/*/1.jpg")] == [
        b"bytes"
    ]
