"""Snapshots of the jobs and of the open invoice lines."""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from freshet.sinks.named import publish_view
from freshet.sinks.snapshots import (
    REPORT_DATE_COLUMN,
    SNAPSHOT_TIMESTAMP_COLUMN,
    UPDATED_BY_COLUMN,
    save_snapshot,
)
from freshet.sinks.store import Store
from freshet.sources.tables import read_table
from freshet.workspace import new_scratch_path


class SnapshotRun(NamedTuple):
    """The timestamp, writer and row filters of one snapshot run."""

    taken_at: datetime
    writer: str
    conditions: Sequence[str] = ()


# A morning, the end of the same business day, and the start of the next.
_SNAPSHOT_TIMES = (
    datetime(2024, 5, 15, 14, 0, tzinfo=UTC),
    datetime(2024, 5, 16, 3, 30, tzinfo=UTC),
    datetime(2024, 5, 16, 4, 30, tzinfo=UTC),
)
JOB_RUNS = (
    SnapshotRun(_SNAPSHOT_TIMES[0], "writer-1"),
    SnapshotRun(
        _SNAPSHOT_TIMES[1],
        "writer-2",
        ["status = 'Scheduled'", "technician_id IS NOT NULL"],
    ),
    SnapshotRun(_SNAPSHOT_TIMES[2], "writer-3"),
)
_OPEN_FILTERS = ("completion_date IS NULL",)
OPEN_LINE_RUNS = tuple(
    SnapshotRun(time, "writer-1", _OPEN_FILTERS) for time in _SNAPSHOT_TIMES
)


def take_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "service_jobs",
    now: datetime = _SNAPSHOT_TIMES[0],
    writer: str = "freshet",
    conditions: Sequence[str] = (),
    database: str | None = None,
) -> DataFrame:
    """Take the daily snapshot of any table, and return the row count of each stored snapshot."""
    output_dir = output_dir or new_scratch_path(spark, "snapshots")
    snapshots = _take_snapshots(
        spark,
        data_dir,
        table,
        output_dir,
        [SnapshotRun(now, writer, conditions)],
        daily=True,
    )
    if database:
        publish_view(
            Store(spark, output_dir), f"{table}_snapshot", database, f"{table}_snapshot"
        )
    return snapshots.groupBy(
        REPORT_DATE_COLUMN, SNAPSHOT_TIMESTAMP_COLUMN, UPDATED_BY_COLUMN
    ).count()


def daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    writer: str = "freshet",
) -> DataFrame:
    """Keep one snapshot of the jobs per business day; a later run on the same day overwrites it.

    Takes one snapshot as of ``now`` or, if ``now`` is omitted, the three defined for the sample data.
    """
    runs = [SnapshotRun(now, writer)] if now else JOB_RUNS
    return _take_snapshots(
        spark, data_dir, "service_jobs", output_dir, runs, daily=True
    ).select(
        "job_id",
        "tenant_id",
        "status",
        "technician_id",
        "scheduled_date",
        "jobs_total",
        SNAPSHOT_TIMESTAMP_COLUMN,
        REPORT_DATE_COLUMN,
        UPDATED_BY_COLUMN,
    )


def append_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    writer: str = "freshet",
) -> DataFrame:
    """Append a snapshot of the invoice lines of unfinished jobs on every run, including multiple runs per day.

    Takes one snapshot as of ``now`` or, if ``now`` is omitted, the three defined for the sample data.
    """
    runs = [SnapshotRun(now, writer, _OPEN_FILTERS)] if now else OPEN_LINE_RUNS
    return _take_snapshots(
        spark, data_dir, "invoice_items", output_dir, runs, daily=False
    )


def _take_snapshots(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str | None,
    runs: Sequence[SnapshotRun],
    daily: bool,
) -> DataFrame:
    store = Store(spark, output_dir)
    rows = read_table(spark, data_dir, table)
    for run in runs:
        save_snapshot(
            store,
            f"{table}_snapshot",
            rows,
            run.taken_at,
            run.writer,
            run.conditions,
            daily,
        )
    return store.read(f"{table}_snapshot")
