"""Tests for streaming jobs, including recovery from a failure between writing and checkpointing a micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException
from freshet.jobs.reports.runs import ReportRun
from freshet.plans.reports import REPORTS
from freshet.sinks.store import Store
from freshet.sources.tables import read_table
from freshet.sql_files import load_sql
from freshet.streaming.deliveries import run_available_now, stream_table
from freshet.streaming.tallies import (
    FEED_VOLUME,
    NEWEST_PHOTOS,
    count_feed_volume,
    stream_feed_volume,
    track_newest_photos,
)
from freshet.streaming.targets import build_target_writer
from tests.support import assert_matches_sql


@pytest.fixture
def crash_and_resume(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table in two micro-batches, fails right after the n-th commit, then restarts."""

    def run(table, job, dies_after):
        source_df = read_table(spark, awkward_dir, table)
        source_df.repartition(2).write.parquet(str(tmp_path / "inbox"))
        stream_df = (
            spark.readStream.schema(source_df.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "inbox"))
        )
        writer = (
            job(stream_df)
            .option("checkpointLocation", str(tmp_path / "checkpoint"))
            .trigger(availableNow=True)
        )
        original_update, commits = Store.update, []

        def update_then_fail(*args, **kwargs):
            commits.append(original_update(*args, **kwargs))
            if len(commits) == dies_after:
                raise OSError("lost")

        monkeypatch.setattr(Store, "update", update_then_fail)
        with pytest.raises(StreamingQueryException, match="lost"):
            writer.start().awaitTermination()
        writer.start().awaitTermination()

    return run


@pytest.mark.parametrize(
    "table, job, stored, statement",
    [
        ("report_pages", count_feed_volume, FEED_VOLUME, "stream_feed_volume"),
        ("file_listing", track_newest_photos, NEWEST_PHOTOS, "newest_photos"),
    ],
)
def test_micro_batch_replay_is_idempotent(
    spark, awkward_dir, crash_and_resume, table, job, stored, statement
):
    store = Store(spark)
    crash_and_resume(table, lambda stream_df: job(stream_df, store), dies_after=2)
    assert_matches_sql(store.read(stored), awkward_dir, load_sql(statement))


@pytest.mark.parametrize("files", [1, 30])
def test_table_is_streamed_in_place_and_only_new_files_are_read(
    spark, awkward_dir, tmp_path, files
):
    pages_df = read_table(spark, awkward_dir, "report_pages")
    output_dir = str(tmp_path / "out")
    revisions = []
    for batch_df in (
        pages_df.filter("page_id < 200"),
        None,
        pages_df.filter("page_id >= 100"),
    ):
        if batch_df is not None:
            batch_df.repartition(files).write.mode("append").parquet(
                str(tmp_path / "report_pages.parquet")
            )
        totals_df = stream_feed_volume(spark, str(tmp_path), output_dir, deliveries=2)
        revisions.append(Store(spark, output_dir).latest().number)
    assert_matches_sql(totals_df, awkward_dir, load_sql("stream_feed_volume"))
    assert revisions == [2, 2, 4]


def test_single_stream_writes_to_all_run_targets(spark, awkward_dir, tmp_path):
    run = ReportRun(
        spark, awkward_dir, reports=["projects", "dispatch", "technician_performance"]
    )
    run_available_now(
        build_target_writer(
            stream_table(spark, awkward_dir, "report_pages"), run, deliveries=3
        ),
        str(tmp_path),
    )
    for report, target in run.targets.items():
        assert_matches_sql(
            target.rows().select(*REPORTS[report].columns),
            awkward_dir,
            load_sql(f"{report}_refresh"),
        )
