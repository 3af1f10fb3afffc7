"""Streaming jobs that merge pulls into their target tables as pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from freshet.jobs.hr.loads import open_endpoint_target
from freshet.jobs.reports.refresh import open_target
from freshet.jobs.reports.runs import ReportRun
from freshet.jobs.staged.batches import (
    MERGE_BY_SPAN_AND_ID,
    JOBS_TABLE,
    STAGED_COLUMNS,
    add_load_timestamp,
)
from freshet.plans.hr import ENDPOINTS, endpoint_filter_sql
from freshet.plans.reports import REPORTS
from freshet.plans.specs import spec_filter_sql
from freshet.sinks.history import Feed
from freshet.sinks.pull_target import PullTarget
from freshet.sources.records import add_record_metadata
from freshet.sources.tables import read_table
from freshet.streaming.deliveries import (
    SUB_BATCHES_PER_BATCH,
    FILES_PER_BATCH,
    run_available_now,
    for_each_sub_batch,
    stream_table,
)


def build_target_writer(
    pages_df: DataFrame, target: PullTarget | ReportRun, deliveries: int = 1
) -> DataStreamWriter:
    """Return a writer that loads each micro-batch of ``pages_df`` into one target, or all targets of a run.

    Targets skip pages they have already loaded, so replaying a micro-batch after a failure is
    idempotent. The caller must set a checkpoint location and a trigger, then start the writer.
    """
    return for_each_sub_batch(pages_df, target.load, deliveries)


def stream_jobs_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    deliveries: int = SUB_BATCHES_PER_BATCH,
) -> DataFrame:
    """Stream the staged batches into the jobs table, merging by date range and job ID."""

    def parse_staged_rows(df: DataFrame) -> DataFrame:
        return add_record_metadata(
            add_load_timestamp(df).select("stage_id", "pulled_at", *STAGED_COLUMNS)
        )

    feed = Feed(
        "stage_id", parse_staged_rows, MERGE_BY_SPAN_AND_ID, month_of="scheduled_date"
    )
    target_path = f"{output_dir}/staged_jobs" if output_dir else None
    target = PullTarget(
        spark, feed, target_path, seed=read_table(spark, data_dir, JOBS_TABLE)
    )
    staged_df = stream_table(spark, data_dir, "job_stage", files_per_batch)
    return _run_stream_to_target(staged_df, target, deliveries).select(*STAGED_COLUMNS)


def stream_calls_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    deliveries: int = SUB_BATCHES_PER_BATCH,
) -> DataFrame:
    """Stream raw report pages into the call log. A pull is rolled back if a late page invalidates it."""
    target = open_target(spark, data_dir, "calls", output_dir)
    pages_df = stream_table(spark, data_dir, "report_pages", files_per_batch).filter(
        spec_filter_sql(["calls"])
    )
    return _run_stream_to_target(pages_df, target, deliveries).select(
        *REPORTS["calls"].columns
    )


def stream_time_entries_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    deliveries: int = SUB_BATCHES_PER_BATCH,
) -> DataFrame:
    """Stream HR responses and upsert time entries by ID. A late response never overwrites a newer one."""
    target = open_endpoint_target(spark, "time_entries", output_dir)
    responses_df = stream_table(spark, data_dir, "hr_responses", files_per_batch)
    entries_df = _run_stream_to_target(
        responses_df.filter(endpoint_filter_sql("time_entries")), target, deliveries
    )
    return entries_df.select(*ENDPOINTS["time_entries"].layout.columns).drop(
        "cost_centers"
    )


def _run_stream_to_target(
    pages_df: DataFrame, target: PullTarget, deliveries: int
) -> DataFrame:
    run_available_now(
        build_target_writer(pages_df, target, deliveries), f"{target.path}/stream"
    )
    return target.rows()
