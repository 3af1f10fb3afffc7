"""Keys, merge rules and read helpers for the staged batches and the jobs table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshet.operators.columns import LOADED_AT, TENANT, add_load_metadata
from freshet.operators.keys import get_top_row_per_key
from freshet.operators.merge import KeyMatch, Merge, RangeMatch
from freshet.sources.tables import read_table

JOBS_TABLE = "service_jobs"
JOB = (TENANT, "job_id")
BATCH_KEY = (TENANT, "pulled_at")
# The columns of the jobs table that a batch populates.
STAGED_COLUMNS = (
    "job_id",
    TENANT,
    "status",
    "technician_id",
    "scheduled_date",
    "completion_date",
    "jobs_total",
    "jobs_payments",
    LOADED_AT,
)
MERGE_BY_SPAN_AND_ID = Merge(
    [RangeMatch("scheduled_date"), KeyMatch("job_id")], "pulled_at", TENANT
)


def add_load_timestamp(staged_rows: DataFrame) -> DataFrame:
    """Add a load timestamp to the staged rows, taken from ``pulled_at``."""
    return add_load_metadata(staged_rows, col("pulled_at"))


def read_jobs_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the jobs table and the staged batches to merge into it, adding load timestamps to the batches."""
    return read_table(spark, data_dir, JOBS_TABLE), add_load_timestamp(
        read_table(spark, data_dir, "job_stage")
    )


def get_latest_staged_rows(
    staged_rows: DataFrame, keys: Sequence[str] = JOB
) -> DataFrame:
    """Return the latest row per ``keys`` (by default, per job), ordered by ``pulled_at`` and then ``stage_id``."""
    return get_top_row_per_key(
        staged_rows.filter("job_id IS NOT NULL"), keys, ["pulled_at", "stage_id"]
    )
