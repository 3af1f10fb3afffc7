"""Jobs that read, smoke-test and overwrite warehouse tables."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, to_date

from freshet.functions.dates import wall_time
from freshet.jobs.staged.batches import MERGE_BY_SPAN_AND_ID, JOBS_TABLE
from freshet.operators.columns import add_constants, union_all
from freshet.sinks.loads import upsert_latest_batches, merge_batch
from freshet.sinks.store import Store
from freshet.sources.tables import read_table, scan_table
from freshet.workspace import new_scratch_path

_UNPAID_COLUMNS = (
    "job_id",
    "tenant_id",
    "customer_id",
    "completion_date",
    "jobs_total",
    "jobs_payments",
)
_UNPAID_THIS_YEAR_FILTERS = (
    "status = 'Completed'",
    "completion_date >= TIMESTAMP_NTZ '2024-01-01'",
    "jobs_payments < jobs_total",
)


def filtered_table_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = JOBS_TABLE,
    columns: Sequence[str] = _UNPAID_COLUMNS,
    conditions: Iterable[str] = _UNPAID_THIS_YEAR_FILTERS,
) -> DataFrame:
    """Scan a table with a projection and filters. Defaults to completed jobs that aren't fully paid."""
    return scan_table(spark, data_dir, table, columns, conditions)


def union_by_name(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (JOBS_TABLE, "job_stage"),
) -> DataFrame:
    """Union tables with different schemas, recording each row's source table in ``origin``."""
    unioned_df = union_all(
        add_constants(read_table(spark, data_dir, table), {"origin": table})
        for table in tables
    )
    return unioned_df.selectExpr("origin", "* EXCEPT (origin)")


def latest_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest staged rows for inspection after a load. Each task keeps only its local top N."""
    sort_order = [desc("pulled_at"), desc("stage_id")]
    stage_df = read_table(spark, data_dir, "job_stage").select(
        "stage_id", "tenant_id", "pulled_at", "job_id", "status"
    )
    latest_df = stage_df.orderBy(*sort_order).limit(count)
    return latest_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("row_rank"), "*"
    )


def table_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the jobs table by writing an empty copy and fetching one sample row."""
    jobs_df = read_table(spark, data_dir, JOBS_TABLE)
    scratch_path = new_scratch_path(spark, "probe")
    jobs_df.limit(0).write.parquet(scratch_path)
    copy_df = spark.read.parquet(scratch_path)
    return jobs_df.limit(1).selectExpr(
        f"bigint({copy_df.count()}) AS copy_rows",
        f"{len(copy_df.columns)} AS copy_columns",
        "job_id",
        "tenant_id",
        "status",
    )


def reset_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the jobs table, then drop it for all tenants and rebuild it from the last day's batches."""
    store = Store(spark, output_dir)
    store.replace(JOBS_TABLE, read_table(spark, data_dir, JOBS_TABLE))
    stage_df = read_table(spark, data_dir, "job_stage")
    last_day = stage_df.select(
        to_date(F.max("pulled_at")).cast("timestamp_ntz")
    ).scalar()
    batch_df = stage_df.filter(col("pulled_at") >= last_day)
    return store.update(
        lambda draft: merge_batch(
            draft, JOBS_TABLE, batch_df, MERGE_BY_SPAN_AND_ID, reset=True
        )
    )


def retain_last_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = datetime(2024, 5, 16),
) -> DataFrame:
    """Upsert each tenant's latest batch over two loads. Tenants absent from the second load are unchanged."""
    store = Store(spark, output_dir)
    stage_df = read_table(spark, data_dir, "job_stage")
    is_first_load = col("pulled_at") < wall_time(second_load_from)
    for load_df in (stage_df.filter(is_first_load), stage_df.filter(~is_first_load)):
        upsert_latest_batches(store, "last_batches", load_df)
    return store.read("last_batches")
