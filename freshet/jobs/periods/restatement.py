"""Measure how later loads restate the metrics of previously reported periods."""

from datetime import UTC, date, datetime, time, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from freshet.functions.dates import wall_time
from freshet.functions.measures import MONEY_TYPE, round_to_cents
from freshet.functions.text import literal_sql, name_sql
from freshet.jobs.reports.refresh import read_landed_pages, open_target, publish_target
from freshet.jobs.staged.batches import JOBS_TABLE
from freshet.jobs.warehouse.snapshots import take_snapshot
from freshet.operators.columns import TENANT, union_all
from freshet.operators.timeframes import rollup_by_timeframe
from freshet.sinks.named import publish_view
from freshet.sinks.snapshots import REPORT_DATE_COLUMN
from freshet.sinks.store import Store
from freshet.sources.tables import CATALOG_PREFIX, read_table

SNAPSHOT = f"{JOBS_TABLE}_snapshot"
FIGURES = "period_figures"


def period_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    snapshot_day: date = date(2024, 5, 13),
    today: date = date(2024, 5, 16),
) -> DataFrame:
    """Refresh the jobs table, snapshot it, refresh again and compare each technician's period metrics.

    The steps share tables through the catalog in ``database``, which defaults to a new database.
    """
    store, database = Store(spark, output_dir), database or f"restatement_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name_sql(database)} LOCATION {literal_sql(store.folder.path('names'))}"
    )
    pages = read_landed_pages(spark, data_dir, ["jobs_scheduled"])
    cutoff_date = snapshot_day + timedelta(days=1)

    def refresh_jobs(landed_pages: DataFrame) -> None:
        target = open_target(spark, data_dir, "jobs", store.folder.uri)
        target.load(landed_pages)
        publish_target(target, "jobs", database)

    if snapshot_day.isoformat() not in store.latest().parts(SNAPSHOT):
        refresh_jobs(pages.filter(col("pulled_at") < wall_time(cutoff_date)))
        take_snapshot(
            spark,
            CATALOG_PREFIX + database,
            store.folder.uri,
            JOBS_TABLE,
            now=datetime.combine(cutoff_date, time(), UTC),
        )
    publish_view(store, SNAPSHOT, database, SNAPSHOT)
    refresh_jobs(pages)
    store.replace(
        FIGURES,
        compute_period_restatements(
            spark, CATALOG_PREFIX + database, snapshot_day, today
        ),
    )
    publish_view(store, FIGURES, database, FIGURES)
    return read_table(spark, CATALOG_PREFIX + database, FIGURES)


def compute_period_restatements(
    spark: SparkSession, data_dir: str, snapshot_day: date, today: date
) -> DataFrame:
    """Return snapshot and current job counts and revenue per technician for the periods as of ``today``."""
    snapshot = read_table(spark, data_dir, SNAPSHOT).filter(
        col(REPORT_DATE_COLUMN) == snapshot_day
    )
    is_snapshot = col(REPORT_DATE_COLUMN).isNotNull()
    revenue = round_to_cents(col("jobs_total_revenue"))
    measures = [
        count_if(is_snapshot).alias("snapshot_jobs"),
        F.sum(when(is_snapshot, revenue).otherwise(0))
        .cast(MONEY_TYPE)
        .alias("snapshot_revenue"),
        count_if(~is_snapshot).alias("completed_jobs"),
        F.sum(when(~is_snapshot, revenue).otherwise(0))
        .cast(MONEY_TYPE)
        .alias("revenue"),
    ]
    combined = union_all([read_table(spark, data_dir, JOBS_TABLE), snapshot])
    metrics = rollup_by_timeframe(
        combined, "completion_date", today, [TENANT, "technician_id"], measures
    )
    return metrics.drop("data_start_date", "data_end_date")
