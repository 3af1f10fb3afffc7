"""Strategies for merging staged batches into the jobs table. Each updates the stored table incrementally."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    to_date,
)

from freshet.functions.dates import BUSINESS_ZONE, business_date, month_label, wall_time
from freshet.jobs.staged.batches import (
    BATCH_KEY,
    MERGE_BY_SPAN_AND_ID,
    JOB,
    JOBS_TABLE,
    STAGED_COLUMNS,
    get_latest_staged_rows,
    read_jobs_and_batches,
)
from freshet.jobs.staged.stored import LINEAGE_COLUMNS, StoredJobs, update_jobs
from freshet.operators.changes import upsert
from freshet.operators.columns import LOADED_AT, TENANT, union_all
from freshet.operators.keys import get_latest_batches, lookup_join
from freshet.operators.lifetimes import REMOVED_BY, add_removed_by
from freshet.operators.merge import KeyMatch, Merge, RequestedDaysMatch
from freshet.sinks.monthly import merge_by_month
from freshet.sinks.parts import get_partition_values
from freshet.sinks.snapshots import REPORT_DATE_COLUMN
from freshet.sinks.store import Transaction, Store
from freshet.workspace import materialize

JOBS_BY_MONTH = "service_jobs_by_month"
MERGED_BATCHES = "merged_batches"
OPEN_JOBS = "open_jobs_snapshot"
OPEN_STATUSES = ("Scheduled", "In Progress", "Hold")


@dataclass(frozen=True)
class Lookback:
    """A window of scheduled dates, given as day offsets from ``anchor`` and read as of the end of that day."""

    name: str
    anchor: date
    from_offset: int
    to_offset: int

    def read(self, staged_rows: DataFrame) -> DataFrame:
        """Return the jobs in the window as of the end of the anchor day, as one batch per tenant."""
        read_at = wall_time(self.anchor + timedelta(days=1))
        start_date, end_date = (
            self.anchor + timedelta(days=offset)
            for offset in (self.from_offset, self.to_offset)
        )
        source = get_latest_staged_rows(staged_rows.filter(col("pulled_at") < read_at))
        rows_in_window = source.filter(
            to_date("scheduled_date").between(start_date, end_date)
        )
        return rows_in_window.withColumns(
            {"pulled_at": read_at, LOADED_AT: read_at, "loaded_by": lit(self.name)}
        )


def upsert_by_composite_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batches on the composite key of tenant and job id. Jobs deleted upstream are retained."""
    return _merge_new_batches(spark, data_dir, output_dir, Merge([KeyMatch(*JOB)]))


def replace_requested_window(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge on job id and the requested date range, which also captures deletes at a batch's boundaries."""
    merge_rules = Merge(
        [
            RequestedDaysMatch("scheduled_date", "date_from", "date_to"),
            KeyMatch("job_id"),
        ],
        tenant=TENANT,
    )
    return _merge_new_batches(spark, data_dir, output_dir, merge_rules)


def lookback_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = date(2024, 5, 17),
    lookback_days: int = 14,
    weekly_days: int = 365,
    days_ahead: int = 365,
) -> DataFrame:
    """Reprocess lookback windows to pick up late-arriving and corrected jobs; no row is dropped for arriving late.

    A wide window is read as of the last Monday before yesterday, and then a short one as of yesterday.
    """
    yesterday = today - timedelta(days=1)
    lookbacks = (
        Lookback(
            "weekly",
            yesterday - timedelta(days=yesterday.weekday() or 7),
            -weekly_days,
            days_ahead,
        ),
        Lookback("lookback", yesterday, -lookback_days, days_ahead),
    )

    def merge_batches(jobs: StoredJobs, staged_rows: DataFrame) -> None:
        staged_rows = staged_rows.select(*STAGED_COLUMNS, "pulled_at", "stage_id")
        # Skip lookbacks anchored before the last one applied, since they would revert its corrections.
        due_lookbacks = [
            lookback
            for lookback in lookbacks
            if lookback.anchor.isoformat() >= jobs.draft.notes.get("last_lookback", "")
        ]
        if due_lookbacks:
            jobs.draft.notes["last_lookback"] = yesterday.isoformat()
            batches = materialize(
                union_all(lookback.read(staged_rows) for lookback in due_lookbacks)
            )
            prior_pulled_at = nullif(col("pulled_at"), wall_time(today))
            jobs.rewrite(
                batches,
                lambda rows: MERGE_BY_SPAN_AND_ID.apply(
                    rows.withColumn("pulled_at", prior_pulled_at), batches
                ),
            )

    stored_rows = update_jobs(spark, data_dir, output_dir, merge_batches).read(
        JOBS_TABLE
    )
    return stored_rows.select(*STAGED_COLUMNS, "loaded_by").drop(LOADED_AT)


def update_on_conflict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new jobs and update only the staged columns of existing jobs, preserving their other columns."""

    def upsert_latest(rows: DataFrame, batches: DataFrame) -> DataFrame:
        source = get_latest_staged_rows(
            batches.select(*STAGED_COLUMNS, "pulled_at", "stage_id")
        )
        stored_pull_times = rows.selectExpr(*JOB, "pulled_at AS loaded_from").dropna()
        return upsert(
            rows,
            lookup_join(
                source, stored_pull_times, JOB, "anti", "loaded_from > pulled_at"
            ),
            JOB,
        )

    def merge_batches(jobs: StoredJobs, staged_rows: DataFrame) -> None:
        if (new_batches := jobs.take_new(staged_rows)) is not None:
            jobs.rewrite(new_batches, lambda rows: upsert_latest(rows, new_batches))

    return (
        update_jobs(spark, data_dir, output_dir, merge_batches)
        .read(JOBS_TABLE)
        .drop(*LINEAGE_COLUMNS)
    )


def monthly_target_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each tenant's latest batch exactly once into the month-partitioned jobs table, and return per-month counts."""
    jobs, staged_rows = read_jobs_and_batches(spark, data_dir)
    month = month_label("scheduled_date")

    def merge_latest_batches(txn: Transaction) -> DataFrame:
        batches = get_latest_batches(
            staged_rows.select(*STAGED_COLUMNS, "pulled_at"), [TENANT], ["pulled_at"]
        )
        if txn.has(MERGED_BATCHES):
            batches = lookup_join(batches, txn.read(MERGED_BATCHES), BATCH_KEY, "anti")
        batches = materialize(batches)
        extents = txn.log(MERGED_BATCHES, MERGE_BY_SPAN_AND_ID.extents(batches))
        return merge_by_month(
            txn, JOBS_BY_MONTH, "scheduled_date", MERGE_BY_SPAN_AND_ID, batches, extents
        )

    store = Store(spark, output_dir)
    if not store.latest().has(JOBS_BY_MONTH):
        store.update(lambda txn: txn.replace(JOBS_BY_MONTH, jobs, month))
    changes = store.update(merge_latest_batches)
    counts_after_merge = store.read(JOBS_BY_MONTH).groupBy(month.alias("month")).count()
    return lookup_join(changes, counts_after_merge, ["month"]).selectExpr(
        "month AS scheduled_month",
        "rows_before",
        "removed",
        "added",
        "coalesce(count, 0) AS rows_after",
        "rewritten",
    )


def refresh_and_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Merge the batches, snapshot the open jobs after each business day, and track the backlog.

    A row appears in the snapshots from its batch's date up to, but excluding, the date of the batch
    that deletes it, so all days are computed in one pass instead of one merge per day.
    """

    def merge_batches(jobs: StoredJobs, staged_rows: DataFrame) -> None:
        if (batches := jobs.take_new(staged_rows)) is None:
            return
        extents = MERGE_BY_SPAN_AND_ID.stored_extents(batches)
        snapshot_dates = sorted(
            get_partition_values(
                extents, business_date(col("pulled_at"), zone).cast("string")
            )
        )
        stored_rows = jobs.rows()
        is_open = col("status").isin(*OPEN_STATUSES)
        with_removed_by = add_removed_by(
            MERGE_BY_SPAN_AND_ID,
            stored_rows.withColumnRenamed("pulled_at", "_stored_at"),
            batches,
            extents,
        )
        rows = with_removed_by.select(
            *stored_rows.drop("pulled_at").columns,
            coalesce("pulled_at", "_stored_at").alias("pulled_at"),
            business_date(col("pulled_at"), zone).alias("_added_on"),
            business_date(col(f"{REMOVED_BY}.pulled_at"), zone).alias("_removed_on"),
        )
        rows = materialize(rows.filter(is_open | isnull("_removed_on")))
        active_dates_sql = "filter(_days, day -> coalesce(_added_on <= day, true) AND coalesce(day < _removed_on, true))"
        open_rows = rows.filter(is_open).withColumn(
            "_days", lit(snapshot_dates).cast("array<date>")
        )
        snapshots = open_rows.select(
            *stored_rows.drop(*LINEAGE_COLUMNS).columns,
            explode(expr(active_dates_sql)).alias(REPORT_DATE_COLUMN),
        )
        jobs.replace(rows.filter("_removed_on IS NULL"))
        jobs.draft.replace_parts(
            OPEN_JOBS, snapshots, col(REPORT_DATE_COLUMN).cast("string"), snapshot_dates
        )

    backlog = (
        update_jobs(spark, data_dir, output_dir, merge_batches)
        .read(OPEN_JOBS)
        .groupBy(REPORT_DATE_COLUMN, TENANT, "status")
    )
    return backlog.agg(
        expr("count(*) AS open_rows"), expr("min(scheduled_date) AS earliest_scheduled")
    )


def _merge_new_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None, merge_rules: Merge
) -> DataFrame:
    """Merge each batch exactly once. Newer batches that are still staged take precedence over a late-arriving one."""

    def merge_batches(jobs: StoredJobs, staged_rows: DataFrame) -> None:
        if (new_batches := jobs.take_new(staged_rows)) is not None:
            jobs.rewrite(
                new_batches,
                lambda rows: merge_rules.survivors(
                    union_all([rows, new_batches]), staged_rows
                ),
            )

    return (
        update_jobs(spark, data_dir, output_dir, merge_batches)
        .read(JOBS_TABLE)
        .select(*STAGED_COLUMNS)
    )
