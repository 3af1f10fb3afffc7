"""Analysis of how staged batches change the jobs table and where their coverage has gaps."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from freshet.functions.dates import wall_time
from freshet.jobs.staged.batches import (
    BATCH_KEY,
    MERGE_BY_SPAN_AND_ID,
    JOB,
    get_latest_staged_rows,
    read_jobs_and_batches,
)
from freshet.operators.changes import (
    diff_row_counts,
    build_version_history,
    add_previous_values,
)
from freshet.operators.columns import TENANT, union_all
from freshet.operators.conform import conform_to_schema
from freshet.operators.keys import lookup_join
from freshet.operators.lifetimes import REMOVED_BY, add_removed_by
from freshet.operators.ranges import count_in_ranges
from freshet.sources.tables import read_table
from freshet.workspace import materialize


def conform_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with load timestamps, conformed to the schema of the jobs table."""
    jobs, batches = read_jobs_and_batches(spark, data_dir)
    return conform_to_schema(batches, jobs.schema)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's date range and its insert and delete counts when all batches are applied in order."""
    jobs, batches = read_jobs_and_batches(spark, data_dir)
    extents = materialize(
        MERGE_BY_SPAN_AND_ID.extents(batches, expr("count(*) AS inserted"))
    )
    removals = add_removed_by(MERGE_BY_SPAN_AND_ID, jobs, batches, extents)
    delete_counts = (
        removals.selectExpr(f"{REMOVED_BY}.*", f"{TENANT} IS NULL AS lacks_tenant")
        .groupBy(*BATCH_KEY)
        .agg(
            expr("count(*) AS deleted"),
            expr("count_if(lacks_tenant) AS without_tenant"),
        )
    )
    return lookup_join(extents, delete_counts, BATCH_KEY).selectExpr(
        *BATCH_KEY,
        "min_scheduled_date AS span_from",
        "max_scheduled_date AS span_to",
        "inserted",
        "coalesce(deleted, 0) AS deleted",
        "coalesce(without_tenant, 0) AS deleted_without_tenant",
    )


def job_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes from merging all batches. Rows that are reloaded unchanged are excluded."""
    jobs, batches = read_jobs_and_batches(spark, data_dir)
    merged_jobs = MERGE_BY_SPAN_AND_ID.apply(jobs, batches)
    return diff_row_counts(
        jobs, merged_jobs, [*JOB, "status", "technician_id", "scheduled_date"]
    )


def job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each job's SCD Type 2 history from overlapping pulls, with a validity interval per version."""
    tracked_columns = ["status", "technician_id", "scheduled_date", "jobs_total"]
    return build_version_history(
        _get_job_observations(spark, data_dir, tracked_columns),
        JOB,
        "pulled_at",
        tracked_columns,
    )


def approx_change_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days after their scheduled date each tenant's jobs still change, to size its lookback window."""
    tracked_columns = ["status", "scheduled_date", "jobs_total", "jobs_payments"]
    changes = add_previous_values(
        _get_job_observations(spark, data_dir, tracked_columns),
        JOB,
        "pulled_at",
        tracked_columns,
    ).filter("differs")
    ages = changes.selectExpr(
        TENANT, "datediff(to_date(pulled_at), to_date(previous.scheduled_date)) AS age"
    ).dropna()
    summary = ages.groupBy(TENANT).agg(
        expr("count(*) AS change_count"),
        expr("max(age) AS max_age"),
        expr("percentile_approx(age, array(0.5, 0.9, 0.99), 10000) AS ages"),
    )
    return summary.selectExpr(
        "* EXCEPT (ages)",
        "ages[0] AS age_p50",
        "ages[1] AS age_p90",
        "ages[2] AS age_p99",
    )


def span_edge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requested days outside each batch's date range, and the stored jobs in those gaps that the batch lacks."""
    jobs, batches = read_jobs_and_batches(spark, data_dir)
    request_bounds = expr("min(date_from) AS first_day"), expr(
        "max(date_to) AS last_day"
    )
    one_microsecond = "INTERVAL 1 MICROSECOND"
    extents = materialize(
        MERGE_BY_SPAN_AND_ID.extents(batches, *request_bounds)
    ).selectExpr(
        *BATCH_KEY,
        "min_scheduled_date AS span_from",
        "max_scheduled_date AS span_to",
        "CAST(first_day AS timestamp_ntz) AS window_from",
        f"CAST(date_add(last_day, 1) AS timestamp_ntz) - {one_microsecond} AS window_to",
    )
    # One gap before the batch's date range and one after it. If the range is null, the first gap is the whole window.
    gaps = extents.selectExpr(
        *BATCH_KEY,
        f"""stack(2,
            window_from, least(span_from - {one_microsecond}, window_to),
            greatest(span_to + {one_microsecond}, window_from), IF(span_to IS NULL, NULL, window_to)
        ) AS (gap_from, gap_to)""",
    )
    gap_row_counts = count_in_ranges(
        jobs, "scheduled_date", gaps, "gap_from", "gap_to", [TENANT]
    )

    stored_counts = (
        jobs.select(*JOB, "scheduled_date")
        .dropna()
        .groupBy(*JOB, "scheduled_date")
        .count()
    )
    matched_counts = lookup_join(
        stored_counts, batches.select(*JOB, "pulled_at").distinct(), JOB, "inner"
    )
    matched_in_gaps = lookup_join(
        matched_counts,
        gaps,
        BATCH_KEY,
        "semi",
        "scheduled_date BETWEEN gap_from AND gap_to",
    )

    gap_days = extents.selectExpr(
        *BATCH_KEY,
        "IF(span_from < window_from, 0, datediff(to_date(span_from), to_date(window_from))) AS days_before",
        "IF(span_to > window_to, 0, datediff(to_date(window_to), to_date(span_to))) AS days_after",
        "0 AS rows",
    )
    return (
        union_all(
            [
                gap_days,
                gap_row_counts,
                matched_in_gaps.selectExpr(*BATCH_KEY, "-count AS rows"),
            ]
        )
        .groupBy(*BATCH_KEY)
        .agg(
            expr("max(days_before) AS days_before"),
            expr("max(days_after) AS days_after"),
            expr("sum(rows) AS unconfirmed_rows"),
        )
    )


def lookback_misses(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2024, 5, 16),
    lookback_days: int = 14,
) -> DataFrame:
    """Find missing or stale jobs scheduled before the lookback window, which only a backfill can fix."""
    anchor_date = today - timedelta(days=1)
    jobs, staged_rows = read_jobs_and_batches(spark, data_dir)
    compared_columns = ["status", "scheduled_date", "jobs_total", "jobs_payments"]
    values_sql = f"struct({', '.join(compared_columns)})"
    latest_rows = get_latest_staged_rows(
        staged_rows.select(*JOB, *compared_columns, "pulled_at", "stage_id")
    )
    rows_before_window = latest_rows.filter(
        col("scheduled_date") < wall_time(anchor_date - timedelta(days=lookback_days))
    )
    upstream = rows_before_window.selectExpr(*JOB, f"{values_sql} AS upstream")
    matched_jobs = lookup_join(
        jobs.select(*JOB, *compared_columns), upstream, JOB, "inner"
    )
    comparison = matched_jobs.groupBy(*JOB).agg(
        expr(f"any({values_sql} <=> upstream) AS is_current")
    )
    return (
        upstream.join(comparison, list(JOB), "left")
        .filter("is_current IS NOT TRUE")
        .selectExpr(
            *JOB,
            "IF(is_current IS NULL, 'missing', 'stale') AS finding",
            f"datediff(DATE '{anchor_date}', to_date(upstream.scheduled_date)) AS days_back",
        )
    )


def _get_job_observations(
    spark: SparkSession, data_dir: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the staged rows, deduplicated to one row per job and pull."""
    staged_rows = read_table(spark, data_dir, "job_stage").select(
        *JOB, "pulled_at", "stage_id", *tracked_columns
    )
    return get_latest_staged_rows(staged_rows, [*JOB, "pulled_at"])
