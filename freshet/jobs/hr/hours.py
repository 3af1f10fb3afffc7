"""Reconcile worked hours between the HR time summary and time entries endpoints."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from freshet.functions.dates import wall_time
from freshet.jobs.hr.pulls import parse_responses
from freshet.plans.hr import filter_responses_by_endpoint
from freshet.session import run_in_parallel
from freshet.sources.records import FaultCode, build_pull_aggregates
from freshet.sources.tables import read_table
from freshet.workspace import materialize

MILLISECONDS_PER_HOUR = 3_600_000
# Maps each endpoint to its employee id column and its total hours aggregate.
_HOURS_COLUMNS_BY_ENDPOINT = {
    "time_summary": ("employee_id", "coalesce(sum(total_hours), 0) AS summary_hours"),
    "time_entries": (
        "employee_account_id",
        f"coalesce(sum(double(total)), 0) / {MILLISECONDS_PER_HOUR} AS entry_hours",
    ),
}


class _DailyHours(NamedTuple):
    """One pull's hours per employee and day, with the date range the pull covers."""

    rows: DataFrame
    first_day: date | None
    last_day: date | None


def hours_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Return employee days where the latest time summary and time entries differ by over ``tolerance`` hours.

    Only dates covered by both pulls are compared. A source with no matching record has null hours.
    """
    responses = read_table(spark, data_dir, "hr_responses")
    summary, entries = run_in_parallel(
        spark,
        lambda endpoint: _get_latest_valid_pull(responses, endpoint),
        _HOURS_COLUMNS_BY_ENDPOINT,
    )
    hours = summary.rows.join(entries.rows, ["employee_id", "work_date"], "full")
    for pull in (summary, entries):
        hours = hours.filter(col("work_date").between(pull.first_day, pull.last_day))
    # Round so that floating-point error doesn't flag a difference exactly equal to the tolerance.
    return hours.filter(
        f"coalesce(bround(abs(summary_hours - entry_hours), 9) > {tolerance}, true)"
    )


def _get_latest_valid_pull(
    responses: DataFrame, endpoint: str, batch_size: int = 2
) -> _DailyHours:
    """Return the daily hours of the latest valid, non-empty pull, or an empty result if there is none.

    Only the latest ``batch_size`` pulls are parsed. If none qualifies, the search continues through
    older pulls, doubling the batch size each time.
    """
    responses = filter_responses_by_endpoint(responses, endpoint)
    latest_fetch_times = (
        responses.select("fetched_at")
        .distinct()
        .orderBy(desc("fetched_at"))
        .limit(batch_size)
    )
    min_fetched_at, pull_count = latest_fetch_times.selectExpr(
        "min(fetched_at)", "count(*)"
    ).first()
    in_batch = (
        col("fetched_at") >= wall_time(min_fetched_at) if pull_count else lit(False)
    )

    employee_column, hours_sql = _HOURS_COLUMNS_BY_ENDPOINT[endpoint]
    records = parse_responses(responses.filter(in_batch), endpoint)
    grouped = records.groupBy(
        "fetched_at",
        col(employee_column).alias("employee_id"),
        col("date").alias("work_date"),
    )
    daily_totals = materialize(grouped.agg(expr(hours_sql), *build_pull_aggregates()))
    pulls = daily_totals.groupBy("fetched_at").agg(
        expr(f"max(fault) = {FaultCode.NONE} AND sum(records) > 0 AS is_applied"),
        expr("min(work_date) AS first_day"),
        expr("max(work_date) AS last_day"),
    )
    daily_hours = daily_totals.dropna(subset=["employee_id", "work_date"]).drop(
        "pages", "records", "fault"
    )
    if pull := pulls.filter("is_applied").orderBy(desc("fetched_at")).first():
        pull_hours = daily_hours.filter(col("fetched_at") == wall_time(pull.fetched_at))
        return _DailyHours(pull_hours.drop("fetched_at"), pull.first_day, pull.last_day)
    if pull_count == batch_size:
        return _get_latest_valid_pull(
            responses.filter(~in_batch), endpoint, 2 * batch_size
        )
    return _DailyHours(daily_hours.filter("false").drop("fetched_at"), None, None)
