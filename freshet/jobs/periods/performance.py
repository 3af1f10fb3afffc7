"""Aggregate completed jobs by reporting period."""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_estimate, hll_union_agg

from freshet.functions.dates import ROLLING_DAYS, TO_DATE_PERIODS
from freshet.functions.measures import MONEY_TYPE, round_to_cents, distinct_count_sketch
from freshet.operators.timeframes import (
    rollup_by_timeframe,
    aggregate_running_timeframes,
)
from freshet.sources.tables import read_table


def timeframe_rollup(
    spark: SparkSession, data_dir: str, today: date = date(2024, 5, 9)
) -> DataFrame:
    """Aggregate each technician's completed jobs, customers and revenue for the nine periods as of ``today``."""
    measures = [
        expr("count(*) AS completed_jobs"),
        expr("count(DISTINCT customer_id) AS customers"),
        F.sum(round_to_cents(col("jobs_total_revenue")))
        .cast(MONEY_TYPE)
        .alias("revenue"),
    ]
    jobs = read_table(spark, data_dir, "service_jobs")
    return rollup_by_timeframe(
        jobs, "completion_date", today, ["tenant_id", "technician_id"], measures
    )


def timeframe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the period-to-date and rolling totals that daily reports would have produced for each tenant."""
    daily_totals = _group_by_completion_day(
        read_table(spark, data_dir, "service_jobs")
    ).agg(
        expr("count(*) AS jobs"),
        F.sum(round_to_cents(col("jobs_total_revenue"))).alias("revenue"),
    )
    return aggregate_running_timeframes(
        daily_totals,
        ["tenant_id"],
        [*TO_DATE_PERIODS, *ROLLING_DAYS],
        lambda window: {
            "completed_jobs": F.sum("jobs").over(window),
            "revenue": F.sum("revenue").over(window).cast(MONEY_TYPE),
        },
    )


def approx_timeframe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count in each tenant's rolling and year-to-date periods.

    Jobs are pre-aggregated into one HyperLogLog sketch per tenant and day before the shuffle, and the
    sketches are then merged for each period.
    """
    jobs = read_table(spark, data_dir, "service_jobs").filter("customer_id IS NOT NULL")
    daily_sketches = _group_by_completion_day(jobs).agg(
        distinct_count_sketch("customer_id").alias("sketch")
    )
    return aggregate_running_timeframes(
        daily_sketches,
        ["tenant_id"],
        [*ROLLING_DAYS, "YTD"],
        lambda window: {
            "customers": hll_sketch_estimate(hll_union_agg("sketch").over(window))
        },
    )


def _group_by_completion_day(jobs: DataFrame) -> GroupedData:
    completed = jobs.filter("completion_date IS NOT NULL")
    return completed.groupBy(
        "tenant_id", expr("to_date(completion_date) AS data_end_date")
    )
