"""Compute period boundaries and date range slices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, to_date

from freshet.functions.dates import date_slices, get_period_bounds, build_timeframes
from freshet.plans.requests import NUM_SLICES
from freshet.sources.tables import read_table


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar week, month, quarter and year bounds for each job's scheduled date."""
    jobs = read_table(spark, data_dir, "service_jobs").select(
        "job_id", "tenant_id", "scheduled_date"
    )
    return jobs.withColumns(get_period_bounds(to_date("scheduled_date")))


def timeframe_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine reporting periods for each run date, using job creation dates as the run dates."""
    run_dates = read_table(spark, data_dir, "service_jobs").selectExpr(
        "to_date(created_date) AS run_date"
    )
    return (
        run_dates.dropna()
        .distinct()
        .select("run_date", inline(build_timeframes(col("run_date"))))
    )


def split_date_range(
    spark: SparkSession, data_dir: str, slices: int = NUM_SLICES
) -> DataFrame:
    """Split each customer's range of scheduled dates into slices for backfilling."""
    ranges = (
        read_table(spark, data_dir, "service_jobs")
        .groupBy("tenant_id", "customer_id")
        .agg(
            expr("to_date(min(scheduled_date)) AS first_day"),
            expr("to_date(max(scheduled_date)) AS last_day"),
        )
    )
    return ranges.select(
        "tenant_id",
        "customer_id",
        inline(date_slices(col("first_day"), col("last_day"), slices)),
    )
