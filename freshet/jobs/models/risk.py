"""Logistic regression models for job cancellations and late upstream changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs.staged.batches import (
    JOB,
    JOBS_TABLE,
    get_latest_staged_rows,
    read_jobs_and_batches,
)
from freshet.operators.keys import lookup_join
from freshet.operators.logistic import fit_logistic, add_probability
from freshet.sinks.models import save_model
from freshet.sinks.store import Store
from freshet.sources.tables import read_table
from freshet.workspace import materialize


def job_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2024, 3, 1),
) -> DataFrame:
    """Predict each job's cancellation probability from its type and booking lead time.

    The model is trained on completed and canceled jobs created before ``train_before``.
    """
    is_training = f"status IN ('Completed', 'Canceled') AND to_date(created_date) < DATE '{train_before}'"
    jobs = read_table(spark, data_dir, JOBS_TABLE).selectExpr(
        "job_id",
        "tenant_id",
        "job_type",
        "status",
        "greatest(datediff(to_date(scheduled_date), to_date(created_date)), 0) AS lead_days",
        f"({is_training}) IS TRUE AS is_training",
    )
    model = fit_logistic(
        jobs.filter("is_training"),
        "status = 'Canceled'",
        "job_type",
        ["log1p(lead_days)"],
    )
    save_model(Store(spark, output_dir), "job_cancellation", model)
    return add_probability(jobs, model, "cancel_probability")


def late_change_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_on: date = date(2024, 5, 10),
) -> DataFrame:
    """Predict the probability that each loaded job changes upstream, to prioritize which jobs to refetch.

    The model is trained on jobs that have been staged again since they were loaded.
    """
    jobs, staged = read_jobs_and_batches(spark, data_dir)
    tracked_columns_sql = "struct(status, scheduled_date, jobs_payments)"
    upstream = get_latest_staged_rows(
        staged.selectExpr(
            *JOB, "pulled_at", "stage_id", f"{tracked_columns_sql} AS upstream"
        )
    )
    labeled = lookup_join(jobs, upstream.select(*JOB, "upstream"), JOB).selectExpr(
        "job_id",
        "tenant_id",
        "status",
        f"greatest(datediff(DATE '{loaded_on}', to_date(scheduled_date)), 0) AS age_days",
        "(jobs_payments < jobs_total) IS TRUE AS unpaid",
        f"{tracked_columns_sql} != upstream AS changed",
    )
    labeled = materialize(labeled)
    model = fit_logistic(
        labeled.filter("changed IS NOT NULL"),
        "changed",
        "status",
        ["unpaid", "log1p(age_days)"],
    )
    save_model(Store(spark, output_dir), "late_change", model)
    return add_probability(labeled, model, "change_probability")
