"""Deduplication and reconciliation jobs for inconsistencies caused by repeated loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from freshet.functions.measures import round_to_cents
from freshet.jobs.staged.batches import JOB, JOBS_TABLE
from freshet.operators.columns import LOADED_AT
from freshet.operators.keys import get_top_row_per_key
from freshet.sinks.store import Transaction, Store
from freshet.sources.tables import read_table


def duplicate_key_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the jobs, keeping the most recently loaded row per key, and quarantine rows with a null job id."""
    jobs = read_table(spark, data_dir, JOBS_TABLE)
    order_columns = [
        LOADED_AT,
        "completion_date",
        "scheduled_date",
        "status",
        "jobs_total",
    ]
    deduplicated = get_top_row_per_key(
        jobs.filter("job_id IS NOT NULL"),
        JOB,
        order_columns,
        expr("count(*) AS copies"),
    )

    def write_tables(txn: Transaction) -> DataFrame:
        txn.replace(JOBS_TABLE, deduplicated.select(*jobs.columns, "copies"))
        txn.replace(f"{JOBS_TABLE}_without_id", jobs.filter("job_id IS NULL"))
        return txn.read(JOBS_TABLE)

    stored_rows = Store(spark, output_dir).update(write_tables)
    return stored_rows.select(
        *JOB,
        "status",
        "scheduled_date",
        "completion_date",
        "jobs_total",
        LOADED_AT,
        "copies",
    )


def invoice_job_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose subtotal and invoice line total differ by more than a cent, or that exist in only one table."""
    jobs, items = (
        read_table(spark, data_dir, table).dropna(subset=JOB)
        for table in (JOBS_TABLE, "invoice_items")
    )
    subtotal = round_to_cents(col("jobs_subtotal"))
    job_subtotals = jobs.groupBy(*JOB).agg(
        max_by(subtotal, struct(LOADED_AT, subtotal)).alias("job_subtotal")
    )
    item_totals = items.groupBy(*JOB).agg(
        F.sum(round_to_cents(col("quantity")) * round_to_cents(col("item_price")))
        .cast("decimal(28, 4)")
        .alias("item_total"),
        expr("count(*) AS item_rows"),
    )
    mismatches = job_subtotals.join(item_totals, list(JOB), "full").filter(
        "coalesce(abs(job_subtotal - item_total) > 0.01, true)"
    )
    finding_sql = "CASE WHEN job_subtotal IS NULL THEN 'no_job' WHEN item_total IS NULL THEN 'no_items' ELSE 'differs' END"
    return mismatches.selectExpr(
        *JOB,
        f"{finding_sql} AS finding",
        "job_subtotal",
        "item_total",
        "coalesce(item_rows, 0) AS item_rows",
    )
