"""Schemas and readers for the landing and warehouse tables used by the jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from freshet.functions.text import name_sql
from freshet.operators.columns import filter_rows

CATALOG_PREFIX = "catalog:"
# Monetary job columns. They are prefixed in the table, but report labels omit the prefix.
JOB_MONEY_PREFIX = "jobs_"
JOB_MONEY_COLUMNS = (
    "subtotal",
    "total",
    "payments",
    "po_by_bill_costs",
    "estimate_sales_subtotal",
    "estimate_sales_installed",
    "total_costs",
    "total_revenue",
    "gross_margin",
    "gross_margin_pct",
)
_JOB_MONEY_DDL = ", ".join(
    f"{JOB_MONEY_PREFIX}{name} double" for name in JOB_MONEY_COLUMNS
)
COST_CENTER_LIST_TYPE = "array<struct<index: int, value: struct<id: bigint>>>"

SCHEMAS = {
    "report_specs": """
        spec_name string, report string, cadence string, from_offset int, to_offset int,
        timeframe string, allow_slicing boolean, id_col string, dates_between_col string,
        key_cols array<string>, constants map<string, string>, parameters map<string, string>, reset string""",
    "report_pages": """
        page_id bigint, tenant_id string, spec_name string, pulled_at timestamp_ntz,
        date_from date, date_to date, fields array<struct<label: string>>, data array<array<string>>""",
    "service_jobs": f"""
        job_id bigint, tenant_id string, job_type string, status string, customer_id bigint,
        technician_id bigint, created_date timestamp_ntz, scheduled_date timestamp_ntz,
        completion_date timestamp_ntz, summary string, days_out string, equipment string,
        {_JOB_MONEY_DDL}, _etl_update_datetime_utc timestamp_ntz""",
    "invoice_items": """
        invoice_id bigint, tenant_id string, job_id bigint, material_id bigint, item_type string,
        quantity double, item_price double, scheduled_date timestamp_ntz,
        completion_date timestamp_ntz, _etl_update_datetime_utc timestamp_ntz""",
    "job_stage": """
        stage_id bigint, tenant_id string, pulled_at timestamp_ntz, date_from date, date_to date,
        job_id bigint, status string, technician_id bigint, scheduled_date timestamp_ntz,
        completion_date timestamp_ntz, jobs_total double, jobs_payments double, campaign string""",
    "materials": """
        id bigint, code string, display_name string, description string, price double,
        active boolean, category_ids array<bigint>,
        primary_vendor struct<id: double, vendor_id: double, vendor_name: string>,
        created_on string, modified_on string, retired_on string, last_counted string""",
    "hr_responses": """
        response_id bigint, endpoint string, employee_id bigint, fetched_at timestamp_ntz,
        http_status int, body string""",
    "employees": """
        id bigint, full_name string, status string,
        custom_fields array<struct<name: string, value: string>>""",
    "employee_details": f"""
        id bigint, first_name string, last_name string, photo_href string, social_security string,
        national_id_numbers array<string>, address struct<street: string, city: string>,
        cost_centers_info struct<defaults: {COST_CENTER_LIST_TYPE}>,
        managers array<struct<index: int, empl_ref: struct<account_id: bigint>>>""",
    "file_listing": """
        id string, name string, created_time string, modified_time string, mime_type string,
        properties map<string, string>, parents array<string>""",
    "file_contents": "file_id string, content binary",
    "avatar_registry": "entity_id bigint, drive_id string, avatar_url string, updated_on timestamp",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the table's Parquet path, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a directory, using its declared schema if any, or from ``catalog:<database>``."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(name_sql(data_dir.removeprefix(CATALOG_PREFIX), table))
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, table))


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = ("*",),
    conditions: Iterable[str | Column] = (),
) -> DataFrame:
    """Read ``columns`` from the rows matching all ``conditions``. Both are pushed down to the Parquet scan."""
    return filter_rows(read_table(spark, data_dir, table), conditions).select(*columns)
