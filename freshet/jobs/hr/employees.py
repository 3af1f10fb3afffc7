"""Flattened employee tables, built from nested employee documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from freshet.functions.lists import get_custom_field
from freshet.functions.text import object_name, object_url
from freshet.operators.columns import sanitize_for_load, sort_columns
from freshet.operators.keys import get_top_row_per_key
from freshet.operators.merge import KeyMatch, Merge
from freshet.operators.nested import flatten_structs, expand_array_to_columns
from freshet.plans.files import AVATAR_EXTENSION, AVATAR_URL
from freshet.plans.hr import HTTP_OK, PAY_INFO, SENSITIVE_FIELDS
from freshet.sinks.loads import merge_batch
from freshet.sinks.store import Store
from freshet.sources.json_bodies import parse_json_sql
from freshet.sources.tables import read_table

WIDE_TABLE = "employees_full"
COST_CENTER_COLUMNS = 4
MANAGER_COLUMNS = 2


def get_default_job_ids(responses: DataFrame) -> DataFrame:
    """Return the ``job_id`` from the latest pay response per employee ``id``, with no fallback to older responses."""
    pay_responses = responses.filter(
        f"endpoint = '{PAY_INFO}' AND employee_id IS NOT NULL"
    )
    latest = get_top_row_per_key(
        pay_responses, ["employee_id"], ["fetched_at", "response_id"]
    )
    parsed_body = parse_json_sql("body", "struct<default_job: struct<id: bigint>>")
    return latest.filter(f"http_status = {HTTP_OK}").selectExpr(
        "employee_id AS id", f"{parsed_body}.default_job.id AS job_id"
    )


def build_wide_employees(
    ids: DataFrame, details: DataFrame, responses: DataFrame, base_url: str = AVATAR_URL
) -> DataFrame:
    """Build one flattened row for each of ``ids`` that has a detail document, excluding national identifiers."""
    employees = flatten_structs(details, drop=SENSITIVE_FIELDS).join(
        ids.select("id").distinct(), "id", "semi"
    )
    employees = employees.join(get_default_job_ids(responses), "id", "left")
    photo_url = when(
        col("photo_href") != "",
        object_url(base_url, object_name(col("id"), AVATAR_EXTENSION)),
    )
    employees = expand_array_to_columns(
        employees,
        "cost_centers_info_defaults",
        "value.id",
        "cost_center_{}",
        COST_CENTER_COLUMNS,
    )
    employees = expand_array_to_columns(
        employees, "managers", "empl_ref.account_id", "manager_{}_id", MANAGER_COLUMNS
    )
    return sanitize_for_load(
        employees.withColumn("photo_href", photo_url).drop(
            "cost_centers_info_defaults", "managers"
        )
    )


def upsert_wide_employees(batch: DataFrame, output_dir: str | None) -> DataFrame:
    """Upsert wide rows by id, and return the stored table."""
    store = Store(
        batch.sparkSession, f"{output_dir}/{WIDE_TABLE}" if output_dir else None
    )
    return store.update(
        lambda txn: merge_batch(txn, WIDE_TABLE, batch, Merge([KeyMatch("id")]))
    )


def load_wide_employees(
    spark: SparkSession, data_dir: str, ids: DataFrame, output_dir: str | None
) -> DataFrame:
    """Build and upsert the wide rows for ``ids`` from the landed documents, and return the stored table."""
    details, responses = (
        read_table(spark, data_dir, table)
        for table in ("employee_details", "hr_responses")
    )
    return upsert_wide_employees(
        build_wide_employees(ids, details, responses), output_dir
    )


def wide_employee_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide table for the employees in the warehouse's ``employees`` table."""
    return load_wide_employees(
        spark, data_dir, read_table(spark, data_dir, "employees"), output_dir
    )


def flatten_employee_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the detail documents into sanitized columns sorted by name, excluding national identifiers."""
    details = read_table(spark, data_dir, "employee_details")
    return sort_columns(
        sanitize_for_load(flatten_structs(details, drop=SENSITIVE_FIELDS))
    )


def custom_field_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each employee's technician level from their custom fields."""
    level = get_custom_field("custom_fields", "Technician Level")
    return read_table(spark, data_dir, "employees").select(
        "id", "status", level.alias("technician_level")
    )


def widen_cost_centers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the cost center arrays into numbered columns, sized to the longest array, and store the result.

    Because the number of columns depends on the data, the stored table is returned unpivoted.
    """
    cost_centers = read_table(spark, data_dir, "employee_details").select(
        "id", "cost_centers_info.defaults"
    )
    wide = expand_array_to_columns(
        cost_centers, "defaults", "value.id", "cost_center_{}"
    ).drop("defaults")
    stored = Store(spark, output_dir).replace("employee_cost_centers", wide)
    map_entries = ", ".join(f"'{name}', {name}" for name in stored.columns[1:])
    return stored.selectExpr(
        "id",
        f"explode(CAST(map({map_entries}) AS map<string, bigint>)) AS (column_name, cost_center_id)",
    )
