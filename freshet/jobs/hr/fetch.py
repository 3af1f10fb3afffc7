"""Ingest full pulls and per-employee documents from the HR API."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from freshet.functions.dates import wall_time
from freshet.jobs.hr.employees import upsert_wide_employees, build_wide_employees
from freshet.jobs.hr.loads import employee_list_load
from freshet.plans.hr import HTTP_OK, PAY_INFO, SENSITIVE_FIELDS
from freshet.sinks.loads import append_to_table
from freshet.sinks.store import Transaction, Store
from freshet.sources.json_bodies import parse_json_sql
from freshet.sources.remote import (
    THROTTLED_STATUS,
    TRANSIENT_STATUSES,
    HttpResponse,
    RateLimitPolicy,
    fetch_documents,
)
from freshet.sources.tables import SCHEMAS
from freshet.workspace import new_scratch_path

DOCUMENTS_TABLE = "employee_documents"
DETAILS_ENDPOINT = "employee_details"
# Called with an endpoint and an employee id.
DocumentFetcher = Callable[[str, int], HttpResponse]


def land_responses(
    requests: DataFrame,
    fetch: Callable[[dict], HttpResponse],
    fetched_at: datetime,
    data_dir: str,
    pacing: RateLimitPolicy,
) -> None:
    """Send one request per row of ``requests`` and append the responses to the landing table.

    Each row has an ``endpoint`` and any other columns ``fetch`` needs, such as a page or a date range.
    """
    responses = fetch_documents(
        _add_request_metadata(requests, fetched_at), fetch, pacing
    )
    append_to_table(responses, data_dir, "hr_responses", "endpoint")


def fetch_employee_documents(
    employees: DataFrame,
    fetch: DocumentFetcher,
    store: Store,
    fetched_at: datetime,
    pacing: RateLimitPolicy,
    steps: int = 4,
) -> DataFrame:
    """Fetch and store the details and pay responses for each employee ``id``, and return them as HR responses.

    ``fetch(endpoint, employee_id)`` sends one request. National identifiers are redacted inside the
    fetching task, and bodies that can't be parsed for redaction are discarded. Ids are hashed into
    ``steps`` batches, each committed separately. Rerunning with the same ``fetched_at`` and ``steps``
    only sends requests that are still missing, were throttled or failed transiently.
    """

    def drop_sensitive_fields(fields: dict) -> dict:
        return {
            name: value
            for name, value in fields.items()
            if name not in SENSITIVE_FIELDS
        }

    def fetch_redacted(request: dict) -> HttpResponse:
        status, body = fetch(request["endpoint"], request["employee_id"])
        if status != HTTP_OK or body is None:
            return HttpResponse(status, None)
        try:
            return HttpResponse(
                status,
                json.dumps(
                    json.loads(body, object_hook=drop_sensitive_fields),
                    separators=(",", ":"),
                ),
            )
        except (ValueError, RecursionError):
            return HttpResponse(status, None)

    employee_ids = employees.selectExpr("id AS employee_id").dropna().distinct()
    requests = employee_ids.select(
        explode(lit([DETAILS_ENDPOINT, PAY_INFO])).alias("endpoint"), "employee_id"
    )
    requests = _add_request_metadata(requests, fetched_at)
    partitions = [
        f"{fetched_at:%Y%m%dT%H%M%S%f}-{step + 1}-of-{steps}" for step in range(steps)
    ]
    send_requests = partial(
        fetch_documents, fetch=fetch_redacted, pacing=pacing, order=["employee_id"]
    )

    def ingest_batch(batch: DataFrame, partition: str, txn: Transaction) -> None:
        responses = send_requests(batch)
        if partition in txn.parts(DOCUMENTS_TABLE):
            completed = txn.read(DOCUMENTS_TABLE, [partition]).filter(
                ~col("http_status").isin(THROTTLED_STATUS, *TRANSIENT_STATUSES)
            )
            pending = batch.join(completed, ["endpoint", "employee_id"], "anti")
            if pending.isEmpty():
                return
            responses = completed.unionByName(send_requests(pending))
        txn.replace_parts(DOCUMENTS_TABLE, responses, partition, [partition])

    for step, partition in enumerate(partitions):
        store.update(
            partial(
                ingest_batch,
                requests.filter(f"pmod(xxhash64(employee_id), {steps}) = {step}"),
                partition,
            )
        )
    return store.latest().read(DOCUMENTS_TABLE, partitions)


def fetch_wide_employees(
    spark: SparkSession,
    data_dir: str,
    fetch: DocumentFetcher,
    fetched_at: datetime,
    pacing: RateLimitPolicy,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the employee list, fetch each employee's documents and upsert them into the wide table."""
    output_dir = output_dir or new_scratch_path(spark, "employees")
    employees = employee_list_load(spark, data_dir, output_dir)
    responses = fetch_employee_documents(
        employees,
        fetch,
        Store(spark, f"{output_dir}/{DOCUMENTS_TABLE}"),
        fetched_at,
        pacing,
    )
    document_sql = parse_json_sql(
        "body", StructType.fromDDL(SCHEMAS[DETAILS_ENDPOINT]).simpleString()
    )
    details = responses.filter(col("endpoint") == DETAILS_ENDPOINT).selectExpr(
        f"inline(array_compact(array({document_sql})))"
    )
    return upsert_wide_employees(
        build_wide_employees(employees, details, responses), output_dir
    )


def _add_request_metadata(requests: DataFrame, fetched_at: datetime) -> DataFrame:
    """Add ``fetched_at`` and a deterministic ``response_id``, so a repeated request gets the same id."""
    return requests.withColumn("fetched_at", wall_time(fetched_at)).selectExpr(
        "xxhash64(*) AS response_id", "*"
    )
