"""Fetch data from remote services inside Spark tasks.

The caller supplies a function that makes a single request. It is sent to the executors, so it must be
picklable. Responses are materialized in the shared folder before they are returned, so that requests
are not repeated and all downstream steps see the same responses.
"""

import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 25_000
# Status recorded for a request when the service is unreachable.
UNREACHABLE_STATUS = 599
# Retryable statuses, and the status that signals throttling.
TRANSIENT_STATUSES = frozenset({429, 500, 502, 504, UNREACHABLE_STATUS})
THROTTLED_STATUS = 503
# A task flushes its buffered responses when it reaches either limit.
_RESPONSES_PER_BATCH = 500
_RECORDS_PER_BATCH = 5_000


class Page(NamedTuple):
    """One page of a report: its column labels, its records, and the total record count across all pages.

    A page whose labels or records are None has failed. A service that controls its own page size sets
    ``pages`` to the page count, and one that serves cached results sets ``as_of`` to their UTC creation time.
    """

    labels: Sequence[str] | None
    records: Sequence[Sequence[str | None]] | None
    total_records: int
    pages: int | None = None
    as_of: datetime | None = None


# Takes a request, a one-based page number and a page size. Returns None if the request failed.
PageFetcher = Callable[[dict, int, int], Page | None]


class HttpResponse(NamedTuple):
    """The status and body of a response."""

    status: int
    body: str | None


@dataclass(frozen=True)
class RateLimitPolicy:
    """Concurrency, total request rate and retry settings for a service."""

    connections: int = 8
    requests_per_second: float = float("inf")
    retries: int = 3
    backoff_seconds: float = 1.0
    throttle_seconds: float = 60.0

    def paced(
        self, request_fn: Callable[..., HttpResponse]
    ) -> Callable[..., HttpResponse]:
        """Wrap ``request_fn`` with rate limiting and retries for one task, which gets an equal share of the rate.

        Throttling, transient statuses and connection errors are retried. Once retries are exhausted, the
        last response is returned unchanged, and a connection error is reported as ``UNREACHABLE_STATUS``.
        """
        interval = self.connections / self.requests_per_second
        next_request_time = time.monotonic()

        def call_with_retries(*args) -> HttpResponse:
            nonlocal next_request_time
            for attempt in range(self.retries + 1):
                if (wait_seconds := next_request_time - time.monotonic()) > 0:
                    time.sleep(wait_seconds)
                next_request_time = time.monotonic() + interval
                retry_delay = self.backoff_seconds * 2**attempt
                try:
                    response = request_fn(*args)
                except OSError:
                    response = HttpResponse(UNREACHABLE_STATUS, None)
                if response[0] == THROTTLED_STATUS:
                    retry_delay = self.throttle_seconds
                elif response[0] not in TRANSIENT_STATUSES:
                    break
                next_request_time = max(
                    next_request_time, time.monotonic() + retry_delay
                )
            return response

        return call_with_retries


def fetch_report_pages(
    requests: DataFrame,
    fetch_page: PageFetcher,
    page_size: int = PAGE_SIZE,
    connections: int | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Fetch all pages for each row of ``requests``, such as a tenant and date range.

    The result has the request columns, ``page_no``, ``as_of`` and the envelope columns ``fields`` and
    ``data``, which are null for a failed page. First pages provide the page count, and the remaining pages
    are distributed across all connections to avoid skew from very large requests. Each connection
    requests consecutive pages, so that the service can read sequentially instead of seeking. The
    default is one connection per core.

    Set ``read_once`` if the result is only written out. The remaining pages are then fetched during
    that write instead of being materialized first.
    """
    connections = connections or requests.sparkSession.sparkContext.defaultParallelism

    def fetch_envelope(request: dict) -> dict:
        page = fetch_page(request, request["page_no"], page_size)
        if page is None:
            return {}
        fields = (
            None if page.labels is None else [{"label": label} for label in page.labels]
        )
        page_count = page.pages or -(-page.total_records // page_size)
        return {
            "fields": fields,
            "data": page.records,
            "_pages": page_count,
            "as_of": page.as_of,
        }

    envelope_ddl = "fields array<struct<label: string>>, data array<array<string>>"
    first_page_ddl = f"as_of timestamp_ntz, {envelope_ddl}, _pages int"
    order = [_request_sort_key(requests), "page_no"]
    first_pages_df = materialize(
        _execute_requests(
            requests.withColumn("page_no", lit(1)),
            fetch_envelope,
            first_page_ddl,
            connections,
            order,
        )
    )
    page_numbers_sql = "explode(sequence(2, _pages)) AS page_no"
    remaining_requests_df = first_pages_df.where("_pages > 1").selectExpr(
        *requests.columns, page_numbers_sql, "as_of"
    )
    if remaining_requests_df.isEmpty():
        return first_pages_df.drop("_pages")
    remaining_pages_df = _execute_requests(
        remaining_requests_df, fetch_envelope, envelope_ddl, connections, order
    )
    return first_pages_df.drop("_pages").union(
        remaining_pages_df if read_once else materialize(remaining_pages_df)
    )


def fetch_documents(
    requests: DataFrame,
    fetch: Callable[[dict], HttpResponse],
    pacing: RateLimitPolicy,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``http_status`` and ``body`` to each row of ``requests``. The result is lazy, so write it before using it.

    If ``order`` columns are given, each connection processes one range of their values in ascending order.
    """
    rate_limited_fetch = None

    def fetch_document(request: dict) -> dict:
        nonlocal rate_limited_fetch
        rate_limited_fetch = rate_limited_fetch or pacing.paced(fetch)
        status, body = rate_limited_fetch(request)
        return {"http_status": status, "body": body}

    return _execute_requests(
        requests,
        fetch_document,
        "http_status int, body string",
        pacing.connections,
        [*order, _request_sort_key(requests)],
    )


def _request_sort_key(requests: DataFrame) -> Column:
    """Serialize each request to JSON so that it can be sorted regardless of its column types."""
    return to_json(struct(*requests.columns))


def _execute_requests(
    requests: DataFrame,
    request_fn: Callable[[dict], dict],
    response_ddl: str,
    connections: int,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the ``response_ddl`` columns to each request. Each connection processes one range partition, sorted by ``order``."""
    response_schema = StructType.fromDDL(response_ddl)
    arrow_schema = to_arrow_schema(response_schema)

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        responses, record_count = [], 0
        for end, request in enumerate(batch.to_pylist(maps_as_pydicts="strict"), 1):
            responses.append(request_fn(request))
            if (data := responses[-1].get("data")) is not None:
                record_count += len(data)
            if record_count >= _RECORDS_PER_BATCH or end == batch.num_rows:
                completed_requests = batch.slice(end - len(responses), len(responses))
                columns = (
                    completed_requests.columns
                    + pa.RecordBatch.from_pylist(responses, arrow_schema).columns
                )
                yield pa.record_batch(
                    columns, names=completed_requests.schema.names + arrow_schema.names
                )
                responses, record_count = [], 0

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                yield from process_batch(batch.slice(start, _RESPONSES_PER_BATCH))

    partitioned_df = requests.withColumn("_turn", struct(*order)).repartitionByRange(
        connections, "_turn"
    )
    sorted_df = partitioned_df.sortWithinPartitions("_turn").drop("_turn")
    return sorted_df.mapInArrow(
        process_partition, StructType(requests.schema.fields + response_schema.fields)
    )
