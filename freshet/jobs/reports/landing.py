"""Report ingestion: plan requests, fetch pages and read landed page files."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_list, expr, inline, struct, xxhash64
from pyspark.sql.types import StructType

from freshet.functions.dates import wall_time
from freshet.operators.columns import TENANT
from freshet.operators.conform import conform_to_schema
from freshet.plans.reports import PULL_KEY_COLUMNS
from freshet.plans.requests import (
    resolve_offset_ranges,
    slice_date_ranges,
    resolve_timeframe_ranges,
)
from freshet.sinks.loads import append_to_table
from freshet.sources.envelopes import (
    parse_envelope_cells,
    extract_raw_envelope_records,
    read_envelope_files,
)
from freshet.sources.remote import PAGE_SIZE, PageFetcher, fetch_report_pages
from freshet.sources.tables import read_table
from freshet.workspace import new_scratch_path


def pull_plan(
    spark: SparkSession, data_dir: str, today: date = date(2024, 5, 19)
) -> DataFrame:
    """Return the date ranges and backfill slices to request on ``today`` for each tenant and day-offset spec."""
    return _plan_requests(
        spark,
        data_dir,
        resolve_offset_ranges(read_table(spark, data_dir, "report_specs"), today),
        today,
    )


def period_pull_plan(
    spark: SparkSession, data_dir: str, today: date = date(2024, 5, 19)
) -> DataFrame:
    """Return the date ranges to request on ``today`` for each tenant and reporting-period spec."""
    return _plan_requests(
        spark,
        data_dir,
        resolve_timeframe_ranges(read_table(spark, data_dir, "report_specs"), today),
        today,
    )


def build_requests(
    tenants: DataFrame, date_ranges: DataFrame, today: date
) -> DataFrame:
    """Build one request per tenant and slice of ``date_ranges``, with the spec's report and parameters."""
    request = struct(
        "spec_name", "report", "parameters", "slice_no", "date_from", "date_to"
    )
    # Specs are configuration data, so their slices are small enough to collect into one array.
    slices = (
        slice_date_ranges(date_ranges, today).select(collect_list(request)).scalar()
    )
    return (
        tenants.select(TENANT)
        .distinct()
        .withColumn("slices", slices)
        .select(TENANT, inline("slices"))
    )


def land_pulls(
    requests: DataFrame,
    fetch_page: PageFetcher,
    pulled_at: datetime,
    data_dir: str,
    page_size: int = PAGE_SIZE,
) -> None:
    """Fetch a pull plan's ``requests`` and append all pages, including failed ones, to the landing table.

    Each slice is a separate pull, timestamped one microsecond after the previous one so that later
    slices take precedence for duplicate ids. An ``as_of`` time from the service overrides this timestamp.
    Rerunning with the same ``pulled_at`` appends duplicate pages, which downstream loads ignore.
    """
    requested_at = wall_time(pulled_at) + expr("slice_no * INTERVAL 1 MICROSECOND")
    fetched_pages = fetch_report_pages(requests, fetch_page, page_size, read_once=True)
    pages = fetched_pages.withColumn("pulled_at", coalesce("as_of", requested_at))
    append_to_table(
        pages.withColumn("page_id", xxhash64(*PULL_KEY_COLUMNS, "page_no")),
        data_dir,
        "report_pages",
        "spec_name",
    )


def fetch_report(
    date_ranges: DataFrame,
    today: date,
    fetch_page: PageFetcher,
    schema: StructType,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch a report from a paginated API and return its records in ``schema``, along with the request columns.

    ``date_ranges`` has one row per tenant with ``date_from``, ``date_to`` and ``allow_slicing``. Each slice
    is requested and paginated separately. A failed page or a value that doesn't match the schema fails the job.
    """
    requests = slice_date_ranges(date_ranges, today).drop("allow_slicing")
    raw_records = extract_raw_envelope_records(
        fetch_report_pages(requests, fetch_page, page_size), schema.names
    )
    return conform_to_schema(
        raw_records, StructType(requests.schema.fields + schema.fields)
    )


def report_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pages as JSON files to a new directory and read them back as one table of cleaned cells."""
    export_dir = new_scratch_path(spark, "envelopes")
    read_table(spark, data_dir, "report_pages").dropDuplicates(["page_id"]).write.json(
        export_dir
    )
    cells = parse_envelope_cells(read_envelope_files(spark, export_dir))
    return cells.select("page_id", "row_no", "column_name", "spec_name", "cell_value")


def _plan_requests(
    spark: SparkSession, data_dir: str, date_ranges: DataFrame, today: date
) -> DataFrame:
    subscriptions = (
        read_table(spark, data_dir, "report_pages")
        .select("spec_name", TENANT)
        .distinct()
    )
    requests = subscriptions.join(slice_date_ranges(date_ranges, today), "spec_name")
    return requests.select(
        "spec_name", TENANT, "slice_no", "report", "cadence", "date_from", "date_to"
    )
