"""Parse, inspect and validate landed HR pulls before they are merged."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.columns import union_all
from freshet.operators.inference import infer_types
from freshet.operators.nested import explode_with_meta
from freshet.plans.hr import (
    ENDPOINTS,
    PULL_KEY,
    CsvLayout,
    filter_responses_by_endpoint,
)
from freshet.sources.csv_bodies import parse_csv_cells
from freshet.sources.records import (
    MARKS,
    FaultCode,
    filter_valid_pulls,
    build_pull_aggregates,
)
from freshet.sources.tables import read_table


def parse_responses(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Parse all pulls of the given endpoints into typed records with fault codes. The endpoints must share a layout."""
    bodies = (
        filter_responses_by_endpoint(responses, *endpoints)
        .dropDuplicates(["response_id"])
        .select(*PULL_KEY, "body")
    )
    return ENDPOINTS[endpoints[0]].layout.records(bodies)


def get_valid_records(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return typed records from the valid pulls of the given endpoints, which must share a layout."""
    return filter_valid_pulls(parse_responses(responses, *endpoints), PULL_KEY)


def csv_report_scan(
    spark: SparkSession, data_dir: str, endpoint: str = "roster"
) -> DataFrame:
    """Return typed rows from every valid pull of a CSV endpoint, for inspecting its history."""
    return get_valid_records(read_table(spark, data_dir, "hr_responses"), endpoint)


def json_records_scan(
    spark: SparkSession, data_dir: str, endpoint: str = "employees"
) -> DataFrame:
    """Return flattened records from every valid pull of a JSON endpoint, for inspecting its history."""
    return get_valid_records(read_table(spark, data_dir, "hr_responses"), endpoint)


def hr_pull_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every HR pull against its target schema and report the rejection reason, if any."""
    responses = read_table(spark, data_dir, "hr_responses")
    endpoint_groups = {
        tuple(name for name in ENDPOINTS if ENDPOINTS[name] is endpoint)
        for endpoint in ENDPOINTS.values()
    }
    records = union_all(
        parse_responses(responses, *names).select(*PULL_KEY, *MARKS)
        for names in sorted(endpoint_groups)
    )
    pulls = records.groupBy(*PULL_KEY).agg(*build_pull_aggregates())
    fault_cases_sql = " ".join(
        f"WHEN fault = {fault} THEN '{fault.name.lower()}'"
        for fault in FaultCode
        if fault
    )
    return pulls.selectExpr(
        *PULL_KEY,
        "pages AS responses",
        f"CASE {fault_cases_sql} WHEN records = 0 THEN 'empty' ELSE 'ok' END AS verdict",
        f"IF(fault = {FaultCode.NONE}, records, NULL) AS record_count",
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV pull from all of its values, as an initial load requires."""
    responses = read_table(spark, data_dir, "hr_responses")
    layouts = {
        name: endpoint.layout
        for name, endpoint in ENDPOINTS.items()
        if isinstance(endpoint.layout, CsvLayout)
    }

    def parse_cells(padded: bool) -> DataFrame:
        names = [name for name, layout in layouts.items() if layout.padded == padded]
        return parse_csv_cells(
            filter_responses_by_endpoint(responses, *names)
            .dropDuplicates(["response_id"])
            .select(*PULL_KEY, "body"),
            padded,
        )

    return infer_types(
        parse_cells(True).union(parse_cells(False)), [*PULL_KEY, "column_name"]
    )


def time_entry_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the time entries of every valid pull into one row per entry and cost center."""
    entries = get_valid_records(
        read_table(spark, data_dir, "hr_responses"), "time_entries"
    )
    entries = entries.withColumnsRenamed({"id": "entry_id", "date": "entry_date"})
    exploded = explode_with_meta(
        entries,
        ["cost_centers"],
        ["fetched_at", "employee_account_id", "entry_id", "entry_date"],
    )
    return exploded.withColumnsRenamed(
        {"index": "cost_center_index", "value_id": "cost_center_id"}
    )
