"""HR feed endpoint definitions: response schemas and merge rules."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, StructType

from freshet.functions.text import literal_sql
from freshet.operators.merge import DateRangeMatch, KeyMatch, Merge
from freshet.operators.nested import iter_leaf_fields
from freshet.sinks.history import Feed
from freshet.sources.csv_bodies import parse_csv_records
from freshet.sources.grids import CellSpec
from freshet.sources.json_bodies import parse_json_records
from freshet.sources.tables import COST_CENTER_LIST_TYPE

HTTP_OK = 200
PULL_KEY = ("endpoint", "fetched_at")
PAY_INFO = "pay_info"
# National identifiers (PII), which must never be written to any table.
SENSITIVE_FIELDS = ("social_security", "national_id_numbers")
COST_CENTER_PREFIX = "cost_centers_"
COST_CENTER_ENDPOINTS = tuple(
    COST_CENTER_PREFIX + hierarchy for hierarchy in ("location", "dept", "position")
)


@dataclass(frozen=True)
class CsvLayout:
    """A CSV response body with at least the columns of ``schema``. If ``padded``, fields have leading spaces."""

    schema: str
    padded: bool = True

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def records(self, bodies: DataFrame) -> DataFrame:
        cell_specs = [
            CellSpec(field.name, field.dataType.simpleString(), field.name)
            for field in StructType.fromDDL(self.schema)
        ]
        return parse_csv_records(bodies, cell_specs, self.padded)


@dataclass(frozen=True)
class JsonLayout:
    """A JSON response body with nested arrays. ``levels`` maps each array's name to its element schema."""

    levels: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The flattened field names of the innermost record, followed by those of its enclosing levels."""
        schemas = [
            StructType.fromDDL(schema)
            for schema in reversed(list(self.levels.values()))
        ]
        return [
            "_".join(path) for schema in schemas for path, _ in iter_leaf_fields(schema)
        ]

    def records(self, bodies: DataFrame) -> DataFrame:
        return parse_json_records(
            bodies,
            {name: StructType.fromDDL(schema) for name, schema in self.levels.items()},
        )


@dataclass(frozen=True)
class Endpoint:
    """An HR endpoint. Each pull upserts by ``key`` or, with ``day_span``, replaces all rows in its date range."""

    layout: CsvLayout | JsonLayout
    key: str
    day_span: str | None = None
    month_of: str | None = None

    @property
    def feed(self) -> Feed:
        rule = DateRangeMatch(self.day_span) if self.day_span else KeyMatch(self.key)
        return Feed(
            "response_id",
            self._flat_records,
            Merge([rule], order="fetched_at"),
            self.month_of,
        )

    def _flat_records(self, responses: DataFrame) -> DataFrame:
        records = self.layout.records(
            responses.select("response_id", "fetched_at", "body")
        )
        array_columns = [
            field.name
            for field in records.schema
            if isinstance(field.dataType, ArrayType)
        ]
        return records.withColumns({name: to_json(name) for name in array_columns})


_COST_CENTERS_ENDPOINT = Endpoint(
    JsonLayout(
        {
            "cost_centers": "id bigint, name string, parent struct<id: bigint>, visible boolean"
        }
    ),
    key="id",
)
ENDPOINTS = {
    "time_summary": Endpoint(
        CsvLayout(
            """employee_id bigint, first_name string, last_name string, date date, total_hours double,
            num_entries bigint, timesheet_start date, cost_center_1 string, cost_center_2 string,
            cost_center_3 string, cost_center_4 string, is_pto string, time_off_name string"""
        ),
        key="employee_id",
        day_span="date",
        month_of="date",
    ),
    "time_entries": Endpoint(
        JsonLayout(
            {
                "time_entry_sets": "start_date date, end_date date, employee struct<account_id: bigint>",
                "time_entries": f"""id bigint, date date, type string, start_time string, total bigint,
                    cost_centers {COST_CENTER_LIST_TYPE}""",
            }
        ),
        key="id",
        month_of="date",
    ),
    "employees": Endpoint(
        JsonLayout(
            {
                "employees": """id bigint, full_name string, username string, status string,
                    dates struct<hired: date, terminated: date>"""
            }
        ),
        key="id",
    ),
    "roster": Endpoint(
        CsvLayout(
            """employee_id bigint, first_name string, last_name string, employee_status string,
            date_hired date, pay_rate_hourly double, work_site string"""
        ),
        key="employee_id",
    ),
    "terminations": Endpoint(
        CsvLayout(
            "employee_id bigint, termination_date date, reason string, rehire boolean, notes string",
            padded=False,
        ),
        key="employee_id",
    ),
    **dict.fromkeys(COST_CENTER_ENDPOINTS, _COST_CENTERS_ENDPOINT),
    "job_lookups": Endpoint(
        JsonLayout(
            {
                "items": "id bigint, display_name string, category struct<name: string>, pay_grades array<bigint>"
            }
        ),
        key="id",
    ),
}


def endpoint_filter_sql(*endpoints: str) -> str:
    """Build a SQL predicate that matches successful responses from any of ``endpoints``."""
    return f"endpoint IN ({', '.join(map(literal_sql, endpoints))}) AND http_status = {HTTP_OK}"


def filter_responses_by_endpoint(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the successful responses from ``endpoints``."""
    return responses.filter(endpoint_filter_sql(*endpoints))
