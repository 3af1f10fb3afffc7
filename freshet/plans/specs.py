"""Load specs, which define how reports are pulled and which existing rows each pull replaces."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from freshet.functions.text import literal_sql

PERIOD_COLUMNS = ("data_timeframe", "data_start_date", "data_end_date")
# Maximum interval between two pulls for each cadence, in minutes.
CADENCE_MINUTES = {
    "15min": 15,
    "hourly": 60,
    "daily": 24 * 60,
    "weekly": 7 * 24 * 60,
    "monthly": 31 * 24 * 60,
}
MANUAL_CADENCE = "manual"


@dataclass(frozen=True)
class ReportSpec:
    """Configuration for pulling a report and merging it into its target.

    A pull replaces existing rows that match it on ``id_col``, rows within its range of
    ``dates_between_col``, and rows whose value in each of the ``key_cols`` occurs in the pull.
    ``constants`` maps target columns to literal values that override any parsed cells.

    Each new value of ``reset``, such as a date or a reason, triggers one full refresh: the next applied
    pull drops all existing rows first, and the target adopts the report's current schema.
    """

    spec_name: str
    report: str
    id_col: str | None = None
    dates_between_col: str | None = None
    key_cols: Sequence[str] | None = None
    timeframe: str | None = None
    cadence: str = MANUAL_CADENCE
    constants: Mapping[str, str] | None = None
    reset: str | None = None


# Specs for the single-target loads. Scheduled runs read theirs from the spec table.
STANDARD_SPECS = (
    ReportSpec("jobs_scheduled", "jobs", "job_id", "scheduled_date"),
    ReportSpec("jobs_created", "jobs", "job_id", "created_date"),
    ReportSpec("jobs_completed", "jobs", "job_id", "completion_date"),
    ReportSpec("jobs_appointments", "jobs", "job_id"),
    ReportSpec("jobs_scheduled_backfill", "jobs", "job_id", "scheduled_date"),
    ReportSpec("jobs_created_backfill", "jobs", "job_id", "created_date"),
    ReportSpec("estimates_sold", "estimates", "estimate_id", "sold_on"),
    ReportSpec("estimates_sold_backfill", "estimates", "estimate_id", "sold_on"),
    ReportSpec(
        "estimates_created_backfill", "estimates", "estimate_id", "creation_date"
    ),
    ReportSpec(
        "invoice_items_scheduled", "invoice_items", dates_between_col="scheduled_date"
    ),
    ReportSpec(
        "invoice_items_completed", "invoice_items", dates_between_col="completion_date"
    ),
    ReportSpec(
        "invoice_items_backfill", "invoice_items", dates_between_col="scheduled_date"
    ),
    ReportSpec("calls", "calls", dates_between_col="call_date"),
    ReportSpec("audit_trail", "audit_trail", dates_between_col="date"),
    ReportSpec("timesheets", "timesheets", dates_between_col="timesheet_activity_date"),
    ReportSpec(
        "timesheets_backfill", "timesheets", dates_between_col="timesheet_activity_date"
    ),
    ReportSpec("projects", "projects", key_cols=("project_number",)),
    ReportSpec("dispatch", "dispatch", key_cols=("month", "day")),
)


def read_specs(specs_df: DataFrame, max_specs: int = 10_000) -> list[ReportSpec]:
    """Read the spec configuration table, raising ``ValueError`` on duplicate names or too many rows."""
    rows = specs_df.select(*[field.name for field in fields(ReportSpec)]).take(
        max_specs + 1
    )
    if len(rows) > max_specs:
        raise ValueError(
            f"The table of specs is configuration and may have at most {max_specs} rows."
        )
    duplicate_names = sorted(
        name
        for name, count in Counter(row.spec_name for row in rows).items()
        if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"Spec names must be unique, but these repeat: {duplicate_names}."
        )
    return sorted((ReportSpec(*row) for row in rows), key=lambda spec: spec.spec_name)


def spec_filter_sql(spec_names: Collection[str]) -> str:
    """Return a SQL predicate matching the pages, records or pulls of the named specs."""
    return (
        f"spec_name IN ({', '.join(map(literal_sql, spec_names))})"
        if spec_names
        else "false"
    )


def spec_setting_sql(specs: Sequence[ReportSpec], setting: str) -> str:
    """Return SQL that looks up a string ``setting`` by each row's spec, using a map literal to avoid a join."""
    pairs = [(spec.spec_name, getattr(spec, setting)) for spec in specs]
    entries = ", ".join(
        literal_sql(value) for pair in pairs if None not in pair for value in pair
    )
    return f"try_element_at(CAST(map({entries}) AS map<string, string>), spec_name)"
