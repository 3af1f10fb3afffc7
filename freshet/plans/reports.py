"""Report definitions for the report feed, and the target table of each report."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from freshet.operators.columns import LOADED_AT, TENANT
from freshet.operators.merge import (
    PerColumnMatch,
    KeyMatch,
    Merge,
    MatchRule,
    RangeMatch,
)
from freshet.plans.specs import (
    PERIOD_COLUMNS,
    ReportSpec,
    spec_filter_sql,
    spec_setting_sql,
)
from freshet.sinks.history import Feed
from freshet.sources.envelopes import parse_envelope_records
from freshet.sources.grids import CellSpec
from freshet.sources.tables import JOB_MONEY_PREFIX, SCHEMAS

# Together with the tenant and pulled_at, these columns uniquely identify a pull.
REQUEST_KEY_COLUMNS = ("spec_name", "date_from", "date_to")
PULL_KEY_COLUMNS = (TENANT, "pulled_at", *REQUEST_KEY_COLUMNS)


@dataclass(frozen=True)
class Report:
    """Definition of a report's target table.

    ``prefix`` is stripped from column names to get the report's labels. A ``periodic`` report aggregates
    over the requested date range, which is added to its rows as period columns. ``seed`` names the
    warehouse table that initializes the target, and ``month_of`` the date column it is partitioned by.
    """

    schema: str
    month_of: str | None = None
    seed: str | None = None
    prefix: str = ""
    periodic: bool = False

    @property
    def cells(self) -> list[CellSpec]:
        """Specs for the columns that are parsed from a page's cells."""
        return [
            CellSpec(
                field.name,
                field.dataType.simpleString(),
                field.name.removeprefix(self.prefix),
            )
            for field in StructType.fromDDL(self.schema)
            if field.name not in (TENANT, LOADED_AT)
        ]

    @property
    def columns(self) -> list[str]:
        """The target table's column names, in order."""
        metadata_columns = [
            *(PERIOD_COLUMNS if self.periodic else ()),
            TENANT,
            LOADED_AT,
        ]
        return list(
            dict.fromkeys([*StructType.fromDDL(self.schema).names, *metadata_columns])
        )


REPORTS = {
    "jobs": Report(
        SCHEMAS["service_jobs"],
        "scheduled_date",
        seed="service_jobs",
        prefix=JOB_MONEY_PREFIX,
    ),
    "invoice_items": Report(
        SCHEMAS["invoice_items"], "scheduled_date", seed="invoice_items"
    ),
    "estimates": Report(
        """estimate_id bigint, job_id bigint, estimate_name string, estimate_status string,
        creation_date timestamp_ntz, sold_on timestamp_ntz, subtotal double""",
        "creation_date",
    ),
    "calls": Report(
        """call_date timestamp_ntz, direction string, call_type string, customer_id bigint,
        duration_sec bigint, agent string""",
        "call_date",
    ),
    "audit_trail": Report(
        "date timestamp_ntz, action_type string, performed_by string, details string, job_id bigint",
        "date",
    ),
    "timesheets": Report(
        "technician_id bigint, timesheet_activity_date timestamp_ntz, activity string, hours double, job_id bigint",
        "timesheet_activity_date",
    ),
    "projects": Report(
        "project_number string, project_name string, project_status string, job_id bigint, contract_value double"
    ),
    "dispatch": Report(
        "month bigint, day bigint, business_unit string, jobs_dispatched bigint, drive_minutes double"
    ),
    "technician_performance": Report(
        """technician_id bigint, completed_jobs bigint, completed_revenue double, close_rate_pct double,
        revenue_by_hour double""",
        "data_end_date",
        periodic=True,
    ),
}


def build_report_feed(report: Report, specs: Sequence[ReportSpec]) -> Feed:
    """Build the feed that loads the pulls of ``specs`` into the target table of ``report``."""
    metadata_exprs = [
        f"pulled_at AS {LOADED_AT}",
        *(_period_column_exprs(specs) if report.periodic else []),
    ]

    def parse_pages(pages: DataFrame) -> DataFrame:
        return reduce(
            _add_constant_columns,
            specs,
            parse_envelope_records(pages, report.cells).selectExpr(
                "*", *metadata_exprs
            ),
        )

    reset_labels = frozenset(
        f"{spec.spec_name}: {spec.reset}" for spec in specs if spec.reset
    )
    return Feed(
        "page_id",
        parse_pages,
        Merge(
            _build_match_rules(report, specs), "pulled_at", TENANT, REQUEST_KEY_COLUMNS
        ),
        report.month_of,
        reset_labels,
    )


def _add_constant_columns(records: DataFrame, spec: ReportSpec) -> DataFrame:
    for column, value in (spec.constants or {}).items():
        constant = lit(value).cast(records.schema[column].dataType)
        records = records.withColumn(
            column,
            when(col("spec_name") == spec.spec_name, constant).otherwise(
                records[column]
            ),
        )
    return records


def _period_column_exprs(specs: Sequence[ReportSpec]) -> list[str]:
    exprs = spec_setting_sql(specs, "timeframe"), "date_from", "date_to"
    return [f"{expr} AS {name}" for expr, name in zip(exprs, PERIOD_COLUMNS)]


def _build_match_rules(report: Report, specs: Sequence[ReportSpec]) -> list[MatchRule]:
    """Build one rule per group of specs with the same match condition. Rules on unknown columns are skipped."""
    spec_names_by_rule = defaultdict(list)
    for spec in specs:
        spec_names_by_rule[KeyMatch, (spec.id_col,)].append(spec.spec_name)
        spec_names_by_rule[RangeMatch, (spec.dates_between_col,)].append(spec.spec_name)
        if spec.key_cols:
            # If at most one key column varies within a pull, the columns can be matched as a composite key.
            varying_columns = set(spec.key_cols) - {*PERIOD_COLUMNS, TENANT, LOADED_AT}
            spec_names_by_rule[
                PerColumnMatch if len(varying_columns) > 1 else KeyMatch,
                tuple(spec.key_cols),
            ].append(spec.spec_name)
    target_columns = set(report.columns)
    return [
        rule_class(*columns, only=spec_filter_sql(spec_names))
        for (rule_class, columns), spec_names in spec_names_by_rule.items()
        if target_columns.issuperset(columns)
    ]
