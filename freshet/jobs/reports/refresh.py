"""Jobs that each load one report target. Failed, invalid and empty pulls leave the target unchanged."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.reports import REPORTS, Report, build_report_feed
from freshet.plans.specs import (
    PERIOD_COLUMNS,
    STANDARD_SPECS,
    ReportSpec,
    spec_filter_sql,
    read_specs,
)
from freshet.sinks.named import publish_view
from freshet.sinks.pull_target import ROWS, PullTarget
from freshet.sources.tables import read_table


def open_target(
    spark: SparkSession,
    data_dir: str,
    report: str,
    output_dir: str | None = None,
    specs: Sequence[ReportSpec] = STANDARD_SPECS,
    keep_last_pulls: bool = False,
    layout: Report | None = None,
) -> PullTarget:
    """Open a report's target, seeded from its warehouse table if it has one.

    ``specs`` must include every spec that ever feeds the target, since a late-arriving page makes a
    run reprocess pulls from other runs. ``layout`` overrides the report's default definition.
    """
    layout = layout or REPORTS[report]
    feed = build_report_feed(layout, [spec for spec in specs if spec.report == report])
    seed = read_table(spark, data_dir, layout.seed) if layout.seed else None
    return PullTarget(
        spark,
        feed,
        f"{output_dir}/{report}" if output_dir else None,
        seed,
        keep_last_pulls,
    )


def publish_target(target: PullTarget, report: str, database: str) -> None:
    """Publish a target as a view in ``database``, named after its seed table or, if it has none, its report."""
    publish_view(
        target.current,
        ROWS,
        database,
        REPORTS[report].seed or report,
        REPORTS[report].columns,
    )


def read_landed_pages(
    spark: SparkSession, data_dir: str, spec_names: Collection[str]
) -> DataFrame:
    """Read the landed pages for the given specs."""
    return read_table(spark, data_dir, "report_pages").filter(
        spec_filter_sql(spec_names)
    )


def jobs_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the jobs table from overlapping pulls, and store each tenant's latest pull alongside it.

    Matching on date range handles jobs deleted upstream; matching on id handles jobs whose dates changed.
    """
    spec_names = [
        "jobs_scheduled",
        "jobs_created",
        "jobs_completed",
        "jobs_appointments",
    ]
    return _refresh(
        spark, data_dir, "jobs", spec_names, output_dir, keep_last_pulls=True
    )


def jobs_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload a year of jobs from the weekly backfill. Each chunk replaces only its own date range and ids."""
    return _refresh(
        spark,
        data_dir,
        "jobs",
        ["jobs_scheduled_backfill", "jobs_created_backfill"],
        output_dir,
    )


def estimates_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the estimates table from frequent pulls and chunked backfills, matching on date range and estimate id."""
    spec_names = [
        "estimates_sold",
        "estimates_sold_backfill",
        "estimates_created_backfill",
    ]
    return _refresh(spark, data_dir, "estimates", spec_names, output_dir)


def invoice_items_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the invoice lines by scheduled and completion date range, since they have no primary key."""
    spec_names = ["invoice_items_scheduled", "invoice_items_completed"]
    return _refresh(spark, data_dir, "invoice_items", spec_names, output_dir)


def invoice_items_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill two years of invoice lines. Lines that fall between two chunks' date ranges are retained."""
    return _refresh(
        spark, data_dir, "invoice_items", ["invoice_items_backfill"], output_dir
    )


def calls_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the call log from overlapping pulls, which pick up late-arriving and corrected calls."""
    return _refresh(spark, data_dir, "calls", ["calls"], output_dir)


def audit_trail_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the office audit trail. Each pull overwrites its own time range."""
    return _refresh(spark, data_dir, "audit_trail", ["audit_trail"], output_dir)


def timesheets_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the timesheets from daily pulls of the last week and a weekly backfill of the last year."""
    return _refresh(
        spark, data_dir, "timesheets", ["timesheets", "timesheets_backfill"], output_dir
    )


def projects_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the projects table by replacing all rows of each project present in a pull."""
    return _refresh(spark, data_dir, "projects", ["projects"], output_dir)


def dispatch_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dispatch metrics, matching on month and on day separately."""
    return _refresh(spark, data_dir, "dispatch", ["dispatch"], output_dir)


def technician_performance_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the technician performance reports, overwriting existing periods and appending new ones."""
    report = "technician_performance"
    specs = [
        ReportSpec(
            spec.spec_name, report, key_cols=PERIOD_COLUMNS, timeframe=spec.timeframe
        )
        for spec in read_specs(read_table(spark, data_dir, "report_specs"))
        if spec.report == report
    ]
    return _refresh(
        spark,
        data_dir,
        report,
        [spec.spec_name for spec in specs],
        output_dir,
        specs=specs,
    )


def _refresh(
    spark: SparkSession,
    data_dir: str,
    report: str,
    spec_names: Collection[str],
    output_dir: str | None,
    **options,
) -> DataFrame:
    target = open_target(spark, data_dir, report, output_dir, **options)
    target.load(read_landed_pages(spark, data_dir, spec_names))
    return target.rows().select(*REPORTS[report].columns)
