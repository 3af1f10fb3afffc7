"""End-to-end report runs: fetching, scheduling, restarts, concurrent writes, late-arriving pages and resets."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from freshet.functions.dates import wall_time
from freshet.jobs.reports.landing import land_pulls, build_requests
from freshet.jobs.reports.refresh import read_landed_pages, open_target, publish_target
from freshet.jobs.staged.batches import STAGED_COLUMNS
from freshet.operators.columns import LOADED_AT, TENANT, union_all
from freshet.operators.keys import lookup_join
from freshet.plans.reports import PULL_KEY_COLUMNS, REPORTS
from freshet.plans.requests import resolve_offset_ranges, resolve_timeframe_ranges
from freshet.plans.specs import (
    CADENCE_MINUTES,
    MANUAL_CADENCE,
    STANDARD_SPECS,
    ReportSpec,
    spec_filter_sql,
    spec_setting_sql,
    read_specs,
)
from freshet.session import run_in_parallel
from freshet.sinks.pull_target import PullTarget, load_targets
from freshet.sources.envelopes import IS_FAILED_PAGE_SQL
from freshet.sources.remote import PageFetcher
from freshet.sources.tables import read_table
from freshet.workspace import new_scratch_path, temporary_steps


class ReportRun:
    """Loads the targets of ``reports`` under ``output_dir`` from the specs configured for ``cadences``.

    By default, all specs except those with the manual cadence are loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        cadences: Collection[str] | None = None,
        reports: Collection[str] = tuple(REPORTS),
    ):
        specs = read_specs(read_table(spark, data_dir, "report_specs"))
        self.due = [
            spec
            for spec in _filter_specs_by_cadence(specs, cadences)
            if spec.report in reports
        ]
        self.targets: dict[str, PullTarget] = {
            report: open_target(
                spark, data_dir, report, output_dir, specs, keep_last_pulls=True
            )
            for report in reports
        }

    def load(self, pages: DataFrame) -> None:
        """Load ``pages`` into their targets in parallel. Calling this again resumes an interrupted load."""
        due_pages = pages.filter(spec_filter_sql([spec.spec_name for spec in self.due]))
        load_targets(
            due_pages, expr(spec_setting_sql(self.due, "report")), self.targets
        )

    def stored_rows(self) -> DataFrame:
        """Return ``report``, tenant and ``pulled_at`` (null for seed rows) for every row of every target."""
        return union_all(
            target.rows().selectExpr(f"'{report}' AS report", TENANT, "pulled_at")
            for report, target in self.targets.items()
        )


def fetch_and_load(
    data_dir: str,
    output_dir: str,
    today: date,
    pulled_at: datetime,
    cadences: Collection[str],
    tenants: DataFrame,
    fetch_page: PageFetcher,
    include_periods: bool = True,
) -> ReportRun:
    """Plan the requests for ``today``, fetch them into ``<output_dir>/landing``, and merge the landed pages.

    If ``include_periods`` is false, specs with a named reporting period are skipped. Rerunning with
    the same ``pulled_at`` is idempotent: the pages land as duplicates, so no pull is applied twice.
    """
    spark = tenants.sparkSession
    landing_dir = f"{output_dir}/landing"
    run = ReportRun(spark, data_dir, output_dir, cadences)
    specs = read_table(spark, data_dir, "report_specs").filter(
        spec_filter_sql([spec.spec_name for spec in run.due])
    )
    date_ranges = union_all(
        [
            resolve_offset_ranges(specs, today),
            *([resolve_timeframe_ranges(specs, today)] if include_periods else []),
        ]
    )
    with temporary_steps(spark):
        land_pulls(
            build_requests(tenants, date_ranges, today),
            fetch_page,
            pulled_at,
            landing_dir,
        )
    run.load(read_table(spark, landing_dir, "report_pages"))
    return run


def scheduled_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cadences: Collection[str] | None = None,
    tenants: Collection[str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the scheduled report loads and return row counts and the latest pull time per report and tenant."""
    run = ReportRun(spark, data_dir, output_dir, cadences)
    run.load(_filter_by_tenants(read_table(spark, data_dir, "report_pages"), tenants))
    if database:
        for report, target in run.targets.items():
            publish_target(target, report, database)
    return (
        run.stored_rows()
        .groupBy("report", TENANT)
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(pulled_at IS NULL) AS kept_rows"),
            expr("max(pulled_at) AS last_pulled_at"),
        )
    )


def report_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_at: datetime = datetime(2024, 5, 14),
) -> DataFrame:
    """Refresh the jobs table in three runs: an interrupted run, a resumed run and a no-op rerun.

    The runs share only persisted state. Returns every pull with the run that processed it, its
    outcome, the number of records it inserted and how many of them are still in the table.
    """
    output_dir = output_dir or new_scratch_path(spark, "reports")
    pages = read_landed_pages(spark, data_dir, ["jobs_scheduled"])
    for landed_pages in (
        pages.filter(col("pulled_at") < wall_time(stopped_at)),
        pages,
        pages,
    ):
        target = open_target(spark, data_dir, "jobs", output_dir)
        target.load(landed_pages)
    retained_counts = target.rows().groupBy(*PULL_KEY_COLUMNS).count()
    return lookup_join(target.pulls(), retained_counts, PULL_KEY_COLUMNS).selectExpr(
        TENANT,
        "pulled_at",
        "date_from",
        "date_to",
        "run_no",
        "outcome",
        "IF(outcome = 'applied', records, 0) AS inserted",
        "coalesce(count, 0) AS surviving",
    )


def overlapping_cadence_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cadences: Sequence[str] = ("15min", "hourly", "daily", "weekly"),
) -> DataFrame:
    """Write the jobs table from concurrent runs, one per cadence, and return the table.

    The runs use no locking or coordination, yet the result is the same as if a single run had
    loaded all of their pulls.
    """
    output_dir = output_dir or new_scratch_path(spark, "reports")

    def run_cadence(cadence: str) -> PullTarget:
        run = ReportRun(spark, data_dir, output_dir, [cadence], reports=["jobs"])
        run.load(read_table(spark, data_dir, "report_pages"))
        return run.targets["jobs"]

    jobs_target, *_ = run_in_parallel(spark, run_cadence, cadences)
    return jobs_target.rows().select(*REPORTS["jobs"].columns)


def late_page_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Load the jobs with each pull's pages spread across several runs, and return the table state after each run.

    Failed pages arrive in the last run, which then rolls back the pulls they belong to.
    """
    output_dir = output_dir or new_scratch_path(spark, "reports")
    run_results = []
    pages = read_landed_pages(spark, data_dir, ["jobs_scheduled"])
    for run_no in range(1, runs + 1):
        target = open_target(spark, data_dir, "jobs", output_dir)
        target.load(
            pages.filter(
                f"IF({IS_FAILED_PAGE_SQL}, {runs}, 1 + pmod(page_id, {runs})) <= {run_no}"
            )
        )
        run_results.append(
            target.rows().select(lit(run_no).alias("run_no"), *STAGED_COLUMNS)
        )
    return union_all(run_results)


def spec_reset_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_column: str = "follow_up",
    reset_on: date = date(2024, 5, 14),
    resumed_on: date = date(2024, 5, 16),
) -> DataFrame:
    """Load the jobs, add a string column to the schema, reset and reload the target, then resume incremental loads."""
    output_dir = output_dir or new_scratch_path(spark, "reports")
    spec_name = "jobs_scheduled"
    pages = read_landed_pages(spark, data_dir, [spec_name])
    open_target(spark, data_dir, "jobs", output_dir).load(
        pages.filter(col("pulled_at") < wall_time(reset_on))
    )

    evolved_report = replace(
        REPORTS["jobs"], schema=f"{REPORTS['jobs'].schema}, {new_column} string"
    )
    specs = [
        replace(spec, reset=new_column) if spec.spec_name == spec_name else spec
        for spec in STANDARD_SPECS
    ]
    for landed_pages in (pages.filter(col("pulled_at") < wall_time(resumed_on)), pages):
        target = open_target(
            spark, data_dir, "jobs", output_dir, specs, layout=evolved_report
        )
        target.load(landed_pages)
    return target.rows().select(
        *(name for name in evolved_report.columns if name != LOADED_AT), LOADED_AT
    )


def _filter_specs_by_cadence(
    specs: Sequence[ReportSpec], cadences: Collection[str] | None
) -> list[ReportSpec]:
    if cadences is None:
        return [spec for spec in specs if spec.cadence != MANUAL_CADENCE]
    unknown = set(cadences) - {
        *CADENCE_MINUTES,
        MANUAL_CADENCE,
        *(spec.cadence for spec in specs),
    }
    if unknown:
        raise ValueError(f"Unknown cadences: {sorted(unknown)}.")
    return [spec for spec in specs if spec.cadence in cadences]


def _filter_by_tenants(pages: DataFrame, tenants: Collection[str] | None) -> DataFrame:
    if tenants is None:
        return pages
    tenant_pages = pages.filter(col(TENANT).isin(*tenants))
    unknown = set(tenants) - {
        row[TENANT] for row in tenant_pages.select(TENANT).distinct().take(len(tenants))
    }
    if unknown:
        raise ValueError(
            f"Unknown tenants, for which nothing has ever landed: {sorted(unknown)}."
        )
    return tenant_pages
