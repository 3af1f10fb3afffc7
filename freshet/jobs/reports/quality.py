"""Data quality checks on landed report pages, to debug rejected pulls and detect silent changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import approx_count_distinct, col, expr, lag, lead

from freshet.functions.dates import wall_time
from freshet.functions.names import (
    CSV_HEADER,
    REPORT_LABEL,
    TRIMMED_LOWER,
    DOTS_TO_UNDERSCORES,
)
from freshet.jobs.reports.refresh import read_landed_pages
from freshet.operators.columns import TENANT
from freshet.operators.keys import lookup_join
from freshet.plans.reports import PULL_KEY_COLUMNS, REPORTS
from freshet.plans.specs import CADENCE_MINUTES, spec_setting_sql, read_specs
from freshet.sinks.store import Store
from freshet.sources.envelopes import (
    COLUMN_NAMES_SQL,
    IS_FAILED_PAGE_SQL,
    validate_pages,
    parse_envelope_cells,
)
from freshet.sources.tables import read_table
from freshet.workspace import materialize


def rejected_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every cell that is invalid for its target column's type, so that its pull can be fixed."""
    invalid_cells = _get_page_check_results(spark, data_dir).filter(
        "cell_value IS NOT NULL"
    )
    rejected = invalid_cells.select(
        "page_id",
        "row_no",
        "column_name",
        "report",
        TENANT,
        "target_type",
        "cell_value",
    )
    return Store(spark, output_dir).replace("rejected_cells", rejected)


def feed_freshness(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 5, 16, 19, 10)
) -> DataFrame:
    """Return the time of the last successful pull per tenant and spec, and whether the next one is overdue."""
    pages = _get_page_check_results(spark, data_dir).filter(
        col("pulled_at") <= wall_time(now)
    )
    pulls = pages.groupBy(*PULL_KEY_COLUMNS, "cadence").agg(
        expr("any(is_failed OR cell_value IS NOT NULL) AS is_broken")
    )
    last_success_at = expr("max(IF(is_broken, NULL, pulled_at))").over(
        Window.partitionBy(TENANT, "spec_name")
    )
    feeds = (
        pulls.withColumn("good_at", last_success_at)
        .groupBy(TENANT, "spec_name", "cadence")
        .agg(
            expr("max(pulled_at) AS last_attempt"),
            expr("max(good_at) AS last_good"),
            expr("count_if(good_at IS NULL OR pulled_at > good_at) AS broken_since"),
        )
    )
    overdue_cases_sql = " ".join(
        f"WHEN '{cadence}' THEN coalesce(last_good + INTERVAL {minutes} MINUTES < now, true)"
        for cadence, minutes in CADENCE_MINUTES.items()
    )
    return feeds.withColumn("now", wall_time(now)).selectExpr(
        "* EXCEPT (now)", f"CASE cadence {overdue_cases_sql} ELSE false END AS overdue"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added to or dropped from a tenant's report, which the target load would silently ignore."""
    feed_keys = [TENANT, "spec_name"]
    schemas = (
        read_table(spark, data_dir, "report_pages")
        .select(*feed_keys, "pulled_at", "fields")
        .dropna()
        .distinct()
    )
    # One row per pull and column name, plus a null sentinel row so that pulls without columns still appear.
    pull_columns = schemas.selectExpr(
        *feed_keys,
        "pulled_at",
        f"explode(array_append({COLUMN_NAMES_SQL}, NULL)) AS column_name",
    )
    pull_columns = materialize(pull_columns.distinct())
    feed_window = Window.partitionBy(*feed_keys).orderBy("pulled_at")
    adjacent_pulls = pull_columns.filter("column_name IS NULL").select(
        *feed_keys,
        "pulled_at",
        lag("pulled_at").over(feed_window).alias("before"),
        lead("pulled_at").over(feed_window).alias("after"),
    )
    # Mark each column as added in its pull and dropped in the next. Both marks on one pull mean it is unchanged.
    candidate_changes = lookup_join(
        pull_columns.dropna(), adjacent_pulls, [*feed_keys, "pulled_at"], "inner"
    ).selectExpr(
        *feed_keys,
        "column_name",
        "stack(2, 'added', pulled_at, before, 'dropped', after, pulled_at) AS (change, pulled_at, previous_pulled_at)",
    )
    changes = (
        candidate_changes.dropna()
        .groupBy(*feed_keys, "pulled_at", "column_name")
        .agg(
            expr("IF(count(*) = 1, first(change), NULL) AS change"),
            expr("first(previous_pulled_at) AS previous_pulled_at"),
        )
    )
    return changes.dropna()


def column_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source label's column name under each naming rule, and flag normalized name collisions."""
    pages = (
        read_table(spark, data_dir, "report_pages")
        .select("page_id", "fields")
        .distinct()
    )
    schemas = (
        pages.groupBy("fields")
        .count()
        .selectExpr("fields.label AS labels", f"{COLUMN_NAMES_SQL} AS names", "count")
    )
    labels = schemas.selectExpr(
        "explode(array_distinct(labels)) AS label", "names", "count"
    ).filter("label IS NOT NULL")
    rules = {
        "normalized": REPORT_LABEL,
        "cleaned": CSV_HEADER,
        "undotted": DOTS_TO_UNDERSCORES,
        "trimmed_lower": TRIMMED_LOWER,
    }
    cleaned_labels = labels.selectExpr(
        "*", *[f"{rule.sql('label')} AS {column}" for column, rule in rules.items()]
    )
    return cleaned_labels.groupBy("label", *rules).agg(
        expr("sum(count) AS page_count"),
        expr("any(size(filter(names, name -> name = normalized)) > 1) AS collides"),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's value count, max length and approximate cardinality, to choose keys and find unused columns."""
    pages = read_table(spark, data_dir, "report_pages").select(
        "page_id", "spec_name", "fields", "data"
    )
    cells = parse_envelope_cells(
        pages.filter(f"NOT {IS_FAILED_PAGE_SQL}").dropDuplicates(["page_id"])
    )
    return cells.groupBy("spec_name", "column_name").agg(
        expr("count(*) AS filled"),
        expr("max(length(cell_value)) AS max_length"),
        approx_count_distinct("cell_value", rsd=0.01).alias("distinct_values"),
    )


def _get_page_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``validate_pages`` on the deduplicated pages of known reports, with report and cadence columns added."""
    specs = [
        spec
        for spec in read_specs(read_table(spark, data_dir, "report_specs"))
        if spec.report in REPORTS
    ]
    pages = read_landed_pages(
        spark, data_dir, [spec.spec_name for spec in specs]
    ).dropDuplicates(["page_id"])
    enriched_pages = pages.selectExpr(
        "*",
        *[
            f"{spec_setting_sql(specs, name)} AS {name}"
            for name in ("report", "cadence")
        ],
    )
    return validate_pages(
        enriched_pages,
        "report",
        {name: report.cells for name, report in REPORTS.items()},
    )
