"""Load the HR endpoints into their target tables. Invalid and empty pulls leave the rows unchanged."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from freshet.jobs.hr.employees import WIDE_TABLE, load_wide_employees
from freshet.operators.columns import union_all
from freshet.plans.hr import (
    COST_CENTER_ENDPOINTS,
    COST_CENTER_PREFIX,
    ENDPOINTS,
    filter_responses_by_endpoint,
)
from freshet.sinks.pull_target import PullTarget, load_targets
from freshet.sources.tables import read_table


def open_endpoint_target(
    spark: SparkSession, endpoint: str, output_dir: str | None = None
) -> PullTarget:
    """Open the target table for an endpoint."""
    return PullTarget(
        spark,
        ENDPOINTS[endpoint].feed,
        f"{output_dir}/{endpoint}" if output_dir else None,
    )


def load_endpoints(
    spark: SparkSession,
    data_dir: str,
    endpoints: Collection[str],
    output_dir: str | None = None,
) -> dict[str, PullTarget]:
    """Load the landed pulls of the given endpoints into their targets in parallel."""
    targets = {
        name: open_endpoint_target(spark, name, output_dir) for name in endpoints
    }
    load_targets(
        filter_responses_by_endpoint(
            read_table(spark, data_dir, "hr_responses"), *endpoints
        ),
        col("endpoint"),
        targets,
    )
    return targets


def hr_daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all HR endpoints, then the wide employee table, and return load metrics per target."""
    targets = load_endpoints(spark, data_dir, ENDPOINTS, output_dir)
    wide_employees = load_wide_employees(
        spark, data_dir, targets["employees"].rows(), output_dir
    )
    keys_by_target = {
        name: target.rows().select(ENDPOINTS[name].key)
        for name, target in targets.items()
    }
    keys_by_target[WIDE_TABLE] = wide_employees.select("id")

    key_counts = (
        _union_targets({name: df.toDF("key") for name, df in keys_by_target.items()})
        .groupBy("target", "key")
        .count()
    )
    pulls = _union_targets(
        {name: target.pulls().select("outcome") for name, target in targets.items()}
    )
    all_targets = spark.tvf.explode(lit(list(keys_by_target))).toDF("target")
    return (
        union_all([key_counts, pulls, all_targets])
        .groupBy("target")
        .agg(
            expr("coalesce(sum(count), 0) AS row_count"),
            expr("count(key) AS distinct_keys"),
            expr("count_if(outcome = 'applied') AS pulls_applied"),
            expr("count_if(outcome = 'broken') AS pulls_broken"),
        )
    )


def time_summary_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rolling CSV of hours per employee and day. Each pull overwrites the date range it covers."""
    return _load_endpoint_rows(spark, data_dir, "time_summary", output_dir)


def time_entries_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert time entries by id, including the employee and period of each entry's parent set."""
    return _load_endpoint_rows(spark, data_dir, "time_entries", output_dir).drop(
        "cost_centers"
    )


def employee_list_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily employee list by id. Employees missing from later pulls are not deleted."""
    return _load_endpoint_rows(spark, data_dir, "employees", output_dir)


def roster_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the roster CSV by employee id, handling padded and multi-line fields."""
    return _load_endpoint_rows(spark, data_dir, "roster", output_dir)


def terminations_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the terminations CSV by employee id, handling schema drift (reordered and added columns)."""
    return _load_endpoint_rows(spark, data_dir, "terminations", output_dir)


def job_lookups_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert job titles by id, storing their pay grades as JSON strings."""
    return _load_endpoint_rows(spark, data_dir, "job_lookups", output_dir)


def cost_centers_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each of the three cost center trees into its own table by id, and return their union."""
    trees = {
        name.removeprefix(COST_CENTER_PREFIX): target.rows().select(
            *ENDPOINTS[name].layout.columns
        )
        for name, target in load_endpoints(
            spark, data_dir, COST_CENTER_ENDPOINTS, output_dir
        ).items()
    }
    return _union_targets(trees).withColumnRenamed("target", "tree")


def _load_endpoint_rows(
    spark: SparkSession, data_dir: str, endpoint: str, output_dir: str | None
) -> DataFrame:
    target = open_endpoint_target(spark, endpoint, output_dir)
    target.load(
        filter_responses_by_endpoint(
            read_table(spark, data_dir, "hr_responses"), endpoint
        )
    )
    return target.rows().select(*ENDPOINTS[endpoint].layout.columns)


def _union_targets(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS target", "*") for name, df in tables.items()
    )
