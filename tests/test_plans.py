"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from freshet.jobs.files.avatars import avatar_registry_audit
from freshet.jobs.hr.employees import flatten_employee_details
from freshet.jobs.hr.pulls import hr_pull_validation
from freshet.jobs.periods.performance import timeframe_history, timeframe_rollup
from freshet.jobs.reports.quality import column_name_cleaning, feed_freshness
from freshet.jobs.staged.insights import job_change_feed, load_counts, span_edge_gaps
from freshet.jobs.warehouse.tables import filtered_table_scan, latest_rows
from freshet.operators.merge import PerColumnMatch, KeyMatch, Merge, RangeMatch
from freshet.sinks.store import Store
from freshet.workspace import materialize
from tests.support import get_executed_plan


@pytest.fixture
def large_scale(spark):
    """Return a session with lowered size thresholds, so a few hundred kilobytes are planned like gigabytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


def skewed_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share the same tenant, key and timestamp."""
    return spark.range(0, 60_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS job",
        "string(job % 50) AS tenant",
        "TIMESTAMP_NTZ '2024-01-01' + job * INTERVAL 10 MINUTES AS time",
        "id % 7 AS pulled_at",
        "sha2(string(id), 256) AS payload",
    )


@pytest.mark.parametrize("tenant", ["tenant", None])
@pytest.mark.parametrize(
    "rule",
    [KeyMatch("job"), RangeMatch("time"), PerColumnMatch("job", "time")],
    ids=["key", "span", "each"],
)
def test_merge_uses_skew_join_for_hot_key(large_scale, rule, tenant):
    df = skewed_rows(large_scale)
    assert re.search(
        r"Join\(skew=true\).*LeftAnti",
        get_executed_plan(Merge([rule], tenant=tenant).survivors(df, df)),
    )


def test_skewed_month_partition_is_written_by_multiple_tasks(large_scale):
    df = skewed_rows(large_scale)
    store = Store(large_scale)
    store.update(
        lambda txn: txn.replace("rows", df, df.time.cast("string").substr(1, 7))
    )
    assert len(store.latest().read("rows", ["2024-01"]).inputFiles()) > 3


def test_range_match_uses_broadcast_join_without_shuffling_target(spark):
    df = materialize(skewed_rows(spark))
    plan = get_executed_plan(
        Merge([RangeMatch("time")], tenant="tenant").survivors(df, df)
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan[: plan.index("FileScan")]


@pytest.mark.parametrize(
    "job",
    [
        load_counts,
        job_change_feed,
        span_edge_gaps,
        feed_freshness,
        hr_pull_validation,
        avatar_registry_audit,
    ],
)
def test_jobs_avoid_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, sample_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition",
        get_executed_plan(job(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job, pushed",
    [
        (filtered_table_scan, "EqualTo(status,Completed)"),
        (timeframe_rollup, "LessThan(completion_date"),
    ],
)
def test_predicates_are_pushed_down(spark, sample_dir, capsys, job, pushed):
    job(spark, sample_dir).explain("formatted")
    assert pushed in re.search("PushedFilters: .*", capsys.readouterr().out)[0]


@pytest.mark.parametrize(
    "job, unread",
    [
        (column_name_cleaning, "data:"),
        (load_counts, "summary"),
        (flatten_employee_details, "social_security"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, capsys, job, unread):
    job(spark, sample_dir).explain("formatted")
    read_schemas = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert read_schemas and not any(unread in schema for schema in read_schemas)


def test_labels_are_normalized_once_per_page_in_a_separate_plan_node(
    spark, sample_dir, capsys
):
    feed_freshness(spark, sample_dir).explain("formatted")
    (normalization_line,) = [
        line for line in capsys.readouterr().out.splitlines() if "lower(" in line
    ]
    assert "array_position" not in normalization_line


def test_latest_rows_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(latest_rows(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_running_timeframes_share_one_shuffle_after_daily_aggregation(
    spark, sample_dir
):
    assert (
        get_executed_plan(timeframe_history(spark, sample_dir)).count("Exchange") == 2
    )
