from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, udf

from freshet.plans.reports import Report, build_report_feed
from freshet.plans.specs import ReportSpec
from freshet.session import run_in_parallel
from freshet.sinks.history import RECORDS_TABLE
from freshet.sinks.pull_target import PULLS, ROWS, PullTarget, load_targets
from freshet.sinks.store import Transaction
from freshet.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, create_df

REPORT = Report("id bigint, day timestamp_ntz", month_of="day")
SPEC = ReportSpec("spec", "report", id_col="id", dates_between_col="day")
SEED_ROWS = [
    (1, datetime(2024, 1, 1), "a"),
    (2, datetime(2024, 2, 1), None),
    (3, datetime(2024, 3, 1), "b"),
]


def page(page_id, pull_number, months_by_id, tenant="a"):
    """Build a report page with one record per ID, dated the first of its month.

    Pass None as ``months_by_id`` to build a failed page.
    """
    records = months_by_id and [
        [str(record_id), f"2024-{month:02}-01T00:00:00"]
        for record_id, month in months_by_id.items()
    ]
    day = date(2024, 5, 1)
    return (
        page_id,
        tenant,
        "spec",
        datetime(2024, 4 + pull_number // 2, pull_number),
        day,
        day,
        [
            {"label": "ID"},
            {"label": "Day"},
        ],
        records,
    )


@pytest.fixture
def open_target(spark, tmp_path):
    seed_df = create_df(
        spark, "id bigint, day timestamp_ntz, tenant_id string", SEED_ROWS
    )

    def _open_target(name="target", report=REPORT, spec=SPEC):
        feed = build_report_feed(report, [spec])
        return PullTarget(
            spark,
            feed,
            str(tmp_path / name),
            seed_df,
            keep_last_pulls=True,
            folders_per_day=1,
        )

    return _open_target


@pytest.fixture
def load(spark):
    return lambda target, *pages: target.load(
        create_df(spark, SCHEMAS["report_pages"], pages)
    )


def contents(df):
    return df.selectExpr("id", "month(day)", "day(pulled_at)")


def test_late_arriving_pull_is_superseded_by_newer_pulls(open_target, load):
    target = open_target()
    load(target, page(1, 2, {7: 6}), page(2, 3, {8: 6}))
    load(target, page(3, 1, {7: 9, 1: 10}))
    assert_rows_equal(
        contents(target.rows()), [(1, 10, 1), (2, 2, None), (3, 3, None), (8, 6, 3)]
    )
    assert_rows_equal(contents(target.last_pulls()), [(8, 6, 3)])


def test_late_arriving_page_extends_pull_date_range(open_target, load):
    target = open_target()
    load(target, page(1, 1, {7: 1}))
    load(target, page(2, 1, {8: 4}))
    assert_rows_equal(contents(target.rows()), [(3, 3, None), (7, 1, 1), (8, 4, 1)])


@pytest.mark.parametrize("report", [REPORT, replace(REPORT, month_of=None)])
def test_late_failed_page_restores_rows_removed_only_by_its_pull(
    open_target, load, report
):
    target = open_target(report=report)
    load(
        target,
        page(1, 1, {1: 3, 5: 3}),
        page(2, 2, {7: 1, 8: 4}),
        page(3, 3, {5: 11}, tenant="b"),
    )
    assert_rows_equal(
        contents(target.rows()), [(3, 3, None), (7, 1, 2), (8, 4, 2), (5, 11, 3)]
    )
    load(target, page(4, 2, None), page(5, 2, {9: 12}))
    assert_rows_equal(
        contents(target.rows()),
        [(1, 3, 1), (2, 2, None), (3, 3, None), (5, 3, 1), (5, 11, 3)],
    )
    assert_rows_equal(contents(target.last_pulls()), [(1, 3, 1), (5, 3, 1), (5, 11, 3)])
    load(target, page(6, 2, None))
    assert target.rows().count() == 5


def test_load_is_idempotent(open_target, load):
    pages = [page(1, 1, {"": 1})] * 2
    for _ in range(2):
        load(target := open_target(), *pages)
    assert (target.history.latest().number, target.current.latest().number) == (1, 1)
    assert target.rows().filter("id IS NULL").count() == 1


def test_refresh_does_not_rewrite_unaffected_month_partitions(open_target, load):
    target = open_target()
    load(target, page(1, 1, {7: 6}))
    files_before = set(target.rows().inputFiles())
    load(target, page(2, 2, {1: 6}))
    assert {
        path.split("/")[-2][-7:]
        for path in files_before & set(target.rows().inputFiles())
    } == {"2024-02", "2024-03"}


@pytest.mark.parametrize("report", [REPORT, replace(REPORT, month_of=None)])
def test_load_does_not_read_or_rewrite_other_tenant_buckets(open_target, load, report):
    def list_tenant_files(tenant):
        tenant_dfs = (
            df.filter(df.tenant_id == tenant)
            for df in (target.rows(), target.last_pulls())
        )
        return {
            Path.from_uri(uri)
            for df in tenant_dfs
            for (uri,) in df.select("_metadata.file_path").collect()
        }

    target = open_target(report=report)
    load(
        target,
        *(page(page_id, 1, {7: 6}, tenant) for page_id, tenant in enumerate("abcd")),
    )
    tenant_buckets = {path.parent.name[:7] for path in list_tenant_files("a")}
    other_tenant_files = set().union(*map(list_tenant_files, "bcd"))
    other_bucket_files = {
        path: path.read_bytes()
        for path in other_tenant_files
        if path.parent.name[:7] not in tenant_buckets
    }
    for path in other_bucket_files:
        path.write_bytes(b"made unreadable for the test")
    load(target, page(9, 2, {7: 7}))
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert other_bucket_files and set(other_bucket_files) <= set().union(
        *map(list_tenant_files, "bcd")
    )
    assert_rows_equal(
        contents(target.rows().filter("id = 7")), [(7, 7, 2), *[(7, 6, 1)] * 3]
    )


def test_load_does_not_rewrite_pull_partitions_of_other_months(open_target, load):
    load(target := open_target(), page(1, 1, {7: 6}))
    april_folders = target.current.latest().folders(PULLS)
    load(target, page(2, 2, None))
    assert target.current.latest().folders(PULLS, ["2024-04"]) == april_folders
    assert_rows_equal(
        target.pulls().selectExpr("month(pulled_at)", "outcome"),
        [(4, "applied"), (5, "broken")],
    )


def test_compacted_day_is_not_merged_again_and_can_be_rolled_back(open_target, load):
    target = open_target()
    pages = [page(1, 1, {7: 1}), page(2, 2, {9: 12}), page(3, 1, {"": 4})]
    load(target, *pages[:2])
    load(target, *pages)
    assert len(target.history.latest().folders(RECORDS_TABLE)) == 2
    for folder in target.history.superseded_folders(keep_revisions=1):
        for path in Path(folder.removeprefix("file:")).glob("*.parquet"):
            path.write_bytes(b"made unreadable for the test")
    load(target, *pages)
    assert target.current.latest().number == 2
    assert_rows_equal(
        contents(target.rows()), [(3, 3, None), (7, 1, 1), (None, 4, 1), (9, 12, 2)]
    )
    load(target, page(4, 1, None))
    assert_rows_equal(
        contents(target.rows()), [(1, 1, None), (2, 2, None), (3, 3, None), (9, 12, 2)]
    )


def test_reset_is_deferred_until_a_pull_is_applied_and_runs_once(open_target, load):
    def reopen_target():
        evolved_report = replace(REPORT, schema=f"{REPORT.schema}, note string")
        return open_target(report=evolved_report, spec=replace(SPEC, reset="note"))

    pages = [
        page(1, 1, {7: 6}),
        page(2, 2, None),
        page(3, 3, {8: 1}, "b"),
        page(4, 4, {9: 2}),
        page(5, 3, None, "b"),
    ]
    load(open_target(), *pages[:1])
    load(reopen_target(), *pages[:2])
    assert_rows_equal(
        reopen_target().rows().select("id", "note"),
        [(1, None), (2, None), (3, None), (7, None)],
    )
    load(reopen_target(), *pages[:3])
    load(reopen_target(), *pages[:4])
    assert_rows_equal(contents(reopen_target().rows()), [(8, 1, 3), (9, 2, 4)])
    load(reopen_target(), *pages)
    assert_rows_equal(contents(reopen_target().rows()), [(9, 2, 4)])


def test_page_bodies_are_scanned_once_for_all_targets(spark, open_target, tmp_path):
    scan_count = spark.sparkContext.accumulator(0)

    @udf("array<array<string>>")
    def count_scans(data):
        scan_count.add(1)
        return data

    page_rows = [
        page(page_id, 1, {page_id: 6}, tenant)
        for page_id, tenant in enumerate("abc", start=7)
    ]
    pages_df = create_df(
        spark, SCHEMAS["report_pages"], page_rows + page_rows[:1]
    ).withColumn("data", count_scans("data"))
    targets = {tenant: open_target(tenant) for tenant in "abc"}
    for _ in range(2):
        load_targets(pages_df, col("tenant_id"), targets)
    assert scan_count.value == 4
    assert_rows_equal(contents(targets["a"].rows().filter("id > 3")), [(7, 6, 1)])


def test_next_run_recovers_from_interrupted_write(open_target, load, monkeypatch):
    load(open_target(), page(1, 1, {7: 6}))
    rows_before = open_target().rows().toArrow()
    original_replace_parts = Transaction.replace_parts

    def interrupt_after_write(*args):
        original_replace_parts(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "replace_parts", interrupt_after_write)
        load(open_target(), page(2, 2, {7: 7}))
    assert_rows_equal(open_target().rows(), rows_before)
    load(open_target())
    assert_rows_equal(contents(open_target().rows().filter("id = 7")), [(7, 7, 2)])


def test_concurrent_runs_load_overlapping_pages_exactly_once(spark, open_target, load):
    pages = [page(i, i, {"": 5 + i}) for i in range(1, 5)]
    run_in_parallel(
        spark, lambda start: load(open_target(), *pages[start : start + 2]), range(3)
    )
    assert open_target().history.read(RECORDS_TABLE).count() == 4
    assert open_target().current.read(ROWS).count() == 4 + len(SEED_ROWS)


@pytest.mark.parametrize(
    "seed, spec",
    [*[(seed, SPEC) for seed in range(3)], (3, replace(SPEC, id_col=None))],
)
def test_out_of_order_incremental_loads_match_single_load(
    open_target, load, seed, spec
):
    rng = Random(seed)

    def random_page(page_id):
        months_by_id = (
            {rng.randrange(9): rng.randint(1, 12)} if rng.random() < 0.85 else None
        )
        return page(page_id, rng.randint(1, 6), months_by_id, rng.choice("ab"))

    pages = [random_page(page_id) for page_id in range(28)]
    load(bulk_target := open_target("at once", spec=spec), *pages)
    incremental_target = open_target("piecemeal", spec=spec)
    for start in range(0, len(pages), 7):
        load(incremental_target, *pages[start : start + 9])
    assert_rows_equal(incremental_target.rows(), bulk_target.rows())
    assert_rows_equal(incremental_target.last_pulls(), bulk_target.last_pulls())
    assert_rows_equal(
        incremental_target.pulls().drop("run_no", "was_applied"),
        bulk_target.pulls().drop("run_no", "was_applied"),
    )
