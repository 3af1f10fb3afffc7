from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from freshet.functions.dates import month_label
from freshet.operators.merge import KeyMatch, Merge
from freshet.session import run_in_parallel
from freshet.sinks.loads import bulk_load, upsert_latest_batches, merge_batch
from freshet.sinks.monthly import merge_by_month
from freshet.sinks.objects import write_objects
from freshet.sinks.snapshots import save_snapshot
from freshet.sinks.store import Store
from freshet.sources.objects import read_objects
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def test_failed_update_rolls_back_and_leaves_no_orphan_files(spark, store, tmp_path):
    store.replace("first", spark.range(2))

    def failing_update(txn):
        txn.replace("first", spark.range(5))
        txn.replace("second", spark.range(3).selectExpr("1 / (id - 2) AS ratio"))

    with pytest.raises(PySparkException):
        store.update(failing_update)
    assert_rows_equal(store.read("first"), [(0,), (1,)])
    assert not store.latest().has("second")
    assert [
        path.name for path in (tmp_path / "a store/data").iterdir()
    ] == store.latest().folders("first")


def test_concurrent_writers_do_not_lose_updates(spark, store):
    store.replace("counter", spark.range(1))

    def increment(_):
        store.update(
            lambda txn: txn.replace(
                "counter", txn.read("counter").selectExpr("id + 1 AS id")
            )
        )

    run_in_parallel(spark, increment, range(6))
    assert_rows_equal(store.read("counter"), [(6,)])
    assert store.latest().number == 7


def test_commutative_append_is_not_retried_after_concurrent_commit(spark, store):
    attempts = []

    def append_with_concurrent_commit(txn):
        attempts.append(txn.number)
        txn.append("log", spark.range(1))
        store.update(lambda other_txn: other_txn.append("log", spark.range(5, 6)))

    store.update(append_with_concurrent_commit, commutes=lambda *_: True)
    assert attempts == [1]
    assert_rows_equal(store.read("log"), [(0,), (5,)])


@pytest.mark.parametrize("parts", [1, 2])
def test_log_compacts_without_data_loss_and_returns_only_new_rows(spark, store, parts):
    partition_expr = col("id") % parts if parts > 1 else None
    for start in range(0, 14, 2):
        batch_df = spark.range(start, start + 2, numPartitions=1)
        appended_df = store.update(
            lambda txn: txn.log("log", batch_df, partition_expr, max_folders=2)
        )
        assert_rows_equal(appended_df, [(start,), (start + 1,)])
        assert len(store.latest().folders("log")) <= 3 * parts
    assert_rows_equal(store.read("log"), list(zip(range(14))))


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("table", spark.range(1))
    with pytest.raises(ValueError, match="bigint"):
        store.update(
            lambda txn: txn.append("table", create_df(spark, "id string", [("x",)]))
        )


def test_partition_overwrite_rejects_unpartitioned_table(spark, store):
    store.replace("table", spark.range(1))
    with pytest.raises(ValueError, match="not stored in parts"):
        store.update(
            lambda txn: txn.replace_parts(
                "table", spark.range(1), "2024-05", ["2024-05"]
            )
        )


def test_monthly_merge_rewrites_only_changed_partitions_and_drops_empty_ones(
    spark, store
):
    rows = [(1, datetime(2024, 1, 5)), (2, datetime(2024, 2, 5)), (3, None)]
    store.update(
        lambda txn: txn.replace(
            "jobs",
            create_df(spark, "id int, day timestamp_ntz", rows),
            month_label("day"),
        )
    )
    before = store.latest()
    batch_df = create_df(
        spark,
        "id int, day timestamp_ntz, pulled_at int",
        [(2, datetime(2024, 3, 5), 1)],
    )
    store.update(
        lambda txn: merge_by_month(
            txn, "jobs", "day", Merge([KeyMatch("id")]), batch_df
        )
    )
    after = store.latest()
    unchanged = ["2024-01", "none"]
    assert after.parts("jobs") == {"2024-03", *unchanged}
    assert set(after.read("jobs", unchanged).inputFiles()) == set(
        before.read("jobs", unchanged).inputFiles()
    )
    assert [folder[-7:] for folder in store.superseded_folders(keep_revisions=1)] == [
        "2024-02"
    ]
    assert store.superseded_folders(keep_revisions=2) == []
    assert_rows_equal(after.read("jobs"), [rows[0], rows[2], (2, datetime(2024, 3, 5))])


def test_appended_and_merged_batches_are_cast_to_target_schema(spark, store):
    bulk_load(
        store, "table", create_df(spark, "id int, note string", [(1, "a\n")]), "append"
    )
    bulk_load(
        store, "table", create_df(spark, "extra int, id double", [(0, 2.5)]), "append"
    )
    bulk_load(store, "table", create_df(spark, "other int", []), "replace")
    assert_rows_equal(store.read("table"), [(1, "a"), (2, None)])
    batch_df = create_df(spark, "id string, note int", [("1.0", 5)])
    store.update(
        lambda txn: merge_batch(txn, "table", batch_df, Merge([KeyMatch("id")]))
    )
    assert_rows_equal(store.read("table"), [(1, "5"), (2, None)])


def test_upsert_replaces_latest_batch_unless_incoming_is_older(spark, store):
    schema = "tenant_id string, pulled_at int, note string"
    upsert_latest_batches(
        store,
        "last",
        create_df(spark, schema, [(tenant, 2, "first") for tenant in "abcd"]),
    )
    upsert_latest_batches(
        store,
        "last",
        create_df(
            spark, schema, [("a", 1, "second"), ("b", 2, "second"), ("c", 3, "second")]
        ),
    )
    assert_rows_equal(
        store.read("last"),
        [("a", 2, "first"), ("b", 2, "second"), ("c", 3, "second"), ("d", 2, "first")],
    )


def test_daily_snapshot_overwrites_same_date_even_when_empty(spark, store):
    late_evening = datetime(2024, 5, 16, 3, tzinfo=UTC)
    next_morning = datetime(2024, 5, 16, 13, tzinfo=UTC)

    def save_and_get_days(taken_at, **options):
        save_snapshot(store, "copies", spark.range(1), taken_at, "me", **options)
        return sorted(
            row._snapshot_report_date.day for row in store.read("copies").collect()
        )

    assert save_and_get_days(late_evening) == [15]
    assert (
        save_and_get_days(next_morning) == save_and_get_days(next_morning) == [15, 16]
    )
    noon = next_morning.replace(hour=16)
    assert (
        save_and_get_days(noon, daily=False)
        == save_and_get_days(noon, daily=False)
        == [15, 16, 16]
    )
    assert save_and_get_days(next_morning, conditions=["id < 0"]) == [15]
    assert save_and_get_days(next_morning, reset=True) == [16]
    with pytest.raises(ValueError, match="time zone"):
        save_and_get_days(datetime(2024, 5, 16))


def test_objects_round_trip_unchanged(spark, tmp_path):
    folder = str(tmp_path / "100% objects")
    schema = "object_name string, content binary"
    objects = [("1.jpg", bytes(range(256)) * 5000), ("2.gz", b"not compressed")]
    write_objects(create_df(spark, schema, [("1.jpg", b"stale")]), folder)
    write_objects(create_df(spark, schema, objects), folder)
    assert_rows_equal(
        read_objects(spark, folder).select("object_name", "content"), objects
    )
    with pytest.raises(PySparkException, match="plain object name"):
        write_objects(create_df(spark, schema, [("../escape", b"x")]), folder)
