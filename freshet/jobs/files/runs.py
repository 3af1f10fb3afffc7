"""Hourly file store sync: create folders, copy changed photos and archive folders from one listing snapshot."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freshet.jobs.files.avatars import copy_photos
from freshet.jobs.files.folders import CREATED_FOLDERS, SYNC_TIME, StoredListing
from freshet.operators.columns import union_all
from freshet.plans.files import ARCHIVE_ROOT, AVATAR_URL, LIVE_ROOT
from freshet.sinks.store import Transaction, Store
from freshet.sources.tables import read_table
from freshet.workspace import new_scratch_path, temporary_steps

ACTIONS_TABLE = "file_actions"


def file_store_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = SYNC_TIME,
    live_root: str = LIVE_ROOT,
    archive_root: str = ARCHIVE_ROOT,
    base_url: str = AVATAR_URL,
) -> DataFrame:
    """Create missing folders, copy changed photos, archive terminated employees' folders, and return the actions.

    All three steps are computed from the listing and registry as of the start of the run, and are committed
    atomically once the photos are written. Rerunning with the same ``now`` is idempotent.
    """
    employees, landed_listing = (
        read_table(spark, data_dir, table) for table in ("employees", "file_listing")
    )
    run_id = f"{now.astimezone(UTC):%Y%m%dT%H%M%S%f}"

    def apply_actions(txn: Transaction) -> DataFrame:
        if run_id > txn.notes.get("last_file_run", ""):
            txn.notes["last_file_run"] = run_id
            listing = StoredListing(txn, landed_listing)
            created = listing.create_folders(employees, now, live_root)
            copied = copy_photos(txn, data_dir, listing.before, now, base_url)
            moved = listing.archive_folders(employees, live_root, archive_root)
            listing.save()
            actions = [
                created.selectExpr("'create' AS action", "entity_id", "id AS item_id"),
                copied.selectExpr(
                    "'copy' AS action", "entity_id", "drive_id AS item_id", "size_bytes"
                ),
                moved.selectExpr(
                    "'archive' AS action", "moved_for AS entity_id", "id AS item_id"
                ),
            ]
            txn.append(ACTIONS_TABLE, union_all(actions), run_id)
        return txn.read(ACTIONS_TABLE, [run_id])

    with temporary_steps(spark):
        return Store(spark, output_dir).update(apply_actions)


def file_hourly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = SYNC_TIME,
    runs: int = 2,
) -> DataFrame:
    """Run the file store sync for ``runs`` consecutive hours, and return the actions of each run.

    ``item_id`` is null for folders created by a run, because the file store has not listed them yet.
    """
    output_dir = output_dir or new_scratch_path(spark, "files")
    run_results = [
        file_store_run(spark, data_dir, output_dir, first_run + timedelta(hours=hour))
        for hour in range(runs)
    ]
    actions = union_all(
        df.withColumn("run_no", lit(run_no))
        for run_no, df in enumerate(run_results, start=1)
    )
    created = (
        Store(spark, output_dir)
        .read(CREATED_FOLDERS)
        .selectExpr("id AS item_id", "true AS is_created")
    )
    return actions.join(created, "item_id", "left").selectExpr(
        "run_no",
        "action",
        "entity_id",
        "IF(is_created, NULL, item_id) AS item_id",
        "size_bytes",
    )
