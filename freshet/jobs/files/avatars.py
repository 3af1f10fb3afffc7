"""Serve the latest photo in each employee's folder as their avatar."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from freshet.functions.text import object_name, object_url
from freshet.jobs.files.folders import SYNC_TIME, get_employee_tags, get_folders_by_tag
from freshet.operators.keys import lookup_join
from freshet.operators.merge import KeyMatch, Merge
from freshet.plans.files import AVATAR_EXTENSION, AVATAR_TYPE, AVATAR_URL
from freshet.sinks.objects import write_objects
from freshet.sinks.store import Transaction, Store
from freshet.sources.listing import flatten_listing
from freshet.sources.objects import read_objects
from freshet.sources.tables import read_table
from freshet.workspace import materialize, new_scratch_path, temporary_steps

REGISTRY_TABLE = "avatar_registry"
# Sort key whose minimum is the latest file. Unparseable timestamps sort last, and the lowest id breaks ties.
PHOTO_RANK = "struct(modified_at IS NULL AS is_undated, -unix_micros(modified_at) AS age, id, modified_at)"


def newest_photos(listing: DataFrame) -> DataFrame:
    """Return the latest file's ``drive_id`` and ``modified_at`` for each ``user_id`` tag whose folder has files."""
    files = flatten_listing(listing).filter("NOT is_folder")
    latest_per_folder = files.groupBy(expr("parent_id AS folder_id")).agg(
        expr(f"min({PHOTO_RANK}) AS photo")
    )
    return (
        get_folders_by_tag(listing)
        .join(latest_per_folder, "folder_id")
        .selectExpr("user_id", "photo.id AS drive_id", "photo.modified_at")
    )


def find_changed_photos(
    employees: DataFrame, listing: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the latest photo of each active employee whose avatar is missing or older than that photo."""
    photos = get_employee_tags(employees.filter("status = 'Active'")).join(
        newest_photos(listing), "user_id"
    )
    registered = registry.selectExpr("entity_id", "updated_on", "true AS is_registered")
    changed = photos.join(registered, "entity_id", "left").filter(
        "is_registered IS NULL OR updated_on < modified_at"
    )
    return changed.select("entity_id", "drive_id", "modified_at")


def copy_photos(
    txn: Transaction, data_dir: str, listing: DataFrame, now: datetime, base_url: str
) -> DataFrame:
    """Copy new and changed photos to the store's ``avatars`` directory, upsert the registry, and return the copies."""
    spark = txn.store.spark
    registry = (
        txn.read(REGISTRY_TABLE)
        if txn.has(REGISTRY_TABLE)
        else read_table(spark, data_dir, REGISTRY_TABLE)
    )
    changed = materialize(
        find_changed_photos(read_table(spark, data_dir, "employees"), listing, registry)
    )
    photos = _join_photo_content(spark, data_dir, changed).selectExpr(
        "*", "bigint(length(content)) AS size_bytes"
    )
    copied = write_objects(photos, txn.store.folder.path("avatars"), AVATAR_TYPE)
    registry_updates = copied.select(
        "entity_id",
        "drive_id",
        object_url(base_url, col("object_name")).alias("avatar_url"),
        lit(now).alias("updated_on"),
        col("sha256").alias("copied_sha256"),
    )
    txn.replace(
        REGISTRY_TABLE,
        Merge([KeyMatch("entity_id")]).apply_one(registry, registry_updates),
    )
    return copied


def changed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new or changed photos that must be downloaded before the next sync."""
    return find_changed_photos(
        *(
            read_table(spark, data_dir, table)
            for table in ("employees", "file_listing", REGISTRY_TABLE)
        )
    )


def avatar_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = SYNC_TIME,
    base_url: str = AVATAR_URL,
) -> DataFrame:
    """Copy new and changed photos to ``<output_dir>/avatars``, then upsert and return the registry.

    The registry is written last, so retrying an interrupted run copies the same photos again.
    ``copied_sha256`` holds the object's checksum for avatars written by this job.
    """
    store = Store(spark, output_dir)
    listing = read_table(spark, data_dir, "file_listing")
    with temporary_steps(spark):
        store.update(lambda txn: copy_photos(txn, data_dir, listing, now, base_url))
    return store.read(REGISTRY_TABLE)


def avatar_store_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = AVATAR_URL,
) -> DataFrame:
    """Rewrite every registered photo, then list the stored objects and read them back for verification."""
    avatar_dir = f"{output_dir or new_scratch_path(spark, 'objects')}/avatars"
    photos = _join_photo_content(
        spark, data_dir, read_table(spark, data_dir, REGISTRY_TABLE)
    )
    write_objects(photos.filter("length(content) > 0"), avatar_dir, AVATAR_TYPE)
    return (
        read_objects(spark, avatar_dir)
        .filter(col("object_name").endswith(AVATAR_EXTENSION))
        .select(
            expr(f"bigint(replace(object_name, '{AVATAR_EXTENSION}')) AS entity_id"),
            "object_name",
            object_url(base_url, col("object_name")).alias("avatar_url"),
            "size_bytes",
            expr("sha2(content, 256) AS sha256"),
        )
    )


def avatar_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate avatars against the employee table and file listing, flagging those that shouldn't be served."""
    employees_by_id = read_table(spark, data_dir, "employees").groupBy(
        expr("id AS entity_id")
    )
    items = flatten_listing(read_table(spark, data_dir, "file_listing"))
    files = items.selectExpr(
        "id AS drive_id", "parent_id", "true AS is_listed"
    ).distinct()
    folder_tags = (
        items.selectExpr("id AS parent_id", "properties_user_id AS user_id")
        .dropna()
        .distinct()
    )
    avatars = read_table(spark, data_dir, REGISTRY_TABLE).join(
        employees_by_id.agg(expr("any(status <=> 'Active') AS is_active")),
        "entity_id",
        "left",
    )
    return lookup_join(
        lookup_join(avatars, files, ["drive_id"]), folder_tags, ["parent_id"]
    ).selectExpr(
        "entity_id",
        "drive_id",
        """CASE
            WHEN is_active IS NULL THEN 'unknown_employee'
            WHEN NOT is_active THEN 'not_active'
            WHEN is_listed IS NULL THEN 'file_gone'
            WHEN user_id = string(entity_id) THEN 'ok'
            ELSE 'wrong_folder'
        END AS finding""",
    )


def _join_photo_content(
    spark: SparkSession, data_dir: str, photos: DataFrame
) -> DataFrame:
    """Return the ``photos`` that have been downloaded, with their ``content`` and ``object_name``."""
    contents = (
        read_table(spark, data_dir, "file_contents")
        .toDF("drive_id", "content")
        .dropna()
    )
    named_photos = photos.select(
        "entity_id",
        "drive_id",
        object_name(col("entity_id"), AVATAR_EXTENSION).alias("object_name"),
    )
    return lookup_join(named_photos, contents, ["drive_id"], "inner")
