"""Maintain one folder per employee in the file store, and provide views of the file listing."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, date_format, expr, lit

from freshet.functions.dates import (
    BUSINESS_ZONE,
    ISO_DATE,
    US_DATE,
    business_date,
    to_local_time,
)
from freshet.functions.text import literal_sql
from freshet.functions.values import utc_millisecond_sql
from freshet.operators.hierarchy import traverse_to_root
from freshet.operators.keys import lookup_join
from freshet.plans.files import ARCHIVE_ROOT, LIVE_ROOT
from freshet.sinks.store import Transaction, Store
from freshet.sources.listing import FOLDER_MIME_TYPE, flatten_listing
from freshet.sources.tables import read_table

SYNC_TIME = datetime(2024, 5, 16, 12, tzinfo=UTC)
LISTING = "file_listing"
CREATED_FOLDERS = "created_folders"
FOLDER_MOVES = "folder_moves"


def get_employee_tags(employees: DataFrame) -> DataFrame:
    """Return one row per employee, with their ``entity_id`` and the ``user_id`` tag their folder must have."""
    return (
        employees.selectExpr("string(id) AS user_id")
        .distinct()
        .selectExpr("bigint(user_id) AS entity_id", "user_id")
    )


def get_folders_by_tag(listing: DataFrame) -> DataFrame:
    """Return the lowest item id for each ``user_id`` tag, as ``folder_id``."""
    tagged_items = (
        flatten_listing(listing)
        .selectExpr("id", "properties_user_id AS user_id")
        .dropna()
    )
    return tagged_items.groupBy("user_id").agg(expr("min(id) AS folder_id"))


def file_listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened, typed row per file store item."""
    return flatten_listing(read_table(spark, data_dir, "file_listing")).distinct()


def local_business_dates(
    spark: SparkSession,
    data_dir: str,
    zone: str = BUSINESS_ZONE,
    lookback_days: int = 14,
) -> DataFrame:
    """Return each item's local modification time and date, and the local date ``lookback_days`` earlier."""
    timestamps = (
        read_table(spark, data_dir, "file_listing")
        .select("id", "modified_time")
        .distinct()
    )
    timestamps = timestamps.selectExpr(
        "id", f"{utc_millisecond_sql('modified_time', 'timestamp_ntz')} AS modified"
    )
    modified = col("modified")
    local_date = business_date(modified, zone)
    return timestamps.select(
        "id",
        to_local_time(modified, zone).alias("local_time"),
        local_date.alias("business_date"),
        date_format(local_date, US_DATE).alias("us_date"),
        date_format(business_date(modified, zone, -lookback_days), ISO_DATE).alias(
            "lookback_date"
        ),
    )


def folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each item's root folder, depth and full path via its first parent, flagging orphans and cycles."""
    items = flatten_listing(read_table(spark, data_dir, "file_listing")).select(
        "id", "parent_id", "name"
    )
    return traverse_to_root(items.distinct(), path_of="name")


def files_of_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct children of each employee's folder, regardless of employee status."""
    listing = read_table(spark, data_dir, "file_listing")
    folders = get_folders_by_tag(listing).join(
        get_employee_tags(read_table(spark, data_dir, "employees")), "user_id"
    )
    items = flatten_listing(listing).selectExpr(
        "parent_id AS folder_id", "id", "name", "mime_type", "modified_at"
    )
    employee_items = lookup_join(
        items.distinct(),
        folders.select("folder_id", "entity_id"),
        ["folder_id"],
        "inner",
    )
    return employee_items.select("entity_id", *items.columns)


class StoredListing:
    """The landed file listing, overlaid with the folder creations and moves recorded in this store.

    Changes are computed from ``before``, a snapshot of the listing at the start of the current run.
    """

    def __init__(self, txn: Transaction, landed_listing: DataFrame):
        self._draft, self._landed = txn, landed_listing
        self.before = self._current()

    def create_folders(
        self, employees: DataFrame, now: datetime, live_root: str
    ) -> DataFrame:
        """Record and return a named, tagged folder for each active employee with no item tagged with their id."""
        created_time = (
            now.astimezone(UTC)
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z")
        )
        active_employees = employees.filter("status = 'Active'")
        folder_names = active_employees.groupBy(expr("string(id) AS user_id")).agg(
            expr("min(full_name) AS folder_name")
        )
        missing_folders = folder_names.join(
            get_folders_by_tag(self.before), "user_id", "anti"
        ).selectExpr(
            "bigint(user_id) AS entity_id",
            "folder_name",
            f"{literal_sql(live_root)} AS parent_id",
            f"'{FOLDER_MIME_TYPE}' AS mime_type",
            "user_id",
            f"'{created_time}' AS created_time",
        )
        # Use a deterministic hash rather than a random id, so a retried task or run assigns the same folder id.
        id_expr = "sha2(concat_ws('/', parent_id, user_id, created_time), 256) AS id"
        return self._draft.log(
            CREATED_FOLDERS, missing_folders.selectExpr("*", id_expr)
        )

    def archive_folders(
        self, employees: DataFrame, live_root: str, archive_root: str
    ) -> DataFrame:
        """Record and return an archive move for each terminated employee's lowest-id folder in the live root."""
        terminated_employees = get_employee_tags(
            employees.filter("status = 'Terminated'")
        )
        live_folders = get_folders_by_tag(
            self.before.filter(array_contains("parents", live_root))
        )
        moves = live_folders.join(terminated_employees, "user_id").selectExpr(
            "folder_id AS id", "entity_id AS moved_for"
        )
        return self._draft.log(
            FOLDER_MOVES, moves.withColumn("moved_to", lit(archive_root))
        )

    def save(self) -> DataFrame:
        """Write and return the listing with this run's changes applied, deduplicated by id."""
        self._draft.replace(LISTING, self._current().dropDuplicates(["id"]))
        return self._draft.read(LISTING)

    def _current(self) -> DataFrame:
        items = self._landed
        if self._draft.has(CREATED_FOLDERS):
            # Once the file store lists a folder with the same tag, that entry takes precedence, even if its id differs.
            unlisted_folders = self._draft.read(CREATED_FOLDERS).join(
                get_folders_by_tag(items), "user_id", "anti"
            )
            folder_entries = unlisted_folders.selectExpr(
                "id",
                "coalesce(folder_name, user_id) AS name",
                "created_time",
                "created_time AS modified_time",
                "mime_type",
                "map('user_id', user_id) AS properties",
                "array(parent_id) AS parents",
            )
            items = items.unionByName(folder_entries)
        if not self._draft.has(FOLDER_MOVES):
            return items.selectExpr("*", "bigint(NULL) AS moved_for")
        with_moves = lookup_join(items, self._draft.read(FOLDER_MOVES), ["id"])
        return with_moves.withColumn(
            "parents", expr("IF(moved_to IS NULL, parents, array(moved_to))")
        ).drop("moved_to")


def employee_folder_creation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = SYNC_TIME,
) -> DataFrame:
    """Create a named, tagged folder for each active employee with no item tagged with their id.

    Writes the new folders and the updated listing, and returns the new folders.
    """

    def create_missing_folders(txn: Transaction) -> DataFrame:
        listing = StoredListing(txn, read_table(spark, data_dir, LISTING))
        created = listing.create_folders(
            read_table(spark, data_dir, "employees"), now, LIVE_ROOT
        )
        listing.save()
        return created.drop("created_time", "id")

    return Store(spark, output_dir).update(create_missing_folders)


def terminated_folder_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move each terminated employee's lowest-id folder from the live root to the archive.

    Writes the moves and the updated listing, and returns the resulting location of every item.
    """

    def archive_terminated_folders(txn: Transaction) -> DataFrame:
        listing = StoredListing(txn, read_table(spark, data_dir, LISTING))
        listing.archive_folders(
            read_table(spark, data_dir, "employees"), LIVE_ROOT, ARCHIVE_ROOT
        )
        return listing.save()

    updated_listing = Store(spark, output_dir).update(archive_terminated_folders)
    return updated_listing.selectExpr(
        "id",
        "name",
        "get(parents, 0) AS parent_id",
        "coalesce(array_size(parents), 0) AS parent_count",
        "moved_for",
    )
