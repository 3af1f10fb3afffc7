"""Incremental aggregations over streams in which duplicates can arrive arbitrarily late.

Processed IDs are stored in a table that is committed together with the aggregates, so replaying a
micro-batch is idempotent. A streaming ``dropDuplicates`` would keep them in unbounded state and
shuffle all duplicates of a row to one task. The ID and aggregate tables are partitioned, and each
sub-batch reads and rewrites only the partitions that its rows belong to.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date
from pyspark.sql.streaming import DataStreamWriter

from freshet.jobs.files.avatars import PHOTO_RANK
from freshet.sinks.parts import Parts, get_partition_values
from freshet.sinks.store import Transaction, Store
from freshet.sources.envelopes import IS_FAILED_PAGE_SQL
from freshet.sources.listing import flatten_listing
from freshet.streaming.deliveries import (
    SUB_BATCHES_PER_BATCH,
    FILES_PER_BATCH,
    run_available_now,
    for_each_sub_batch,
    stream_table,
)

FEED_VOLUME = "feed_volume"
NEWEST_PHOTOS = "newest_photos"


def count_feed_volume(
    pages: DataFrame, store: Store, deliveries: int = 1
) -> DataStreamWriter:
    """Return a writer that maintains page, failure and record counts per spec and 15-minute window in ``store``."""

    def update_counts(batch_df: DataFrame, txn: Transaction) -> None:
        counts_df = _append_new_rows(
            txn, "seen_pages", batch_df, "page_id", _to_date_string("pulled_at")
        ).selectExpr(
            "spec_name",
            "window(pulled_at, '15 minutes').start AS window_start",
            "1 AS page_count",
            "int(records IS NULL) AS failed_pages",
            "coalesce(records, 0) AS record_count",
        )
        _merge_aggregates(
            txn,
            FEED_VOLUME,
            counts_df,
            _to_date_string("window_start"),
            page_count="sum",
            failed_pages="sum",
            record_count="sum",
        )

    page_sizes_df = pages.selectExpr(
        "page_id",
        "spec_name",
        "pulled_at",
        f"IF({IS_FAILED_PAGE_SQL}, NULL, size(data)) AS records",
    )
    return for_each_sub_batch(
        page_sizes_df,
        lambda batch_df: store.update(lambda txn: update_counts(batch_df, txn)),
        deliveries,
    )


def track_newest_photos(
    listing: DataFrame, store: Store, deliveries: int = 1
) -> DataStreamWriter:
    """Return a writer that maintains the folder, file count and latest file per ``user_id`` tag in ``store``.

    Tags and folder contents are aggregated separately and then joined, because a file may arrive
    before its folder and a tag may move to a folder that is listed later.
    """

    def update_latest_photos(batch_df: DataFrame, txn: Transaction) -> None:
        new_items_df = _append_new_rows(
            txn, "seen_items", batch_df, "id", Parts.of(txn, "parent_id").label
        )
        tags_df = new_items_df.selectExpr(
            "properties_user_id AS user_id", "id AS folder_id"
        ).dropna()
        files_df = new_items_df.filter("NOT is_folder").selectExpr(
            "parent_id AS folder_id", "1 AS files", f"{PHOTO_RANK} AS photo"
        )
        user_partition_col = Parts.of(txn, "user_id").label
        folder_partition_col = Parts.of(txn, "folder_id").label
        changed_partitions = _merge_aggregates(
            txn, "tagged_folders", tags_df, user_partition_col, folder_id="min"
        )
        _merge_aggregates(
            txn,
            "folder_contents",
            files_df,
            folder_partition_col,
            files="sum",
            photo="min",
        )
        updated_folders_df = files_df.select("folder_id").distinct()
        changed_partitions |= get_partition_values(
            txn.read("tagged_folders").join(updated_folders_df, "folder_id"),
            user_partition_col,
        )
        folders_df = txn.read("tagged_folders", changed_partitions)
        contents_df = txn.read("folder_contents")
        photos_df = folders_df.join(contents_df, "folder_id", "left").selectExpr(
            "user_id",
            "folder_id",
            "coalesce(files, 0) AS file_count",
            "photo.id AS photo_id",
            "photo.modified_at",
        )
        txn.replace_parts(
            NEWEST_PHOTOS, photos_df, user_partition_col, changed_partitions
        )

    items_df = flatten_listing(listing).select(
        "id", "parent_id", "is_folder", "modified_at", "properties_user_id"
    )
    return for_each_sub_batch(
        items_df,
        lambda batch_df: store.update(lambda txn: update_latest_photos(batch_df, txn)),
        deliveries,
    )


def stream_feed_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    deliveries: int = SUB_BATCHES_PER_BATCH,
) -> DataFrame:
    """Stream the report pages and count them per spec and 15-minute window, ignoring duplicate pages."""
    store = Store(spark, output_dir)
    pages_df = stream_table(spark, data_dir, "report_pages", files_per_batch)
    run_available_now(
        count_feed_volume(pages_df, store, deliveries),
        store.folder.path(f"streams/{FEED_VOLUME}"),
    )
    return store.read(FEED_VOLUME)


def stream_newest_photo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    deliveries: int = SUB_BATCHES_PER_BATCH,
) -> DataFrame:
    """Stream the file listing and return the latest file in each employee's folder."""
    store = Store(spark, output_dir)
    listing_df = stream_table(spark, data_dir, "file_listing", files_per_batch)
    run_available_now(
        track_newest_photos(listing_df, store, deliveries),
        store.folder.path(f"streams/{NEWEST_PHOTOS}"),
    )
    return store.read(NEWEST_PHOTOS)


def _to_date_string(timestamp_col: str) -> Column:
    return to_date(timestamp_col).cast("string")


def _append_new_rows(
    txn: Transaction,
    table: str,
    batch_df: DataFrame,
    key_col: str,
    partition_col: Column,
) -> DataFrame:
    """Deduplicate the batch on ``key_col``, then append and return the rows whose key is not yet in ``table``."""
    new_df = batch_df.dropDuplicates([key_col])
    if txn.has(table):
        existing_df = txn.read(table, get_partition_values(batch_df, partition_col))
        # Semi-join on the batch's keys first, so that a small batch doesn't shuffle all existing keys.
        new_df = new_df.join(
            existing_df.select(key_col).join(new_df, key_col, "semi"), key_col, "anti"
        )
    return txn.log(table, new_df.select(*batch_df.columns), partition_col)


def _merge_aggregates(
    txn: Transaction,
    table: str,
    updates_df: DataFrame,
    partition_col: Column,
    **aggregations: str,
) -> set[str]:
    """Merge ``updates_df`` into the aggregates in ``table`` and return the changed partitions.

    ``aggregations`` maps column names to aggregate functions; all other columns form the grouping key.
    """
    key_cols = [name for name in updates_df.columns if name not in aggregations]
    partitions = get_partition_values(updates_df, partition_col)
    combined_df = (
        txn.read(table, partitions).unionByName(updates_df)
        if txn.has(table)
        else updates_df
    )
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}") for name, agg_func in aggregations.items()
    ]
    txn.replace_parts(
        table, combined_df.groupBy(*key_cols).agg(*agg_exprs), partition_col, partitions
    )
    return partitions
