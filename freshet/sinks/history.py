"""The append-only history of a feed: the typed records of every landed page, deduplicated by page."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from freshet.functions.dates import wall_time
from freshet.operators.columns import union_all
from freshet.operators.keys import lookup_join
from freshet.operators.merge import Merge
from freshet.sinks.store import Transaction, Revision, Store
from freshet.sources.records import IS_RECORD, MARKS, OPENS_PAGE, build_pull_aggregates
from freshet.workspace import materialize

RECORDS_TABLE = "records"
# Metadata key for the number of the last revision before the latest reset.
RESET_AFTER_KEY = "reset_after"


@dataclass(frozen=True)
class Feed:
    """Defines how landed pages are parsed and merged into one target table.

    Pages with the same ``page_id`` and pull time are duplicates. ``parse`` converts pages to the format
    of ``sources.records``, keeping the page id and the batch columns of ``merge``, whose order column
    is a ``timestamp_ntz``. If ``month_of`` is set, the target is partitioned by the month of that column.
    The target is reset once for each label in ``resets``.
    """

    page_id: str
    parse: Callable[[DataFrame], DataFrame]
    merge: Merge
    month_of: str | None = None
    resets: frozenset[str] = frozenset()

    @property
    def page(self) -> list[str]:
        """The key columns that identify a page."""
        return [self.page_id, self.merge.order]

    @property
    def day(self) -> Column:
        """The pull date of a record, used to partition the history."""
        return to_date(self.merge.order).cast("string")

    def pulled_since(self, timestamp: datetime) -> Column:
        """Return a predicate matching pages, records or pulls at or after ``timestamp``."""
        return col(self.merge.order) >= wall_time(timestamp)


@dataclass(frozen=True)
class FeedHistory:
    """The history of ``feed`` as of ``revision``, optionally limited to data added ``after`` an earlier revision."""

    feed: Feed
    revision: Revision
    after: Revision | None = None

    def pulls(self) -> DataFrame:
        """Return one row per pull, with its totals and range bounds."""
        return self.feed.merge.extents(self._read(), *build_pull_aggregates())

    def pages(self, since: datetime | None = None) -> DataFrame:
        """Return the id and pull time of each ingested page, optionally only those at or after ``since``."""
        return self._read(since).filter(OPENS_PAGE).select(*self.feed.page)

    def records_of(self, pulls: DataFrame, since: datetime | None = None) -> DataFrame:
        """Return the records of ``pulls``. If no pull is older than ``since``, pass it to prune older partitions."""
        pull_keys = self.feed.merge.batch_columns
        records = lookup_join(
            self._read(since).filter(IS_RECORD),
            pulls.select(*pull_keys),
            pull_keys,
            "semi",
        )
        return records.drop(self.feed.page_id, *MARKS)

    def unseen(self, pages: DataFrame) -> DataFrame | None:
        """Return the deduplicated ``pages`` that aren't in the history yet, or None if there are none.

        Two passes over the page keys narrow the scan, first to the history partitions that could contain
        any of the pages and then to the pages that could be new. The content of old pages is never read.
        """
        candidates = pages
        for _ in range(2):
            (min_pulled_at,) = candidates.select(F.min(self.feed.merge.order)).first()
            if min_pulled_at is None:
                return None
            candidates = pages.filter(self.feed.pulled_since(min_pulled_at)).join(
                self.pages(min_pulled_at), self.feed.page, "anti"
            )
        return candidates.select(*pages.columns)

    def _read(self, since: datetime | None = None) -> DataFrame:
        if since is None:
            return self.revision.read(RECORDS_TABLE, after=self.after)
        days = {
            day
            for day in self.revision.parts(RECORDS_TABLE)
            if day >= since.date().isoformat()
        }
        return self.revision.read(RECORDS_TABLE, days, self.after).filter(
            self.feed.pulled_since(since)
        )


def route_new_pages(
    pages: DataFrame, route: Column, histories: Mapping[str, FeedHistory]
) -> dict[str, DataFrame]:
    """Return the new, deduplicated ``pages`` for each history that has any. ``route`` names each page's history.

    New and duplicate pages are identified from their keys alone. Page content is then read once for all
    feeds, and only the pages that have duplicates are shuffled for deduplication.
    """
    feed = next(iter(histories.values())).feed
    routed_pages = pages.withColumn("_route", route)
    new_keys = materialize(
        routed_pages.groupBy("_route", *feed.page).agg(
            (count("*") > 1).alias("_is_repeated")
        )
    )

    def get_min_pulled_at_by_route() -> dict[str, datetime]:
        return dict(new_keys.groupBy("_route").agg(F.min(feed.merge.order)).collect())

    min_pulled_at = get_min_pulled_at_by_route()
    if existing_keys := [
        histories[name].pages(min_pulled_at[name])
        for name in min_pulled_at
        if histories[name].revision.has(RECORDS_TABLE)
    ]:
        new_keys = materialize(
            new_keys.join(union_all(existing_keys), feed.page, "anti")
        )
        min_pulled_at = get_min_pulled_at_by_route()
    if not min_pulled_at:
        return {}
    new_pages = lookup_join(
        routed_pages.filter(feed.pulled_since(min(min_pulled_at.values()))),
        new_keys,
        ["_route", *feed.page],
        "inner",
    )
    new_pages = materialize(new_pages, partition_by=["_route", "_is_repeated"])
    deduped_pages = new_pages.filter("NOT _is_repeated").union(
        new_pages.filter("_is_repeated").dropDuplicates(["_route", *feed.page])
    )
    return {
        name: deduped_pages.filter(col("_route") == name).select(*pages.columns)
        for name in min_pulled_at
    }


def append_pages_to_history(
    store: Store, feed: Feed, pages: DataFrame, new_as_of: Revision | None = None
) -> None:
    """Parse the ``pages`` that aren't yet in the history in ``store``, and append their records to it.

    Pass ``new_as_of`` if the pages are known to be distinct and new as of that revision. Deduplication
    is skipped if it is still the store's latest revision.
    """

    def append(txn: Transaction) -> None:
        if new_as_of and new_as_of.number == txn.base.number:
            new_pages = pages
        else:
            deduped_pages = pages.dropDuplicates(feed.page)
            new_pages = (
                FeedHistory(feed, txn).unseen(deduped_pages)
                if txn.has(RECORDS_TABLE)
                else deduped_pages
            )
        if not feed.resets.issubset(recorded_resets := txn.notes.get("resets", [])):
            txn.notes.update(
                {
                    "resets": sorted(feed.resets.union(recorded_resets)),
                    RESET_AFTER_KEY: txn.base.number,
                }
            )
            txn.redefine(RECORDS_TABLE, feed.parse(pages).schema)
        if new_pages is not None:
            txn.append(RECORDS_TABLE, feed.parse(new_pages), feed.day)

    def has_no_conflict(txn: Transaction, concurrent_revision: Revision) -> bool:
        txn_pages, concurrent_pages = (
            FeedHistory(feed, revision, after=txn.base).pages()
            for revision in (txn, concurrent_revision)
        )
        return (
            txn.notes == concurrent_revision.notes
            and txn_pages.join(concurrent_pages, feed.page, "semi").isEmpty()
        )

    store.update(append, commutes=has_no_conflict)


def compact_history(
    store: Store, feed: Feed, merged_revision: Revision, folders_per_day: int
) -> None:
    """Compact each daily partition, except the latest, that has more than ``folders_per_day`` folders.

    Only records added between the latest reset and ``merged_revision`` are compacted, because loads
    must still be able to read incrementally from either point.
    """

    def compact(txn: Transaction) -> None:
        reset_revision = store.revision(txn.notes.get(RESET_AFTER_KEY, 0))
        past_days = set(sorted(txn.parts(RECORDS_TABLE))[:-1])
        eligible_folders = txn.rewound(RECORDS_TABLE, merged_revision).folders(
            RECORDS_TABLE, past_days, after=reset_revision
        )
        txn.compact(
            RECORDS_TABLE, merged_revision, eligible_folders, feed.day, folders_per_day
        )

    store.update(compact)
