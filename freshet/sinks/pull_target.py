"""A target table that is updated incrementally from pulls, regardless of how their pages arrive.

A load has two steps, each of which is idempotent and commits atomically:

1. New pages are parsed once and appended to the feed's history.
2. The new records of valid pulls are merged into the table in one pass. A late-arriving record is also
   checked against later pulls, and a late page that invalidates a pull rolls that pull back.

The table therefore always equals a single merge of all landed data, whether pages are late, duplicated
or split across runs. Runs may be concurrent: step 1 is append-only, and whichever run commits step 2
also merges the pages of the others, so a long backfill can't be starved by short runs.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, map_from_arrays, try_element_at
from pyspark.sql.types import StructType

from freshet.functions.dates import month_label, wall_time
from freshet.operators.columns import select_columns, union_all
from freshet.operators.keys import get_top_row_per_key, lookup_join
from freshet.session import run_in_parallel
from freshet.sinks.history import (
    RECORDS_TABLE,
    RESET_AFTER_KEY,
    Feed,
    FeedHistory,
    compact_history,
    append_pages_to_history,
    route_new_pages,
)
from freshet.sinks.monthly import get_overlapping_months
from freshet.sinks.parts import (
    Parts,
    get_partition_values,
    month_of_part,
    filter_partitions_by_bucket,
)
from freshet.sinks.store import Transaction, Revision, Store
from freshet.sources.records import FaultCode
from freshet.workspace import new_scratch_path, temporary_steps

ROWS = "rows"
PULLS = "pulls"
LAST_PULLS = "last_pulls"
_OUTCOME_SQL = f"CASE WHEN fault > {FaultCode.NONE} THEN 'broken' WHEN records = 0 THEN 'empty' ELSE 'applied' END"
_IS_APPLIED_SQL = "outcome = 'applied'"
_IS_WITHDRAWN_SQL = "was_applied AND outcome = 'broken'"


class PullTarget:
    """A feed's target table at ``path``, initialized from ``seed`` or empty.

    Every run must be given the same ``seed``, because it is read again whenever a pull is rolled back.

    The table is partitioned by tenant bucket and by month, where the feed defines them; with neither,
    it is bucketed by key. Only seed rows may have a null tenant. After a reset, the seed and all earlier
    pages are ignored, though those pages are still detected as duplicates if they are redelivered.

    Every load adds a folder to the history. A past day's folders are compacted once they exceed ``folders_per_day``.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        path: str | None = None,
        seed: DataFrame | None = None,
        keep_last_pulls: bool = False,
        folders_per_day: int = 4,
    ):
        self.path = path or new_scratch_path(spark, "target")
        self.history = Store(spark, f"{self.path}/history")
        self.current = Store(spark, f"{self.path}/current")
        self.feed = feed
        self._merge = replace(feed.merge, tenantless_rows=seed is not None)
        self._seed = seed
        self._keep_last_pulls = keep_last_pulls
        self._folders_per_day = folders_per_day

    def load(self, pages: DataFrame, new_as_of: Revision | None = None) -> None:
        """Update the target with ``pages``, which may include previously loaded pages."""
        append_pages_to_history(self.history, self.feed, pages, new_as_of)
        if merged_revision := self.current.update(self._catch_up):
            compact_history(
                self.history, self.feed, merged_revision, self._folders_per_day
            )

    def rows(self) -> DataFrame:
        """Return the target table. Its batch columns identify each row's pull and are null for seed rows."""
        return self.current.read(ROWS)

    def pulls(self) -> DataFrame:
        """Return one row per pull: page and record counts, range bounds, outcome and the last run to process it."""
        return self.current.read(PULLS)

    def last_pulls(self) -> DataFrame:
        """Return the records of each tenant's latest applied pull. Requires ``keep_last_pulls``."""
        return self.current.read(LAST_PULLS)

    def _catch_up(self, txn: Transaction) -> Revision | None:
        """Merge the new history records and return the history revision, or None if already up to date."""
        latest_revision = self.history.latest()
        merged_revision = self.history.revision(txn.notes.get("history_revision", 0))
        if (
            merged_revision.number
            and merged_revision.notes == latest_revision.notes
            and not latest_revision.folders(RECORDS_TABLE, after=merged_revision)
        ):
            return None
        txn.notes["history_revision"] = latest_revision.number
        increment = FeedHistory(self.feed, latest_revision, after=merged_revision)
        if latest_revision.notes.get(RESET_AFTER_KEY) != txn.notes.get(RESET_AFTER_KEY):
            increment = self._reset(txn, increment)
        self._assess(txn, increment.pulls())
        if txn.has(ROWS):
            self._refresh(txn, increment)
        else:
            self._create(txn, increment)
        return latest_revision

    def _reset(self, txn: Transaction, increment: FeedHistory) -> FeedHistory:
        """Drop the tables if a valid pull has arrived since the reset, and return the history to merge.

        Until then, existing rows are retained and the schema is only extended with the feed's new columns.
        """
        post_reset_history = replace(
            increment,
            after=self.history.revision(increment.revision.notes[RESET_AFTER_KEY]),
        )
        applied_pulls = (
            post_reset_history.pulls()
            .withColumn("outcome", expr(_OUTCOME_SQL))
            .filter(_IS_APPLIED_SQL)
        )
        if applied_pulls.isEmpty():
            for table in filter(txn.has, (ROWS, LAST_PULLS)):
                new_fields = (
                    post_reset_history.records_of(applied_pulls)
                    .drop(*txn.schema(table).names)
                    .schema
                )
                txn.redefine(table, StructType([*txn.schema(table), *new_fields]))
            return increment
        txn.notes[RESET_AFTER_KEY] = post_reset_history.after.number
        for table in (ROWS, PULLS, LAST_PULLS):
            txn.drop(table)
        return post_reset_history

    def _seeds(self, txn: Transaction) -> list[DataFrame]:
        return (
            [] if self._seed is None or RESET_AFTER_KEY in txn.notes else [self._seed]
        )

    def _since_reset(self, txn: Transaction, revision: Revision) -> FeedHistory:
        return FeedHistory(
            self.feed,
            revision,
            after=self.history.revision(txn.notes.get(RESET_AFTER_KEY, 0)),
        )

    def _parts(self, txn: Transaction) -> Parts:
        month_of = self.feed.month_of
        return Parts.of(
            txn,
            self._merge.tenant or (None if month_of else self._merge.sole_key_column),
            month_of,
        )

    def _assess(self, txn: Transaction, new_totals: DataFrame) -> None:
        """Merge the per-pull ``new_totals`` into the pulls table, reading and rewriting only the affected months."""
        month_col = month_label(self._merge.order)
        months = set()
        pulls = new_totals.selectExpr(
            "*", f"{txn.number} AS run_no", "false AS was_applied"
        )
        if txn.has(PULLS):
            months = get_partition_values(new_totals, month_col)
            existing_pulls = txn.read(PULLS, months).withColumn(
                "was_applied", expr(_IS_APPLIED_SQL)
            )
            bound_aggs = {
                name: agg_func
                for range_rule in self._merge.spans
                for name, agg_func in zip(range_rule.bounds, ("min", "max"))
            }
            agg_funcs = {
                "pages": "sum",
                "records": "sum",
                "fault": "max",
                **bound_aggs,
                "run_no": "max",
                "was_applied": "any",
            }
            agg_exprs = [
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in agg_funcs.items()
            ]
            pulls = (
                union_all([existing_pulls, pulls])
                .groupBy(*self._merge.batch_columns)
                .agg(*agg_exprs)
            )
        txn.replace_parts(
            PULLS,
            pulls.selectExpr("*", f"{_OUTCOME_SQL} AS outcome"),
            month_col,
            months,
        )

    def _create(self, txn: Transaction, increment: FeedHistory) -> None:
        applied_pulls = txn.read(PULLS).filter(_IS_APPLIED_SQL)
        records = increment.records_of(applied_pulls)
        merged_rows = self._merge.used_by(applied_pulls).survivors(
            union_all([*self._seeds(txn), records]), records, applied_pulls
        )
        txn.replace(ROWS, merged_rows, self._parts(txn).label)
        if self._keep_last_pulls:
            self._keep_last(txn, records, buckets=())

    def _refresh(self, txn: Transaction, increment: FeedHistory) -> None:
        applied_pulls = txn.read(PULLS).filter(_IS_APPLIED_SQL)
        rewritten_pulls = txn.read(PULLS, after=txn.base)
        changed_pulls = rewritten_pulls.filter(
            f"run_no = {txn.number} AND (was_applied OR {_IS_APPLIED_SQL})"
        )
        order_column = self._merge.order
        tenant_bucket = Parts.of(txn, self._merge.tenant).bucket
        bucket_stats = (
            changed_pulls.groupBy(tenant_bucket)
            .agg(F.min(order_column), expr(f"any({_IS_WITHDRAWN_SQL})"))
            .collect()
        )
        if not bucket_stats:
            return
        buckets, min_pull_times, rollback_flags = zip(*bucket_stats)

        # Pulls older than a bucket's earliest changed pull have already applied their deletes and can't affect new records.
        cutoff_by_bucket = map_from_arrays(
            lit(list(buckets)), array(*map(wall_time, min_pull_times))
        )
        recent_pulls = applied_pulls.filter(
            col(order_column) >= try_element_at(cutoff_by_bucket, tenant_bucket)
        )
        full_history = self._since_reset(txn, increment.revision)
        merge = self._merge.used_by(recent_pulls)
        recent_records = full_history.records_of(recent_pulls, min(min_pull_times))
        rollback_keys = changed_pulls.filter(
            _IS_WITHDRAWN_SQL if any(rollback_flags) else "false"
        ).select(*merge.batch_columns)

        def get_deleted_rows(df: DataFrame) -> DataFrame:
            return merge.removed(df, recent_records, recent_pulls).union(
                lookup_join(df, rollback_keys, rollback_keys.columns, "semi")
            )

        incoming_records = increment.records_of(applied_pulls)
        if txn.has(LAST_PULLS):
            last_pull_candidates = union_all(
                [txn.read(LAST_PULLS, buckets), incoming_records]
            )
            all_bucket_records = full_history.records_of(
                applied_pulls.filter(tenant_bucket.isin(*buckets))
            )
            self._keep_last(
                txn,
                (
                    select_columns(all_bucket_records, last_pull_candidates.columns)
                    if any(rollback_flags)
                    else last_pull_candidates
                ),
                buckets,
            )
        if any(rollback_flags):
            merged_history = self._since_reset(
                txn, increment.revision.rewound(RECORDS_TABLE, increment.after)
            )
            incoming_records = union_all(
                [incoming_records, self._given_back(txn, merged_history, rollback_keys)]
            )

        partitioning = self._parts(txn)
        if partitioning.bucket_by != merge.tenant:
            buckets = get_partition_values(
                full_history.records_of(changed_pulls, min(min_pull_times)),
                partitioning.bucket,
            )
        affected_partitions = self._touched(
            txn,
            filter_partitions_by_bucket(txn.parts(ROWS), buckets),
            changed_pulls,
            get_deleted_rows,
            incoming_records,
        )
        existing_rows = lookup_join(
            txn.read(ROWS, affected_partitions),
            rollback_keys,
            rollback_keys.columns,
            "anti",
        )
        merged_rows = merge.survivors(
            union_all([existing_rows, incoming_records]), recent_records, recent_pulls
        )
        txn.replace_parts(ROWS, merged_rows, partitioning.label, affected_partitions)

    def _given_back(
        self, txn: Transaction, merged_history: FeedHistory, rollback_keys: DataFrame
    ) -> DataFrame:
        """Return the rows to restore: those deleted by the rolled-back pulls and by no other pull."""
        previously_applied = txn.base.read(PULLS).filter(_IS_APPLIED_SQL)
        rolled_back_pulls, other_pulls = (
            previously_applied.join(rollback_keys, rollback_keys.columns, how)
            for how in ("semi", "anti")
        )
        records = merged_history.records_of(other_pulls)
        deleted_rows = self._merge.removed(
            union_all([*self._seeds(txn), records]),
            merged_history.records_of(rolled_back_pulls),
            rolled_back_pulls,
        )
        return self._merge.survivors(deleted_rows, records, other_pulls)

    def _touched(
        self,
        txn: Transaction,
        partitions: set[str],
        changed_pulls: DataFrame,
        get_deleted_rows: Callable,
        incoming_records: DataFrame,
    ) -> set[str]:
        """Prune ``partitions`` to those that may have inserts or deletes, reading at most their match columns."""
        if self.feed.month_of is None:
            return partitions
        if range_rule := self._merge.sole_span(self.feed.month_of):
            months = get_overlapping_months(
                changed_pulls, range_rule, set(map(month_of_part, partitions))
            )
            return {part for part in partitions if month_of_part(part) in months}
        return get_partition_values(
            union_all([get_deleted_rows(txn.read(ROWS, partitions)), incoming_records]),
            self._parts(txn).label,
        )

    def _keep_last(
        self, txn: Transaction, records: DataFrame, buckets: Collection[str]
    ) -> None:
        pull_keys = self._merge.batch_columns
        latest_pulls = get_top_row_per_key(
            txn.read(PULLS).filter(_IS_APPLIED_SQL).select(*pull_keys),
            self._merge.scoped(),
            pull_keys,
        )
        tenant_partitioning = Parts.of(txn, self._merge.tenant)
        txn.replace_parts(
            LAST_PULLS,
            lookup_join(records, latest_pulls, pull_keys, "semi"),
            tenant_partitioning.label,
            buckets,
        )


def load_targets(
    pages: DataFrame, route: Column, targets: Mapping[str, PullTarget]
) -> None:
    """Load each page of one landing table into the target named by ``route``, in a single scan."""
    histories = {
        name: FeedHistory(target.feed, target.history.latest())
        for name, target in targets.items()
    }

    def load_target(name: str) -> None:
        if name in new_pages:
            targets[name].load(new_pages[name], histories[name].revision)
        else:
            targets[name].load(pages.filter("false"))

    with temporary_steps(pages.sparkSession):
        new_pages = route_new_pages(pages, route, histories)
        run_in_parallel(pages.sparkSession, load_target, targets)
