"""The stored jobs table that staged batches are incrementally merged into."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs.staged.batches import BATCH_KEY, JOBS_TABLE, read_jobs_and_batches
from freshet.operators.columns import TENANT
from freshet.operators.keys import lookup_join
from freshet.sinks.parts import Parts, get_partition_values, filter_partitions_by_bucket
from freshet.sinks.store import Transaction, Store
from freshet.workspace import materialize, temporary_steps

# The log of batches already loaded into the jobs table, and the columns that record each row's lineage.
LOADED_BATCHES_TABLE = "loaded_batches"
LINEAGE_COLUMNS = ("pulled_at", "loaded_by")


class StoredJobs:
    """The jobs table within a transaction, partitioned by tenant bucket. Reads fall back to ``seed`` until the first write."""

    def __init__(self, txn: Transaction, seed: DataFrame):
        self.draft = txn
        self._parts = Parts.of(txn, TENANT)
        self._seed = seed.selectExpr(
            "*", "NULL::timestamp_ntz AS pulled_at", "'start' AS loaded_by"
        )

    def rows(self) -> DataFrame:
        return self.draft.read(JOBS_TABLE) if self.draft.has(JOBS_TABLE) else self._seed

    def take_new(self, staged_rows: DataFrame) -> DataFrame | None:
        """Log unprocessed batches as loaded and return their rows, or None if all batches were already loaded."""
        batch_keys = staged_rows.select(*BATCH_KEY).distinct()
        if self.draft.has(LOADED_BATCHES_TABLE):
            batch_keys = materialize(
                lookup_join(
                    batch_keys, self.draft.read(LOADED_BATCHES_TABLE), BATCH_KEY, "anti"
                )
            )
            if batch_keys.isEmpty():
                return None
            staged_rows = lookup_join(staged_rows, batch_keys, BATCH_KEY, "semi")
        self.draft.log(LOADED_BATCHES_TABLE, batch_keys)
        return staged_rows

    def replace(self, rows: DataFrame) -> None:
        self.draft.replace(
            JOBS_TABLE, rows.select(*self._seed.columns), self._parts.label
        )

    def rewrite(
        self, batches: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the buckets containing the tenants in ``batches``. Other buckets are not read."""
        if not self.draft.has(JOBS_TABLE):
            self.replace(transform(self._seed))
            return
        affected_partitions = filter_partitions_by_bucket(
            self.draft.parts(JOBS_TABLE),
            get_partition_values(batches, self._parts.bucket),
        )
        rows = transform(self.draft.read(JOBS_TABLE, affected_partitions)).select(
            *self._seed.columns
        )
        self.draft.replace_parts(
            JOBS_TABLE, rows, self._parts.label, affected_partitions
        )


def update_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    merge_fn: Callable[[StoredJobs, DataFrame], None],
) -> Store:
    """Call ``merge_fn`` with the stored jobs and the staged batches, and commit its writes."""
    seed, staged_rows = read_jobs_and_batches(spark, data_dir)
    store = Store(spark, output_dir)
    with temporary_steps(spark):
        store.update(lambda txn: merge_fn(StoredJobs(txn, seed), staged_rows))
    return store
