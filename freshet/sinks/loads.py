"""Batch loads into stored tables: append, overwrite, merge and upsert."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freshet.operators.columns import TENANT, sanitize_for_load
from freshet.operators.conform import conform_to_schema
from freshet.operators.keys import get_latest_batches
from freshet.operators.merge import Merge
from freshet.sinks.parts import Parts, get_partition_values
from freshet.sinks.store import Transaction, Store
from freshet.sources.tables import SCHEMAS, table_path


def append_to_table(df: DataFrame, data_dir: str, table: str, cluster_by: str) -> None:
    """Conform ``df`` to a landing table's declared schema and append it.

    Files are sorted by ``cluster_by`` to enable data skipping for readers that filter on that column.
    """
    conformed_df = conform_to_schema(df, StructType.fromDDL(SCHEMAS[table]))
    conformed_df.sortWithinPartitions(cluster_by).write.mode("append").parquet(
        table_path(data_dir, table)
    )


def bulk_load(
    store: Store,
    table: str,
    batch: DataFrame,
    mode: Literal["replace", "append"] = "replace",
) -> None:
    """Sanitize ``batch`` and load it into ``table``. An empty batch leaves an existing table unchanged."""
    if mode not in ("replace", "append"):
        raise ValueError(f"A load can replace or append, not {mode!r}.")
    sanitized_df = sanitize_for_load(batch)

    def write(txn: Transaction) -> None:
        if txn.has(table) and batch.isEmpty():
            return
        if txn.has(table) and mode == "append":
            txn.append(table, conform_to_schema(sanitized_df, txn.schema(table)))
        else:
            txn.replace(table, sanitized_df)

    store.update(write)


def merge_batch(
    txn: Transaction, table: str, batch: DataFrame, merge: Merge, reset: bool = False
) -> DataFrame:
    """Merge one batch per tenant into ``table``, keeping the table's schema, and return the table.

    A missing table is created from the batch. With ``reset``, an existing table is overwritten for all tenants.
    """
    if reset or not txn.has(table):
        txn.replace(table, batch)
    else:
        txn.replace(
            table,
            merge.apply_one(
                txn.read(table), conform_to_schema(batch, txn.schema(table))
            ),
        )
    return txn.read(table)


def upsert_latest_batches(
    store: Store, table: str, batches: DataFrame, order: str = "pulled_at"
) -> None:
    """Upsert each tenant's latest batch, replacing any older one. Other tenants are unaffected."""

    def write(txn: Transaction) -> None:
        candidates = batches.selectExpr("*", "true AS _is_new")
        bucket_col = Parts.of(txn, TENANT).bucket
        buckets = ()
        if txn.has(table):
            buckets = get_partition_values(batches, bucket_col)
            candidates = (
                txn.read(table, buckets)
                .selectExpr("*", "false AS _is_new")
                .unionByName(candidates)
            )
        latest_batches = get_latest_batches(candidates, [TENANT], [order, "_is_new"])
        txn.replace_parts(table, latest_batches.drop("_is_new"), bucket_col, buckets)

    store.update(write)
