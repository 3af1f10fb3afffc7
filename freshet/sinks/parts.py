"""Partitioning of stored tables, so that a load reads and rewrites only the partitions it can affect.

Only partition values are collected to the driver. The calendar and the bucket count bound their number.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from freshet.functions.dates import month_label
from freshet.functions.text import name_sql
from freshet.sinks.store import Transaction

BUCKETS_SETTING = "spark.freshet.buckets"
DEFAULT_BUCKETS = 4
NULL_BUCKET = "none"


@dataclass(frozen=True)
class Parts:
    """Partitioning by hash bucket of ``bucket_by`` and by month of ``month_of``; either column may be None."""

    bucket_by: str | None
    month_of: str | None
    buckets: int

    @classmethod
    def of(
        cls, txn: Transaction, bucket_by: str | None, month_of: str | None = None
    ) -> "Parts":
        """Return the partitioning for a store. The bucket count is fixed when the store is first written."""
        configured_buckets = txn.store.spark.conf.get(
            BUCKETS_SETTING, str(DEFAULT_BUCKETS)
        )
        return cls(
            bucket_by,
            month_of,
            txn.notes.setdefault("buckets", int(configured_buckets)),
        )

    @property
    def bucket(self) -> Column:
        """The hash bucket of a row. Null keys go to a dedicated bucket."""
        key_sql = name_sql(self.bucket_by) if self.bucket_by else "NULL"
        return expr(
            f"IF({key_sql} IS NULL, '{NULL_BUCKET}', string(pmod(xxhash64({key_sql}), {self.buckets})))"
        )

    @property
    def label(self) -> Column:
        """The partition value of a row."""
        return (
            concat_ws("_", self.bucket, month_label(self.month_of))
            if self.month_of
            else self.bucket
        )


def get_partition_values(df: DataFrame, partition_col: Column) -> set[str]:
    """Collect the distinct values of ``partition_col`` in ``df``."""
    return {value for (value,) in df.select(partition_col).distinct().collect()}


def filter_partitions_by_bucket(
    partitions: Collection[str], buckets: Collection[str]
) -> set[str]:
    """Return the ``partitions`` in ``buckets`` or in the null-tenant bucket, which any tenant's load can affect."""
    return {
        part for part in partitions if part.partition("_")[0] in (NULL_BUCKET, *buckets)
    }


def month_of_part(part: str) -> str:
    return part.partition("_")[2]
