"""Tables partitioned by month, so that a refresh rewrites only the partitions it changes.

Only month labels are collected to the driver, and their number is bounded by the calendar.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from freshet.functions.dates import NO_MONTH, month_label
from freshet.operators.columns import select_columns, union_all
from freshet.operators.merge import Merge, RangeMatch
from freshet.sinks.store import Transaction
from freshet.workspace import materialize


def compute_month_changes(
    before_df: DataFrame, retained_df: DataFrame, added_df: DataFrame, date_column: str
) -> DataFrame:
    """Return ``rows_before``, ``removed``, ``added`` and a ``rewritten`` flag per ``month`` of ``date_column``."""
    dfs_by_side = {"before": before_df, "kept": retained_df, "added": added_df}
    months = union_all(
        df.select(month_label(date_column).alias("month"), lit(side).alias("side"))
        for side, df in dfs_by_side.items()
    )
    counts = months.groupBy("month").agg(
        expr("count_if(side = 'before') AS rows_before"),
        expr("count_if(side = 'before') - count_if(side = 'kept') AS removed"),
        expr("count_if(side = 'added') AS added"),
    )
    return counts.selectExpr("*", "removed > 0 OR added > 0 AS rewritten")


def get_months_to_rewrite(changes: DataFrame) -> set[str]:
    """Return the labels of the changed months."""
    return {row.month for row in changes.filter("rewritten").select("month").collect()}


def get_overlapping_months(
    extents: DataFrame, range_rule: RangeMatch, existing_months: Collection[str]
) -> set[str]:
    """Return the ``existing_months`` that overlap any batch's range, plus the partition for null dates."""
    ranges = extents.select(*map(month_label, range_rule.bounds)).distinct().collect()
    return {NO_MONTH} | {
        month
        for month in existing_months
        if any(start <= month <= end for start, end in ranges)
    }


def merge_by_month(
    txn: Transaction,
    table: str,
    date_column: str,
    merge: Merge,
    batches: DataFrame,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Merge ``batches`` into a table of older rows that is partitioned by the month of ``date_column``.

    Changed months are identified from the match columns alone; only those partitions are read in full
    and rewritten. Returns the output of ``compute_month_changes``.
    """
    columns = txn.schema(table).names
    extents = merge.stored_extents(batches) if extents is None else extents
    existing_df = union_all([txn.read(table), batches.filter("false")])
    retained_df, added_df = (
        merge.survivors(df, batches, extents) for df in (existing_df, batches)
    )
    changes = materialize(
        compute_month_changes(existing_df, retained_df, added_df, date_column)
    )
    if months := get_months_to_rewrite(changes):
        merged_df = merge.apply(txn.read(table, months), batches, extents)
        txn.replace_parts(
            table, select_columns(merged_df, columns), month_label(date_column), months
        )
    return changes
