"""Timestamped table snapshots, partitioned by business date."""

from collections.abc import Iterable
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from freshet.functions.dates import BUSINESS_ZONE
from freshet.operators.columns import filter_rows
from freshet.operators.conform import conform_to_schema
from freshet.sinks.store import Transaction, Store

SNAPSHOT_TIMESTAMP_COLUMN = "_snapshot_timestamp"
REPORT_DATE_COLUMN = "_snapshot_report_date"
UPDATED_BY_COLUMN = "_snapshot_updated_by"


def save_snapshot(
    store: Store,
    table: str,
    rows: DataFrame,
    snapshot_time: datetime,
    writer: str,
    conditions: Iterable[str | Column] = (),
    daily: bool = True,
    reset: bool = False,
    timezone: str = BUSINESS_ZONE,
) -> None:
    """Write the ``rows`` that match all ``conditions`` to the snapshot ``table``, creating it if needed.

    A ``daily`` snapshot overwrites the partition for its business date in ``timezone``, even if it is empty.
    Otherwise the snapshot is appended, and retries with the same timestamp and writer are idempotent.
    Other partitions are not rewritten. ``reset`` drops and recreates the table.
    """
    if snapshot_time.tzinfo is None:
        raise ValueError("The time of a snapshot needs a time zone.")
    report_date = snapshot_time.astimezone(ZoneInfo(timezone)).date()
    audit_columns = {
        SNAPSHOT_TIMESTAMP_COLUMN: lit(snapshot_time),
        REPORT_DATE_COLUMN: lit(report_date),
        UPDATED_BY_COLUMN: lit(writer),
    }
    snapshot_df = filter_rows(rows, conditions).withColumns(audit_columns)
    partition = report_date.isoformat()
    is_current_run = (
        col(SNAPSHOT_TIMESTAMP_COLUMN) == audit_columns[SNAPSHOT_TIMESTAMP_COLUMN]
    ) & (col(UPDATED_BY_COLUMN) == writer)

    def write_snapshot(txn: Transaction) -> None:
        if reset:
            txn.drop(table)
        conformed_df = (
            conform_to_schema(snapshot_df, txn.schema(table))
            if txn.has(table)
            else snapshot_df
        )
        if daily:
            txn.replace_parts(table, conformed_df, partition, {partition})
        elif (
            partition not in txn.parts(table)
            or txn.read(table, {partition}).filter(is_current_run).isEmpty()
        ):
            txn.append(table, conformed_df, partition)

    store.update(write_snapshot)
