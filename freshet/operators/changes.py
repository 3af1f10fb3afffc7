"""Upserts, change detection and version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from freshet.functions.text import name_sql
from freshet.operators.columns import rewrite_columns
from freshet.operators.conform import conform_to_schema
from freshet.operators.keys import lookup_join
from freshet.workspace import materialize


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    replace_rows: bool = False,
) -> DataFrame:
    """Update target rows that match a source row on ``keys``, and insert the unmatched source rows.

    Only columns present in the source are overwritten, including with nulls; with ``replace_rows`` the
    other columns are set to null. Null keys never match. Duplicate keys in the source raise
    ``ValueError``, since the result would be nondeterministic.
    """
    update_columns = [
        name
        for name in target.columns
        if name not in keys and (replace_rows or name in source.columns)
    ]
    keys_not_null = " AND ".join(f"{name_sql(key)} IS NOT NULL" for key in keys)
    source = materialize(conform_to_schema(source, target.schema))
    if (
        duplicate := source.filter(keys_not_null)
        .groupBy(*keys)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"The source of an update repeats a key: {duplicate.asDict()}."
        )
    updates = source.filter(keys_not_null).select(
        *keys, struct(*map(name_sql, [*keys, *update_columns])).alias("_new")
    )

    def build_update_sql(column_sql: str, field) -> str:
        return (
            f"IF(_new IS NULL, {column_sql}, _new.{column_sql})"
            if field.name in update_columns
            else column_sql
        )

    updated_target = rewrite_columns(
        lookup_join(target, updates, keys), build_update_sql
    ).drop("_new")
    existing_keys = target.filter(keys_not_null).select(*keys).distinct()
    return updated_target.unionByName(lookup_join(source, existing_keys, keys, "anti"))


def diff_row_counts(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Group both tables by ``columns`` and return the groups whose row counts differ."""
    combined = before.selectExpr(*columns, "false AS _after").union(
        after.selectExpr(*columns, "true")
    )
    counts = combined.groupBy(*columns).agg(
        expr("count_if(NOT _after) AS rows_before"),
        expr("count_if(_after) AS rows_after"),
    )
    return counts.selectExpr("*", "rows_after - rows_before AS delta").filter(
        "delta != 0"
    )


def add_previous_values(
    snapshots: DataFrame,
    keys: Sequence[str],
    order: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the prior values of ``tracked_columns`` and a ``differs`` change flag.

    ``snapshots`` has one row per key and timestamp, so a key has at most one row per extract. A key's first
    snapshot has no previous values and is flagged as changed. The comparison is null-safe, and NaNs are equal.
    """
    current_values = struct(*tracked_columns)
    with_previous = snapshots.withColumn(
        "previous", lag(current_values).over(Window.partitionBy(*keys).orderBy(order))
    )
    return with_previous.withColumn(
        "differs", ~current_values.eqNullSafe(col("previous"))
    )


def build_version_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    order: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Collapse consecutive snapshots with equal values into one version with a validity interval (SCD Type 2)."""
    key_window = Window.partitionBy(*keys).orderBy(order)
    version_starts = (
        add_previous_values(snapshots, keys, order, tracked_columns)
        .withColumn("_seen_before", row_number().over(key_window) - 1)
        .withColumn("_seen_in_all", count("*").over(Window.partitionBy(*keys)))
        .filter("differs")
    )
    next_version_index = coalesce(
        lead("_seen_before").over(key_window), col("_seen_in_all")
    )
    return version_starts.select(
        *keys,
        row_number().over(key_window).alias("version_no"),
        *tracked_columns,
        col(order).alias("valid_from"),
        lead(order).over(key_window).alias("valid_to"),
        (next_version_index - col("_seen_before")).alias("times_seen"),
    )
