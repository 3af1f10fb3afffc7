"""Tracking of which batch removes each row, for point-in-time queries between batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
)

from freshet.operators.columns import union_all
from freshet.operators.keys import lookup_join
from freshet.operators.merge import KeyMatch, Merge, RangeMatch
from freshet.operators.ranges import (
    END,
    START,
    WEEK,
    week_index_sql,
    within_segment_sql,
)

REMOVED_BY = "removed_by"
_BATCH = "_batch"
_MOMENT = "_moment"
_SINCE = "_since"
_IN_TARGET = "_in_target"


def add_removed_by(
    merge: Merge,
    target: DataFrame,
    batches: DataFrame,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Return every row of ``target`` and ``batches`` with the first batch that removes it.

    ``REMOVED_BY`` holds that batch's pull time and tenant, compared in that order, and is null
    for rows that remain in the final table. ``target`` must be older than all batches.
    """
    extents = merge.stored_extents(batches) if extents is None else extents
    all_rows = union_all([target, batches])
    result_df, removal_columns = all_rows, []
    for rule in merge.rules:
        removal_column = f"_remover_{len(removal_columns)}"
        if isinstance(rule, RangeMatch):
            removing_batches = _find_first_covering_batch(
                merge, rule, all_rows, extents
            ).withColumnRenamed(_BATCH, removal_column)
            timestamped_df = result_df.withColumn(_MOMENT, expr(rule.value))
            result_df = lookup_join(
                timestamped_df, removing_batches, merge.scoped(merge.order, _MOMENT)
            ).drop(_MOMENT)
        elif isinstance(rule, KeyMatch):
            removing_batches = _find_next_batch_with_key(
                merge, rule, batches
            ).withColumnRenamed(_BATCH, removal_column)
            result_df = lookup_join(
                result_df, removing_batches, merge.scoped(merge.order, *rule.columns)
            )
        else:
            raise ValueError(
                f"Removals can be traced for keys and spans, not for {type(rule).__name__}."
            )
        removal_columns.append(removal_column)
    return result_df.withColumn(REMOVED_BY, array_min(array(*removal_columns))).drop(
        *removal_columns
    )


def _batch(merge: Merge) -> Column:
    return struct(merge.order, *merge.scoped())


def _find_next_batch_with_key(
    merge: Merge, rule: KeyMatch, batches: DataFrame
) -> DataFrame:
    """For each key and pull time, find the next batch that contains the key."""
    keys = merge.scoped(*rule.columns)
    keyed_rows = merge.in_scope(rule.held(batches).withColumn(_BATCH, _batch(merge)))
    # Deduplicate to one row per key and batch, however many records repeat the key.
    return _find_next_batches(
        merge, keyed_rows.select(*keys, merge.order, _BATCH).distinct(), keys
    )


def _find_next_batches(merge: Merge, markers: DataFrame, keys: list[str]) -> DataFrame:
    """Return the first delete marker per key and pull time, labeled with the previous pull time (null if none)."""
    previous_pull_time = lag(merge.order).over(
        Window.partitionBy(*keys).orderBy(_BATCH)
    )
    first_markers = markers.withColumn(_SINCE, previous_pull_time).filter(
        f"NOT {_SINCE} <=> {merge.order}"
    )
    return first_markers.drop(merge.order).withColumnRenamed(_SINCE, merge.order)


def _find_first_covering_batch(
    merge: Merge, rule: RangeMatch, df: DataFrame, extents: DataFrame
) -> DataFrame:
    """For each row timestamp and pull time, find the first later batch whose range covers the timestamp.

    Pulls overlap, so that is nearly always the tenant's next batch in the same week, which an
    equi-join finds. Only the unmatched timestamps are compared with the other segments of their week.
    """
    week_keys = merge.scoped(WEEK)
    point_keys = merge.scoped(merge.order, _MOMENT)
    covers_sql = within_segment_sql(_MOMENT)
    segments = rule.pieces(merge, extents).select(
        *week_keys, START, END, merge.order, _batch(merge).alias(_BATCH)
    )
    points = (
        df.withColumn(_MOMENT, expr(rule.value))
        .select(*point_keys)
        .dropna(subset=_MOMENT)
        .distinct()
    )
    points = points.withColumn(WEEK, expr(week_index_sql(_MOMENT)))
    first_pass_df = lookup_join(
        points,
        _find_next_batches(merge, segments, week_keys),
        [*week_keys, merge.order],
        where=covers_sql,
    )

    # Target rows are older than all batches, so they need only the earliest of identical segments. Rows
    # without a tenant, which join to the segments of all tenants, are nearly all target rows.
    scoped_segments = merge.in_scope(segments.drop(merge.order))
    earliest_segments = scoped_segments.groupBy(*week_keys, START, END).agg(
        F.min(_BATCH).alias(_BATCH), lit(True).alias(_IN_TARGET)
    )
    candidate_segments = earliest_segments.unionByName(
        scoped_segments.withColumn(_IN_TARGET, lit(False))
    )
    unmatched_df = (
        first_pass_df.filter(isnull(_BATCH))
        .drop(_BATCH, START, END)
        .withColumn(_IN_TARGET, isnull(merge.order))
    )
    is_later_sql = f"({_IN_TARGET} OR {merge.order} < {_BATCH}.{merge.order})"
    covering_batches = lookup_join(
        unmatched_df,
        candidate_segments,
        [*week_keys, _IN_TARGET],
        "inner",
        f"{is_later_sql} AND {covers_sql}",
    )
    fallback_matches = covering_batches.groupBy(*point_keys).agg(
        F.min(_BATCH).alias(_BATCH)
    )
    return (
        first_pass_df.filter(isnotnull(_BATCH))
        .select(*point_keys, _BATCH)
        .union(fallback_matches)
    )
