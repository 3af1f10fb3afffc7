"""Distributed running totals over a whole table or arbitrarily large groups, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from freshet.operators.keys import lookup_join


def add_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str | Column],
    range_id: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` up to and including each row.

    The sum restarts for each ``by`` group, within which ``order`` must have no ties. ``range_id`` numbers
    contiguous ranges of that order, each small enough for one task. Each range is sorted and summed
    independently, then offset by the totals of the preceding ranges. ``df`` is read twice.
    """
    with_range = df.withColumn("_range", range_id)
    keys = [*by, "_range"]
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_range = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_totals = with_range.groupBy(*keys).agg(F.sum(value).alias(output_col))
    offsets = range_totals.select(
        *keys, zeroifnull(F.sum(output_col).over(preceding_ranges)).alias("_before")
    )
    with_offset = lookup_join(
        with_range.withColumn(output_col, F.sum(value).over(within_range)),
        offsets,
        keys,
    )
    return with_offset.withColumn(output_col, col(output_col) + col("_before")).drop(
        "_range", "_before"
    )
