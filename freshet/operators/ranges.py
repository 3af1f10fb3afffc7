"""Time range joins implemented as equi-joins on weekly bins.

Ranges are split into one segment per week. A row is then compared only with the segments of its own
week, and the rows of a large tenant are spread over one join key per week, which reduces skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.keys import lookup_join

WEEK = "_week"
START, END = "_start", "_end"
# Times before 1970 are clamped to the first week and those after 2099 to the last, so that a sentinel
# such as 9999-12-31 can't split a range into half a million segments. Matching stays exact.
_MAX_WEEK_INDEX = 6783


def week_index_sql(time_sql: str) -> str:
    """Build SQL for the week index of a date or ``timestamp_ntz``; null input gives null."""
    week_sql = f"least(greatest(unix_date(CAST({time_sql} AS date)) DIV 7, 0), {_MAX_WEEK_INDEX})"
    return f"IF({time_sql} IS NULL, NULL, {week_sql})"


def within_segment_sql(time_sql: str) -> str:
    """Build a SQL predicate that checks whether a time lies within a segment of the same week."""
    return f"({START} IS NULL OR {time_sql} >= {START}) AND ({END} IS NULL OR {time_sql} <= {END})"


def split_ranges_by_week(
    ranges: DataFrame, start: str, end: str, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Split inclusive ranges into weekly segments with ``WEEK``, ``START``, ``END`` and ``passthrough_columns``.

    A bound is null where the range continues into the adjacent week, so all segments that cover a
    whole week have the same bounds and can be aggregated into one. A range that is inverted or has
    a null bound produces no segments.
    """
    first_week = week_index_sql(start)
    last_week = week_index_sql(end)
    weeks = ranges.filter(f"{start} <= {end}").selectExpr(
        "*", f"explode(sequence({first_week}, {last_week})) AS {WEEK}"
    )
    return weeks.selectExpr(
        *passthrough_columns,
        WEEK,
        f"IF({WEEK} = {first_week}, {start}, NULL) AS {START}",
        f"IF({WEEK} = {last_week}, {end}, NULL) AS {END}",
    )


def count_in_ranges(
    df: DataFrame,
    time_column: str,
    ranges: DataFrame,
    start: str,
    end: str,
    join_keys: Sequence[str],
) -> DataFrame:
    """Count, in a ``rows`` column, the rows whose ``time_column`` lies in each range with matching ``join_keys``.

    Ranges that differ only in their bounds are counted together, and ranges without rows are
    omitted. Whole weeks use pre-aggregated weekly totals, so only the rows in the first and last
    week of a range are compared with its bounds.
    """
    group_columns = [name for name in ranges.columns if name not in (start, end)]
    segments = split_ranges_by_week(ranges, start, end, group_columns)
    segments = segments.selectExpr(
        "*", f"{START} IS NULL AND {END} IS NULL AS _whole_week"
    )
    totals = (
        df.filter(f"{time_column} IS NOT NULL")
        .selectExpr(
            *join_keys,
            f"{week_index_sql(time_column)} AS {WEEK}",
            f"explode(array({time_column}, NULL)) AS _moment",
        )
        .groupBy(*join_keys, WEEK, "_moment")
        .count()
        .selectExpr("*", "_moment IS NULL AS _whole_week")
    )
    matches = lookup_join(
        totals,
        segments,
        [*join_keys, WEEK, "_whole_week"],
        "inner",
        within_segment_sql("_moment"),
    )
    return matches.groupBy(*group_columns).agg(F.sum("count").alias("rows"))
