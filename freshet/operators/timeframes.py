"""Aggregations over reporting periods."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, inline, lit, struct, unix_date

from freshet.functions.dates import (
    ROLLING_DAYS,
    get_running_timeframe_starts,
    build_timeframes,
    wall_time,
)


def rollup_by_timeframe(
    df: DataFrame,
    time_column: str,
    today: date,
    group_columns: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate ``df`` by ``group_columns`` for all nine reporting periods as of ``today``, in one pass.

    A row belongs to every period that contains the date of its ``time_column``.
    """
    yesterday = today - timedelta(days=1)
    earliest_date = min(
        yesterday.replace(month=1, day=1),
        yesterday - timedelta(days=max(ROLLING_DAYS.values())),
    )
    event_time = col(time_column)
    recent_df = df.filter(
        (event_time >= wall_time(earliest_date))
        & (event_time < wall_time(today + timedelta(days=1)))
    )
    in_period_df = recent_df.select("*", inline(build_timeframes(lit(today)))).filter(
        f"to_date({time_column}) BETWEEN data_start_date AND data_end_date"
    )
    return in_period_df.groupBy(
        "data_timeframe", *group_columns, "data_start_date", "data_end_date"
    ).agg(*aggregates)


def aggregate_running_timeframes(
    daily_df: DataFrame,
    group_columns: Sequence[str],
    labels: Sequence[str],
    build_aggregates: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """For each row of ``daily_df`` and each running timeframe in ``labels``, aggregate the period ending that day.

    ``daily_df`` has one row per group and ``data_end_date``, so a window holds at most one row per
    calendar day regardless of group size. ``build_aggregates`` combines daily values over a window.
    """
    end_date = col("data_end_date")
    epoch_day = unix_date(end_date)
    start_dates = get_running_timeframe_starts(end_date)

    def build_period_struct(label: str) -> Column:
        if label in ROLLING_DAYS:
            window = (
                Window.partitionBy(*group_columns)
                .orderBy(epoch_day)
                .rangeBetween(-ROLLING_DAYS[label], 0)
            )
        else:
            window = Window.partitionBy(*group_columns, start_dates[label]).orderBy(
                epoch_day
            )
        fields = {
            "data_timeframe": lit(label),
            "data_end_date": end_date,
            "data_start_date": start_dates[label],
        }
        return struct(
            *[
                value.alias(name)
                for name, value in {**fields, **build_aggregates(window)}.items()
            ]
        )

    # Repartition by the group columns alone so that all windows share a single shuffle.
    periods = daily_df.repartition(*group_columns).select(
        *group_columns, array(*map(build_period_struct, labels)).alias("_periods")
    )
    return periods.select(*group_columns, inline("_periods"))
