"""Plan the date ranges to request from the report service."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, inline, lit, when

from freshet.functions.dates import date_slices, build_timeframes

# A range that starts more than SLICE_AFTER_DAYS days ago is split into NUM_SLICES requests.
SLICE_AFTER_DAYS = 90
NUM_SLICES = 10


def resolve_offset_ranges(specs: DataFrame, today: date) -> DataFrame:
    """Return the specs that have day offsets, with ``date_from`` and ``date_to`` computed relative to yesterday."""
    yesterday = lit(today - timedelta(days=1))
    range_columns = {
        "date_from": date_add(yesterday, "from_offset"),
        "date_to": date_add(yesterday, "to_offset"),
    }
    return specs.dropna(subset=["from_offset", "to_offset"]).withColumns(range_columns)


def resolve_timeframe_ranges(specs: DataFrame, today: date) -> DataFrame:
    """Return the specs that name a reporting period, with that period's ``date_from`` and ``date_to``."""
    periods = specs.select("*", inline(build_timeframes(lit(today)))).filter(
        "timeframe = data_timeframe"
    )
    return periods.drop("data_timeframe").withColumnsRenamed(
        {"data_start_date": "date_from", "data_end_date": "date_to"}
    )


def slice_date_ranges(ranges: DataFrame, today: date) -> DataFrame:
    """Explode each range into one row per request, with ``slice_no`` and its own ``date_from`` and ``date_to``.

    Old ranges are split unless ``allow_slicing`` is false, which is required for reports that aggregate
    over their range. An inverted range produces no requests.
    """
    is_old = col("date_from") < lit(today - timedelta(days=SLICE_AFTER_DAYS))
    num_slices = when(col("allow_slicing") & is_old, NUM_SLICES).otherwise(1)
    requests = ranges.select(
        "*", inline(date_slices(col("date_from"), col("date_to"), num_slices))
    )
    return requests.drop("date_from", "date_to").withColumnsRenamed(
        {"slice_from": "date_from", "slice_to": "date_to"}
    )
