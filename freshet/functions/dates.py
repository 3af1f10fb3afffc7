"""Date and time helpers. None of them depend on the session time zone or the system clock."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    convert_timezone,
    date_add,
    date_sub,
    datediff,
    expr,
    last_day,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    substring_index,
    to_date,
    transform,
    trunc,
    when,
)

BUSINESS_ZONE = "America/New_York"
ISO_DATE = "yyyy-MM-dd"
US_DATE = "MM/dd/yyyy"
NO_MONTH = "none"
# To-date timeframes start with the calendar period containing their end date; rolling ones start N days before that date.
TO_DATE_PERIODS = {"WTD": "week", "MTD": "month", "YTD": "year"}
ROLLING_DAYS = {"L30": 30, "L90": 90}


def wall_time(moment: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal, in UTC if ``moment`` is timezone-aware. ``lit`` would use the system time zone."""
    if isinstance(moment, datetime) and moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def to_local_time(utc_time: Column, zone: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to local time in ``zone``, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), lit(zone), utc_time)


def business_date(utc_time: Column, zone: str, offset_days: int = 0) -> Column:
    """Return the local date in ``zone`` after shifting a UTC ``timestamp_ntz`` by ``offset_days`` * 24 hours."""
    return to_date(to_local_time(utc_time + make_dt_interval(lit(offset_days)), zone))


def month_label(moment: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``, or return ``none`` for null."""
    date_str = to_date(moment).cast("string")
    return coalesce(substring_index(date_str, "-", 2), lit(NO_MONTH))


def get_period_bounds(day: Column) -> dict[str, Column]:
    """Return the bounds of the calendar periods that contain ``day``. Weeks start on Monday."""
    return {
        "week_start": trunc(day, "week"),
        "month_start": trunc(day, "month"),
        "month_end": last_day(day),
        "quarter_start": trunc(day, "quarter"),
        "year_start": trunc(day, "year"),
    }


def get_running_timeframe_starts(end_date: Column) -> dict[str, Column]:
    """Return the start date of each to-date and rolling timeframe that ends on ``end_date``."""
    to_date_starts = {
        label: trunc(end_date, period) for label, period in TO_DATE_PERIODS.items()
    }
    return to_date_starts | {
        label: date_sub(end_date, days) for label, days in ROLLING_DAYS.items()
    }


def build_timeframes(today: Column) -> Column:
    """Build the nine reporting periods as of ``today``, as an array of (label, start date, end date) structs.

    To-date and rolling periods end yesterday, the last complete day. Last week and last month are
    the full periods preceding the ones that contain ``today``.
    """
    yesterday = date_sub(today, 1)
    week_start = trunc(today, "week")
    month_start = trunc(today, "month")
    bounds = {
        "TDY": (today, today),
        "YST": (yesterday, yesterday),
        "LWK": (date_sub(week_start, 7), date_sub(week_start, 1)),
        "MTH": (add_months(month_start, -1), date_sub(month_start, 1)),
    } | {
        label: (start, yesterday)
        for label, start in get_running_timeframe_starts(yesterday).items()
    }
    timeframe_type = (
        "struct<data_timeframe: string, data_start_date: date, data_end_date: date>"
    )
    return array(
        *[
            struct(lit(label), *date_range).cast(timeframe_type)
            for label, date_range in bounds.items()
        ]
    )


def date_slices(
    start_date: Column, end_date: Column, max_slices: Column | int
) -> Column:
    """Split an inclusive date range into at most ``max_slices`` contiguous slices of equal length.

    Each slice has ``slice_no``, ``slice_from`` and ``slice_to``; the last may be shorter. Returns
    null if ``end_date`` is before ``start_date``.
    """
    span_days = datediff(end_date, start_date)
    slice_days = (span_days / max_slices).cast("int") + 1

    def build_slice(index: Column) -> Column:
        start = date_add(start_date, index * slice_days)
        end = least(date_add(start, slice_days - 1), end_date)
        return struct(
            index.alias("slice_no"), start.alias("slice_from"), end.alias("slice_to")
        )

    return when(
        span_days >= 0,
        transform(sequence(lit(0), (span_days / slice_days).cast("int")), build_slice),
    )
