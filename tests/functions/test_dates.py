from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, inline, lit

from freshet.functions.dates import (
    BUSINESS_ZONE,
    business_date,
    date_slices,
    month_label,
    build_timeframes,
)
from tests.support import assert_rows_equal, create_df


def test_to_date_timeframes_use_previous_year_on_monday_january_first(spark):
    year_end = date(2023, 12, 31)
    assert_rows_equal(
        spark.range(1).select(inline(build_timeframes(lit(date(2024, 1, 1))))),
        [
            ("TDY", date(2024, 1, 1), date(2024, 1, 1)),
            ("YST", year_end, year_end),
            ("WTD", date(2023, 12, 25), year_end),
            ("LWK", date(2023, 12, 25), year_end),
            ("MTD", date(2023, 12, 1), year_end),
            ("MTH", date(2023, 12, 1), year_end),
            ("L30", date(2023, 12, 1), year_end),
            ("L90", date(2023, 10, 2), year_end),
            ("YTD", date(2023, 1, 1), year_end),
        ],
    )


def test_date_slices_cover_range_without_gaps_or_overlaps(spark):
    range_start = date(2023, 10, 1)
    ranges_df = create_df(
        spark,
        "first date, last date",
        [(range_start, range_start + timedelta(days)) for days in range(-2, 130)],
    )
    for range_end, slices in ranges_df.select(
        "last", date_slices(col("first"), col("last"), 10)
    ).collect():
        slices = slices or []
        covered_dates = [
            start + timedelta(offset)
            for _, start, end in slices
            for offset in range((end - start).days + 1)
        ]
        assert covered_dates == [
            range_start + timedelta(offset)
            for offset in range((range_end - range_start).days + 1)
        ]
        assert [index for index, start, end in slices if start <= end] == list(
            range(len(slices))
        )
        assert len(slices) <= 10


def test_day_offsets_are_24_hours_across_dst_transition(spark):
    timestamps_df = create_df(
        spark, "utc timestamp_ntz", [(datetime(2024, 3, 20, 4, 30),)]
    )
    dates_df = timestamps_df.select(
        business_date(col("utc"), BUSINESS_ZONE),
        business_date(col("utc"), BUSINESS_ZONE, -14),
    )
    assert_rows_equal(dates_df, [(date(2024, 3, 20), date(2024, 3, 5))])


def test_month_label_uses_placeholder_for_null_timestamps(spark):
    timestamps_df = create_df(
        spark, "time timestamp_ntz", [(datetime(2024, 1, 31, 23, 59),), (None,)]
    )
    assert_rows_equal(
        timestamps_df.select(month_label("time")), [("2024-01",), ("none",)]
    )
