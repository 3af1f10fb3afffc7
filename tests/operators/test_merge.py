from collections import namedtuple
from datetime import date, datetime, timedelta
from itertools import groupby
from random import Random

import pytest

from freshet.operators.lifetimes import REMOVED_BY, add_removed_by
from freshet.operators.merge import (
    DateRangeMatch,
    PerColumnMatch,
    KeyMatch,
    Merge,
    RequestedDaysMatch,
    RangeMatch,
)
from freshet.operators.ranges import count_in_ranges
from tests.support import assert_rows_equal, create_df

Row = namedtuple("Row", "tenant pulled_at id part time")
SCHEMA = "tenant string, pulled_at int, id int, part int, time timestamp_ntz"
TIMES = [
    None,
    datetime(1, 1, 1),
    datetime(1969, 12, 31),
    datetime(2150, 1, 1),
    datetime(9999, 12, 31),
]
TIMES += [datetime(2024, 5, 1) + timedelta(hours=17 * step) for step in range(60)]


def values(batch, column):
    return [value for row in batch if (value := getattr(row, column)) is not None]


def by_key(row, batch):
    return None not in (row.id, row.part) and (row.id, row.part) in [
        (other.id, other.part) for other in batch
    ]


def by_each_value(row, batch):
    return row.id in values(batch, "id") and row.part in values(batch, "part")


def by_span(row, batch, unit=lambda time: time):
    times = [unit(time) for time in values(batch, "time")]
    return (
        bool(times)
        and row.time is not None
        and min(times) <= unit(row.time) <= max(times)
    )


CASES = {
    "key": ([KeyMatch("id", "part")], by_key),
    "each value": ([PerColumnMatch("id", "part")], by_each_value),
    "span": ([RangeMatch("time")], by_span),
    "day span": (
        [DateRangeMatch("time")],
        lambda row, batch: by_span(row, batch, datetime.date),
    ),
    "span and key": (
        [KeyMatch("id", "part"), RangeMatch("time")],
        lambda row, batch: by_key(row, batch) or by_span(row, batch),
    ),
}


def random_tables(seed):
    rng = Random(seed)

    def random_row(tenant, pulled_at, times):
        return Row(
            tenant,
            pulled_at,
            rng.choice([None, *range(5)]),
            rng.choice([None, *range(3)]),
            rng.choice(times),
        )

    target_rows = [
        random_row(rng.choice(["a", "b", "c", None]), None, TIMES) for _ in range(300)
    ]
    batch_rows = []
    for pulled_at in range(6):
        for tenant in "ab":
            end = rng.randrange(len(TIMES))
            batch_rows += [
                random_row(tenant, pulled_at, [None, *TIMES[max(end - 25, 0) : end]])
                for _ in range(rng.randint(0, 4))
            ]
    return target_rows, batch_rows + batch_rows[:3]


def apply_batches_sequentially(target_rows, batch_rows, predicate):
    """Apply the batches one at a time and return the final table and the removed rows.

    Each removed row is tagged with the ``(pulled_at, tenant)`` of the batch that removed it.
    """
    table, removed = list(target_rows), []
    for (pulled_at, tenant), batch in groupby(
        sorted(batch_rows, key=lambda row: row[1::-1]), lambda row: row[1::-1]
    ):
        batch = list(batch)
        candidates = [
            row
            for row in table
            if row.tenant in (tenant, None) and row.pulled_at != pulled_at
        ]
        matched = [row for row in candidates if predicate(row, batch)]
        removed += [(*row, (pulled_at, tenant)) for row in matched]
        table = [row for row in table if row not in matched] + batch
    return table, removed


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("case", CASES)
def test_single_pass_merge_matches_sequential_merge(spark, case, seed):
    rules, predicate = CASES[case]
    target_rows, batch_rows = random_tables(seed)
    expected_rows, removed_rows = apply_batches_sequentially(
        target_rows, batch_rows, predicate
    )
    assert expected_rows and removed_rows

    merge = Merge(rules, tenant="tenant")
    target_df = create_df(spark, SCHEMA, target_rows)
    batches_df = create_df(spark, SCHEMA, batch_rows)
    assert_rows_equal(merge.apply(target_df, batches_df), expected_rows)
    assert_rows_equal(
        merge.removed(target_df.union(batches_df), batches_df),
        [row[:-1] for row in removed_rows],
    )
    if case != "each value":
        annotated_df = add_removed_by(merge, target_df, batches_df).select(
            *Row._fields, REMOVED_BY
        )
        assert_rows_equal(
            annotated_df, removed_rows + [(*row, None) for row in expected_rows]
        )


def may_datetime(day, hour=0):
    return datetime(2024, 5, day, hour)


def test_range_and_key_rules_match_only_same_or_null_tenant(spark):
    schema = "id int, tenant string, time timestamp_ntz"
    replaced = [
        (1, "A", may_datetime(1)),
        (3, "A", may_datetime(12)),
        (6, None, may_datetime(11)),
        (None, "A", may_datetime(11)),
    ]
    retained = [
        (4, "A", may_datetime(12, 1)),
        (5, "B", may_datetime(11)),
        (7, "A", None),
        (1, "B", may_datetime(1)),
    ]
    batch = [(1, "A", may_datetime(10)), (2, "A", may_datetime(12))]
    merge = Merge([KeyMatch("id"), RangeMatch("time")], tenant="tenant")
    assert_rows_equal(
        merge.apply_one(
            create_df(spark, schema, replaced + retained),
            create_df(spark, schema, batch),
        ),
        retained + batch,
    )


@pytest.mark.parametrize(
    "rule, kept", [(PerColumnMatch, [(3, 1)]), (KeyMatch, [(1, 2), (3, 1)])]
)
def test_columns_match_independently_or_as_composite_key(spark, rule, kept):
    schema = "`the month` int, `day.no` int"
    batch = [(1, 1), (2, 2)]
    target_df = create_df(spark, schema, [(1, 1), (1, 2), (2, 2), (3, 1)])
    assert_rows_equal(
        Merge([rule("the month", "day.no")]).apply_one(
            target_df, create_df(spark, schema, batch)
        ),
        kept + batch,
    )


def test_requested_days_match_detects_deletes_outside_batch_range(spark):
    target_df = create_df(
        spark,
        "time timestamp_ntz",
        [(may_datetime(1),), (may_datetime(9, 23),), (may_datetime(10),)],
    )
    batch_df = create_df(
        spark,
        "time timestamp_ntz, first date, last date",
        [(may_datetime(5), date(2024, 5, 1), date(2024, 5, 9))],
    )
    merged_df = Merge([RequestedDaysMatch("time", "first", "last")]).apply_one(
        target_df, batch_df
    )
    assert_rows_equal(
        merged_df.select("time"), [(may_datetime(5),), (may_datetime(10),)]
    )


@pytest.mark.parametrize("case", CASES)
def test_empty_batch_leaves_target_unchanged(spark, case):
    target_rows, _ = random_tables(0)
    merge = Merge(CASES[case][0], tenant="tenant")
    assert_rows_equal(
        merge.apply(
            create_df(spark, SCHEMA, target_rows), create_df(spark, SCHEMA, [])
        ),
        target_rows,
    )


def test_null_tenant_does_not_match_when_tenant_is_in_merge_key(spark):
    target_df, batch_df = (
        create_df(spark, "tenant string, id int", rows)
        for rows in ([(None, 1), ("A", 1)], [("A", 1)])
    )
    assert_rows_equal(
        Merge([KeyMatch("tenant", "id")], tenant="tenant").apply_one(
            target_df, batch_df
        ),
        target_df,
    )


def test_rule_requires_at_least_one_column():
    with pytest.raises(ValueError, match="at least one column"):
        KeyMatch()


def test_count_in_ranges_matches_brute_force(spark):
    rng = Random(0)
    rows, _ = random_tables(0)
    ranges = [
        (range_id, rng.choice("ab"), rng.choice(TIMES), rng.choice(TIMES))
        for range_id in range(60)
    ]
    counts_df = count_in_ranges(
        create_df(spark, SCHEMA, rows),
        "time",
        create_df(
            spark,
            "number int, tenant string, low timestamp_ntz, high timestamp_ntz",
            ranges,
        ),
        "low",
        "high",
        ["tenant"],
    )
    expected = [
        (
            range_id,
            tenant,
            sum(
                low <= time <= high
                for time in values(
                    [row for row in rows if row.tenant == tenant], "time"
                )
            ),
        )
        for range_id, tenant, low, high in ranges
        if low and high
    ]
    assert_rows_equal(counts_df, [row for row in expected if row[-1]])
