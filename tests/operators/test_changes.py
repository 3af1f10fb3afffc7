import pytest

from freshet.operators.changes import diff_row_counts, upsert, build_version_history
from tests.support import assert_rows_equal, create_df

NAN = float("nan")
TARGET = [(1, "old", "x"), (1, "older", "y"), (2, "old", "z"), (None, "old", "n")]


@pytest.mark.parametrize("whole_rows, notes", [(False, "xy"), (True, [None, None])])
def test_upsert_overwrites_all_matching_rows_even_with_null(spark, whole_rows, notes):
    target_df = create_df(spark, "id int, status string, note string", TARGET)
    source_df = create_df(
        spark,
        "id int, status string, extra int",
        [(1, None, 0), (3, "new", 0), (None, "new", 0)],
    )
    assert_rows_equal(
        upsert(target_df, source_df, ["id"], whole_rows),
        [
            *[(1, None, note) for note in notes],
            *TARGET[2:],
            (3, "new", None),
            (None, "new", None),
        ],
    )


@pytest.mark.parametrize("target_rows", [TARGET, []])
@pytest.mark.parametrize("key", [1, 9])
def test_upsert_rejects_duplicate_source_keys(spark, target_rows, key):
    target_df = create_df(spark, "id int, status string, note string", target_rows)
    with pytest.raises(ValueError, match="repeats a key"):
        upsert(
            target_df,
            create_df(spark, "id int, status string", [(key, "a"), (key, "b")]),
            ["id"],
        ).collect()


def test_diff_counts_duplicates_and_treats_nulls_as_equal(spark):
    before_df, after_df = (
        create_df(spark, "value double", zip(values))
        for values in ([1, 1, None, NAN, 2], [1, None, NAN, 3])
    )
    assert_rows_equal(
        diff_row_counts(before_df, after_df, ["value"]),
        [(1, 2, 1, -1), (2, 1, 0, -1), (3, 0, 1, 1)],
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    snapshots_df = create_df(
        spark,
        "id int, pull int, value double",
        [(1, *row) for row in enumerate([None, None, NAN, NAN, NAN, None])],
    )
    assert_rows_equal(
        build_version_history(snapshots_df, ["id"], "pull", ["value"]),
        [(1, 1, None, 0, 2, 2), (1, 2, NAN, 2, 5, 3), (1, 3, None, 5, None, 1)],
    )
