from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from freshet.functions.dates import wall_time
from freshet.functions.names import REPORT_LABEL
from freshet.operators import columns
from freshet.operators.conform import conform_to_schema
from freshet.operators.nested import (
    explode_with_meta,
    flatten_structs,
    expand_array_to_columns,
)
from tests.support import assert_rows_equal, create_df


def test_columns_are_renamed_prefixed_and_sorted(spark):
    df = create_df(spark, "Total int, `Job ID` int, `v.Id` int", [(1, 2, 3)])
    renamed_df = columns.prefix_columns(
        columns.rename_columns(df, REPORT_LABEL), "jobs_", ["total", "payments"]
    )
    assert columns.sort_columns(renamed_df).columns == ["job_id", "jobs_total", "v.id"]


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="follow_up"):
        columns.rename_columns(
            create_df(spark, "`Follow Up` int, `Follow-Up` int", []), REPORT_LABEL
        )
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(create_df(spark, "a struct<b: int>, a_b int", []))


def test_constants_and_load_metadata_overwrite_existing_columns(spark):
    df = columns.add_constants(
        create_df(spark, "day string, tenant_id string", [("x", "y")]),
        {"day": date(2024, 5, 1)},
    )
    load_time = datetime(2024, 5, 1, 12)
    assert_rows_equal(
        columns.add_load_metadata(df, wall_time(load_time), "t"),
        [("2024-05-01", "t", load_time)],
    )


def test_sanitizers_modify_only_targeted_values(spark):
    df = create_df(
        spark,
        "`a.b` string, number double, list array<int>",
        [("a\tb\n", float("nan"), [1, None]), ("\n", 1.5, [])],
    )
    assert_rows_equal(
        columns.sanitize_for_load(df), [("a\tb", None, "[1,null]"), (None, 1.5, "[]")]
    )
    assert_rows_equal(
        columns.strip_control_characters(df),
        [("ab", float("nan"), [1, None]), (None, 1.5, [])],
    )


def test_filter_without_conditions_keeps_all_rows(spark):
    assert columns.filter_rows(spark.range(3), []).count() == 3


def test_batch_conforms_to_target_schema(spark):
    target_schema = StructType.fromDDL(
        "id bigint, count int, absent date, label string"
    )
    batch_df = create_df(
        spark,
        "extra int, label int, count double, id string",
        [(0, 7, 2.5, "12.0"), (0, None, 3.5, " 4")],
    )
    assert (
        conform_to_schema(batch_df, target_schema).schema.simpleString()
        == target_schema.simpleString()
    )
    assert_rows_equal(
        conform_to_schema(batch_df, target_schema),
        [(12, 2, None, "7"), (4, 4, None, None)],
    )
    with pytest.raises(ValueError, match="absent"):
        conform_to_schema(batch_df, target_schema, require_all=True)
    with pytest.raises(PySparkException, match="junk"):
        conform_to_schema(
            create_df(spark, "id string", [("junk",)]), target_schema
        ).collect()


def test_exploding_nested_arrays_keeps_parent_fields(spark):
    schema = "owner struct<id: int>, sets array<struct<entries: array<struct<value: struct<id: int>>>>>"
    sets = [{"entries": [{"value": {"id": 5}}, None]}, {"entries": []}, None]
    exploded_df = explode_with_meta(
        create_df(spark, schema, [({"id": 1}, sets), ({"id": 2}, None)]),
        ["sets", "entries"],
        ["owner.id"],
    )
    assert exploded_df.columns == ["owner_id", "value_id"]
    assert_rows_equal(exploded_df, [(1, 5), (1, None)])


@pytest.mark.parametrize(
    "width, expected",
    [(None, [(1, None, 3), (None, None, None)]), (1, [(1,), (None,)])],
)
def test_arrays_expand_to_columns_by_position(spark, width, expected):
    df = create_df(
        spark, "list array<struct<id: int>>", [([{"id": 1}, None, {"id": 3}],), (None,)]
    )
    assert_rows_equal(
        expand_array_to_columns(df, "list", "id", "id_{}", width).drop("list"), expected
    )
