"""Tests for parsing CSV and JSON response bodies. The malformed bodies here are synthetic."""

import csv
import io
import json
from datetime import date
from random import Random

import pytest
from pyspark.sql.types import StructType

from freshet.sources.csv_bodies import parse_csv_grids, parse_csv_records
from freshet.sources.grids import LINES, CellSpec
from freshet.sources.json_bodies import parse_json_sql, parse_json_records
from freshet.sources.records import FAULT, IS_RECORD, FaultCode, build_pull_aggregates
from tests.support import assert_rows_equal, create_df


def create_bodies_df(spark, bodies):
    return create_df(spark, "number int, body string", enumerate(bodies))


@pytest.mark.parametrize("padded", [True, False])
def test_csv_parsing_matches_stdlib(spark, padded):
    rng = Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n"]
    bodies = [
        "h1,h2,h3\n" + "".join(rng.choices(tokens, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]

    def parse_with_stdlib(body):
        raw_lines = io.StringIO(body + "\nend", newline="").readlines()
        reader = csv.reader(raw_lines, skipinitialspace=padded)
        rows = []
        consumed = 0
        for fields in reader:
            if "".join(raw_lines[consumed : reader.line_num]).strip():
                rows.append(fields)
            consumed = reader.line_num
        return rows[1:-1] if rows[-1] == ["end"] and max(map(len, rows)) <= 3 else None

    assert_rows_equal(
        parse_csv_grids(create_bodies_df(spark, bodies), padded).select(
            "number", LINES
        ),
        list(enumerate(map(parse_with_stdlib, bodies))),
    )


def test_large_quoted_field_is_not_truncated(spark):
    records_df = parse_csv_records(
        create_bodies_df(spark, ['Note\n"' + 'a"",\n' * 200_000 + '"']),
        [CellSpec("note", "string", "note")],
        True,
    )
    assert records_df.first().note == 'a",' * 200_000


def test_csv_fault_codes(spark):
    cases = {
        "Id,Day,ID\n1.0,05/01/2024,junk\n\n2": (2, FaultCode.NONE),
        "Day,Id": (0, FaultCode.NONE),
        "Id,Day\n1 ,05/01/2024": (1, FaultCode.BAD_VALUE),
        "Id,Date\njunk,": (1, FaultCode.MISSING_COLUMN),
        "": (0, FaultCode.MISSING_COLUMN),
        "Id\n1,2": (0, FaultCode.UNPARSABLE),
        'Id,Day\n1,"05': (0, FaultCode.UNPARSABLE),
        None: (0, FaultCode.UNPARSABLE),
    }
    records_df = parse_csv_records(
        create_bodies_df(spark, cases),
        [CellSpec("id", "bigint", "id"), CellSpec("day", "date", "day")],
        True,
    )
    totals_df = records_df.groupBy("number").agg(*build_pull_aggregates())
    assert_rows_equal(
        totals_df,
        [(number, 1, *expected) for number, expected in enumerate(cases.values())],
    )


def test_json_values_must_match_schema_types(spark):
    valid_records = [
        '{"id":12.0}',
        '{"id":null,"other":[]}',
        "null",
        '{"tags":[{"n":1},null,{}]}',
        '{"day":"2024-02-29"}',
    ]
    invalid_records = [
        '{"id":"1"}',
        '{"id":1.5}',
        '{"id":true}',
        '{"id":9223372036854775808}',
        '{"name":5}',
        '{"name":{}}',
    ]
    invalid_records += [
        '{"ok":"true"}',
        '{"day":"2024-2-9"}',
        '{"day":""}',
        '{"tags":"[]"}',
        '{"tags":[1]}',
        '{"tags":[{"n":"1"}]}',
    ]
    unparsable_bodies = [
        None,
        "",
        "{}",
        "[]",
        '{"items":{}}',
        '{"items":[{"id":1}',
        '{"items":[]} x',
        '{"items":[]}]',
        "{'items':[]}",
    ]
    cases = {
        f'{{"items":[{record}]}}': (
            FaultCode.BAD_VALUE if record in invalid_records else FaultCode.NONE
        )
        for record in valid_records + invalid_records
    }
    cases |= dict.fromkeys(unparsable_bodies, FaultCode.UNPARSABLE)
    schema = StructType.fromDDL(
        "id bigint, name string, ok boolean, day date, tags array<struct<n: int>>"
    )
    records_df = parse_json_records(create_bodies_df(spark, cases), {"items": schema})
    assert_rows_equal(
        records_df.select("number", FAULT), list(enumerate(cases.values()))
    )


def test_nested_records_inherit_parent_fields_and_count_as_one_page(spark):
    body = '{"sets":[{},{"from":{"day":"2024-05-01"},"entries":[{"note":"a\\nb"},{"note":"\\n"}]},{"entries":[{}]}]}'
    level_schemas = {
        "sets": StructType.fromDDL("from struct<day: date>"),
        "entries": StructType.fromDDL("note string"),
    }
    records_df = parse_json_records(create_bodies_df(spark, [body]), level_schemas)
    assert_rows_equal(
        records_df.agg(*build_pull_aggregates()), [(1, 3, FaultCode.NONE)]
    )
    day = date(2024, 5, 1)
    assert_rows_equal(
        records_df.filter(IS_RECORD).select("from_day", "note"),
        [(day, "ab"), (day, None), (None, None)],
    )


def test_json_with_trailing_text_or_wrong_structure_is_rejected(spark):
    cases = {
        '{"sets":[{"id":1}]},"x":1': FaultCode.UNPARSABLE,
        '{"sets":[{"id":1}]},"ends":true} junk': FaultCode.UNPARSABLE,
        '{},"document":{"sets":[{"id":1}]}': FaultCode.UNPARSABLE,
        '{"sets":[{"entries":{"n":5}}]}': FaultCode.BAD_VALUE,
        '{"sets":[1,"x"]}': FaultCode.BAD_VALUE,
        '{"sets":[{"id":"x","k":1,"k":2}]}': FaultCode.BAD_VALUE,
        ' {"sets":[{"id":1.0,"k":1,"k":2}]}\n': FaultCode.NONE,
    }
    level_schemas = {
        "sets": StructType.fromDDL("id bigint"),
        "entries": StructType.fromDDL("n bigint"),
    }
    records_df = parse_json_records(create_bodies_df(spark, cases), level_schemas)
    assert_rows_equal(
        records_df.select("number", FAULT), list(enumerate(cases.values()))
    )
    pay_df = create_bodies_df(spark, ['{"job":{"id":7}}', '{"job":{"id":7}},"x":1'])
    assert_rows_equal(
        pay_df.selectExpr(
            f"{parse_json_sql('body', 'struct<job: struct<id: bigint>>')}.job.id"
        ),
        [(7,), (None,)],
    )


def test_json_fault_codes_match_stdlib(spark):
    def matches_template(value, template):
        if value is None or not isinstance(value, type(template)):
            return value is None
        if isinstance(template, dict):
            return all(
                matches_template(value.get(name), child)
                for name, child in template.items()
            )
        return not isinstance(template, list) or all(
            matches_template(element, template[0]) for element in value
        )

    def get_expected_fault(body):
        try:
            sets = json.loads(body)["sets"]
        except (ValueError, TypeError, KeyError):
            return FaultCode.UNPARSABLE
        if not isinstance(sets, list):
            return FaultCode.UNPARSABLE
        return (
            FaultCode.NONE
            if matches_template(sets, [{"of": {"id": 0}, "entries": [{"note": ""}]}])
            else FaultCode.BAD_VALUE
        )

    def fuzz(value):
        if rng.random() < 0.07:
            return rng.choice([None, 5, "x", "", [], {}, [5], {"a": 1}])
        if isinstance(value, dict):
            return {name: fuzz(child) for name, child in value.items()}
        return list(map(fuzz, value)) if isinstance(value, list) else value

    rng = Random(0)
    suffixes = ["", "", "", " ", "}", "]", ',"x":1', ",{}", '},"y":{"z":1', " junk"]
    bodies = [
        json.dumps(fuzz({"sets": [{"of": {"id": 1}, "entries": [{"note": "a"}]}] * 2}))
        for _ in range(1500)
    ]
    bodies = [
        body[: rng.choice([None, None, rng.randrange(len(body))])] for body in bodies
    ]
    bodies = [body + rng.choice(suffixes) for body in bodies]
    level_schemas = {
        "sets": StructType.fromDDL("of struct<id: bigint>"),
        "entries": StructType.fromDDL("note string"),
    }
    faults = (
        parse_json_records(create_bodies_df(spark, bodies), level_schemas)
        .groupBy("number")
        .max(FAULT)
        .collect()
    )
    assert {bodies[number]: fault for number, fault in faults} == {
        body: get_expected_fault(body) for body in bodies
    }
