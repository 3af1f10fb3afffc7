from datetime import UTC, date, datetime

import pytest

from freshet.functions import values
from freshet.functions.names import (
    CSV_HEADER,
    REPORT_LABEL,
    TRIMMED,
    TRIMMED_LOWER,
    DOTS_TO_UNDERSCORES,
)
from freshet.functions.text import CONTROL_CHARACTERS, clean_text_sql, literal_sql
from tests.support import assert_rows_equal, create_df

PARSE_CASES = {
    values.bigint_sql: {
        "12.0": 12,
        "007": 7,
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "2.5" + "0" * 50 + "1": 3,
        "1.4" + "9" * 50: 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.5": -(2**63),
        "0" * 40 + "1.0": 1,
        **dict.fromkeys(
            [
                "9223372036854775807.5",
                "9" * 40,
                "+1",
                " 1",
                "1\n",
                "1.",
                ".5",
                "1e3",
                "1,000",
                "١",
            ]
        ),
    },
    values.double_sql: {
        "-12.50": -12.5,
        "3": 3.0,
        **dict.fromkeys(["NaN", "1e3", "1d", "$5", "-"]),
    },
    values.boolean_sql: {
        "TRUE": True,
        "fAlse": False,
        **dict.fromkeys(["yes", "1", " true"]),
    },
    values.wall_time_sql: {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.5-04:00": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-02-29T23:59:59.123456Z": datetime(2024, 2, 29, 23, 59, 59, 123_456),
        **dict.fromkeys(
            [
                "2024-03-10",
                "2023-02-29T00:00:00",
                "2024-03-10T24:00:00",
                "2024-03-10T02:30:60",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-03-10 02:30:00",
                "2024-03-10T02:30:00.1234567",
                "0000-01-01T00:00:00",
            ]
        ),
    },
    values.utc_millisecond_sql: {
        "2024-11-03T05:30:00.250Z": datetime(2024, 11, 3, 5, 30, 0, 250_000, UTC),
        **dict.fromkeys(
            [
                "2024-11-03T05:30:00Z",
                "2024-11-03T05:30:00.250",
                "2024-11-31T05:30:00.250Z",
            ]
        ),
    },
    values.us_date_sql: {
        "02/29/2024": date(2024, 2, 29),
        **dict.fromkeys(["2/9/2024", "29/02/2024", "02/29/2023"]),
    },
    values.has_date_prefix_sql: {
        "2024-2-9": True,
        "2024-02-09 x": True,
        "2024-2-9 x": False,
        "2024-13-01": False,
        None: False,
    },
}


@pytest.mark.parametrize("reader", PARSE_CASES)
def test_parsers_accept_only_strict_formats(spark, reader):
    input_df = create_df(
        spark, "text string", [(text,) for text in PARSE_CASES[reader]]
    )
    assert_rows_equal(
        input_df.selectExpr("text", reader("text")), list(PARSE_CASES[reader].items())
    )


def test_parse_cell_rejects_unsupported_type():
    with pytest.raises(ValueError, match="binary"):
        values.parse_cell_sql("text", "binary")


def test_clean_text_removes_control_characters_and_converts_empty_to_null(spark):
    input_df = create_df(spark, "text string", [("a\tb\r\nc\x00",), ("\r\n",), ("  ",)])
    assert_rows_equal(
        input_df.selectExpr(clean_text_sql("text", CONTROL_CHARACTERS)),
        [("abc",), (None,), ("  ",)],
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\u0041", "${spark.app.name}", "%_\x00\n😀"]
)
def test_literals_round_trip_through_sql_parser(spark, text):
    assert spark.range(1).selectExpr(literal_sql(text)).first()[0] == text


@pytest.mark.parametrize(
    "rule, label, name",
    [
        (REPORT_LABEL, "PO / Bill Costs", "po_by_bill_costs"),
        (REPORT_LABEL, "Gross Margin %", "gross_margin_pct"),
        (REPORT_LABEL, " A - B #", "_a__b_#"),
        (CSV_HEADER, "\t Pay Rate (Hourly) \r", "pay_rate_hourly"),
        (DOTS_TO_UNDERSCORES, " primaryVendor.id ", "primaryVendor_id"),
        (TRIMMED, " Employee Id  ", "Employee Id "),
        (TRIMMED_LOWER, " ÉTAT ", "état"),
    ],
)
def test_naming_rules_match_in_python_and_sql(spark, rule, label, name):
    assert rule(label) == name
    assert_rows_equal(
        create_df(spark, "label string", [(label,)]).selectExpr(rule.sql("label")),
        [(name,)],
    )
