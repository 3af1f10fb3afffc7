"""The common record format that all readers produce from landed pages and responses.

A reader returns one row per record. A page with no records yields a placeholder row with ``IS_RECORD``
set to false, so that empty and failed pages are still counted. ``OPENS_PAGE`` is true for exactly
one row per page. ``FAULT`` holds the error code of the record or its page, and the most severe
fault in a pull applies to the entire pull.
"""

from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from freshet.operators.keys import lookup_join
from freshet.workspace import materialize

IS_RECORD, OPENS_PAGE, FAULT = MARKS = "_is_record", "_opens_page", "_fault"


class FaultCode(IntEnum):
    """Reasons for rejecting a pull, in increasing order of severity."""

    NONE = 0
    BAD_VALUE = 1
    MISSING_COLUMN = 2
    UNPARSABLE = 3


def add_record_metadata(df: DataFrame) -> DataFrame:
    """Add metadata columns that mark each row as a valid record on its own page."""
    return df.selectExpr(
        "*",
        f"true AS {IS_RECORD}",
        f"true AS {OPENS_PAGE}",
        f"{FaultCode.NONE} AS {FAULT}",
    )


def build_pull_aggregates() -> list[Column]:
    """Build aggregates that count a pull's ``pages`` and ``records`` and find its most severe ``fault``."""
    aggregate_exprs = [
        f"count_if({OPENS_PAGE}) AS pages",
        f"count_if({IS_RECORD}) AS records",
        f"max({FAULT}) AS fault",
    ]
    return [expr(expression) for expression in aggregate_exprs]


def filter_valid_pulls(records_df: DataFrame, pull_keys: Sequence[str]) -> DataFrame:
    """Return the records of pulls that have no faults. The input is materialized so that pages are parsed only once."""
    parsed_df = materialize(records_df)
    invalid_pulls_df = materialize(
        parsed_df.filter(f"{FAULT} > {FaultCode.NONE}").select(*pull_keys).distinct()
    )
    return lookup_join(
        parsed_df.filter(IS_RECORD), invalid_pulls_df, pull_keys, "anti"
    ).drop(*MARKS)
