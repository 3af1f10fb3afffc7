"""Column type inference based on all values of a column, without sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.text import name_sql
from freshet.functions.values import (
    BOOLEAN_PATTERN,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    has_date_prefix_sql,
    iso_date_sql,
    matches_sql,
    wall_time_sql,
    timestamp_to_second_sql,
)
from freshet.operators.columns import rewrite_columns

_TYPE_CHECKS = {
    "bigint": matches_sql("cell_value", INTEGER_PATTERN),
    "double": matches_sql("cell_value", NUMBER_PATTERN),
    "boolean": matches_sql("cell_value", BOOLEAN_PATTERN),
    "timestamp_ntz": f"{wall_time_sql('cell_value')} IS NOT NULL",
}
PRIMITIVE_TYPES = ("bigint", "double", "boolean")


def infer_types(
    cells: DataFrame,
    group_columns: Sequence[str],
    candidate_types: Sequence[str] = PRIMITIVE_TYPES,
) -> DataFrame:
    """Return the ``inferred_type`` and non-null count (``filled``) of each group of ``cell_value`` strings.

    The type is the first of ``candidate_types`` that fits every value. It falls back to string if
    none fits or the group has only nulls.
    """
    branches = [
        f"WHEN every(cell_value IS NULL OR {_TYPE_CHECKS[name]}) THEN '{name}'"
        for name in candidate_types
    ]
    type_sql = f"CASE WHEN count(cell_value) = 0 THEN 'string' {' '.join(branches)} ELSE 'string' END"
    return cells.groupBy(*group_columns).agg(
        expr(f"{type_sql} AS inferred_type"), expr("count(cell_value) AS filled")
    )


def find_time_columns(df: DataFrame) -> list[str]:
    """Return the string columns in which at least one value starts with a date, using a single scan."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    if not string_columns:
        return []
    date_flags = df.selectExpr(
        *[f"any({has_date_prefix_sql(name_sql(name))})" for name in string_columns]
    ).first()
    return [name for name, has_dates in zip(string_columns, date_flags) if has_dates]


def convert_time_columns(
    df: DataFrame, columns: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Convert string ``columns``, by default all that hold ISO times, to ``timestamp_ntz`` with second precision.

    Date-only values are read as midnight. Unparseable values become null or, if ``strict``, fail the job.
    """
    columns = find_time_columns(df) if columns is None else columns

    def convert_column(value_sql: str, field) -> str:
        if field.name not in columns:
            return value_sql
        error_sql = f"IF({value_sql} IS NULL, NULL, raise_error('Not an ISO time: ' || {value_sql}))"
        return (
            f"coalesce({_parse_timestamp_or_date_sql(value_sql)}, {error_sql})"
            if strict
            else _parse_timestamp_or_date_sql(value_sql)
        )

    return rewrite_columns(df, convert_column)


def unreadable_times(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the ``key``, ``column_name`` and ``text`` of each non-empty value ``convert_time_columns`` can't parse."""
    cells = df.unpivot(key, list(columns), "column_name", "text")
    return cells.filter(
        f"text != '' AND {_parse_timestamp_or_date_sql('text')} IS NULL"
    )


def _parse_timestamp_or_date_sql(text_sql: str) -> str:
    return f"coalesce({timestamp_to_second_sql(text_sql)}, CAST({iso_date_sql(text_sql)} AS timestamp_ntz))"
