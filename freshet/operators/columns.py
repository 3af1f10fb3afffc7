"""Transformations that prepare a batch for loading: renaming, load metadata, filtering and value cleaning."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from freshet.functions.text import (
    CONTROL_CHARACTERS,
    LINE_FEED,
    clean_text_sql,
    name_sql,
)

TENANT = "tenant_id"
LOADED_AT = "_etl_update_datetime_utc"


def rename_columns(rows: DataFrame, rule: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``rule``, raising ``ValueError`` if the new names collide."""
    new_names = [rule(name) for name in rows.columns]
    collisions = sorted(name for name, count in Counter(new_names).items() if count > 1)
    if collisions:
        raise ValueError(f"Several columns would be named {collisions}.")
    return rows.toDF(*new_names)


def prefix_columns(rows: DataFrame, prefix: str, columns: Collection[str]) -> DataFrame:
    """Add ``prefix`` to the names of the given ``columns``, ignoring any that are missing."""
    return rename_columns(rows, lambda name: prefix + name if name in columns else name)


def select_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, which may contain dots."""
    return rows.selectExpr(*map(name_sql, columns))


def sort_columns(rows: DataFrame) -> DataFrame:
    """Sort columns by name, with uppercase before lowercase."""
    return select_columns(rows, sorted(rows.columns))


def add_constants(rows: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add each constant as a string literal column, replacing any column of the same name."""
    return rows.withColumns(
        {name: lit(value).cast("string") for name, value in constants.items()}
    )


def add_load_metadata(
    rows: DataFrame, loaded_at: Column, tenant: str | None = None
) -> DataFrame:
    """Add the load timestamp column and, if ``tenant`` is given, the tenant id column."""
    metadata_columns = {LOADED_AT: loaded_at} | (
        {} if tenant is None else {TENANT: lit(tenant)}
    )
    return rows.withColumns(metadata_columns)


def filter_rows(rows: DataFrame, conditions: Iterable[str | Column]) -> DataFrame:
    """Keep the rows that satisfy every condition, or all rows if there are no conditions."""
    return reduce(lambda df, condition: df.filter(condition), conditions, rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_missing_ids(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast the given float ``columns``, where present, to bigint ids, truncating toward zero.

    Null and NaN become 0, and values that overflow 64 bits become null.
    """

    def build_id_sql(column_sql: str, field: StructField) -> str:
        if field.name not in columns:
            return column_sql
        return (
            f"CASE WHEN {column_sql} IS NULL OR isnan({column_sql}) THEN 0 "
            f"WHEN {column_sql} < power(2, 63) THEN try_cast({column_sql} AS bigint) END"
        )

    return rewrite_columns(rows, build_id_sql)


def strip_control_characters(rows: DataFrame) -> DataFrame:
    """Remove NUL, tab, LF and CR from every string column, then convert empty strings to null."""

    def build_strip_sql(column_sql: str, field: StructField) -> str:
        return (
            clean_text_sql(column_sql, CONTROL_CHARACTERS)
            if field.dataType == StringType()
            else column_sql
        )

    return rewrite_columns(rows, build_strip_sql)


def sanitize_for_load(rows: DataFrame) -> DataFrame:
    """Sanitize values for loading into a flat table.

    Removes line feeds from strings, converts empty strings and NaN to null, and serializes nested values as JSON.
    """

    def build_sanitize_sql(column_sql: str, field: StructField) -> str:
        match field.dataType:
            case StringType():
                return clean_text_sql(column_sql, LINE_FEED)
            case DoubleType() | FloatType():
                return f"IF(isnan({column_sql}), NULL, {column_sql})"
            case ArrayType() | MapType() | StructType():
                return f"to_json({column_sql}, map('ignoreNullFields', 'true'))"
        return column_sql

    return rewrite_columns(rows, build_sanitize_sql)


def rewrite_columns(
    rows: DataFrame, build_sql: Callable[[str, StructField], str]
) -> DataFrame:
    """Replace each column with the SQL expression returned by ``build_sql(quoted_name, field)``."""
    expressions = [build_sql(name_sql(field.name), field) for field in rows.schema]
    return rows.selectExpr(*expressions).toDF(*rows.columns)
