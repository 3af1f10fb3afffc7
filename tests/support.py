"""Helpers for building small test tables and comparing tables as multisets of rows."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.sources.tables import SCHEMAS


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are set to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, **tables) -> str:
    """Write all source tables as Parquet, empty unless given, and return the directory for use as ``data_dir``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def copy_tables_with_overrides(
    data_dir: str, output_dir: Path, **overrides: str
) -> str:
    """Copy the tables in ``data_dir`` to ``output_dir``, replacing each one in ``overrides`` with its query result."""
    output_dir.mkdir(parents=True)
    for name in SCHEMAS:
        pq.write_table(
            run_sql(data_dir, overrides.get(name, f"FROM {name}")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def to_row_multiset(table: DataFrame | pa.Table | list) -> Counter:
    """Count the occurrences of each normalized row in a table."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that two tables have the same rows, ignoring order but counting duplicates."""
    actual_counts = to_row_multiset(actual)
    expected_counts = to_row_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value
