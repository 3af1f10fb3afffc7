"""Parse report envelopes: pages with column labels in ``fields`` and positional records in ``data``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.names import REPORT_LABEL
from freshet.functions.text import CONTROL_CHARACTERS, literal_sql, name_sql
from freshet.sources.grids import (
    LINES,
    NAMES,
    CellSpec,
    validate_grids,
    unpivot_grids,
    parse_grid_records,
    column_index_sql,
)
from freshet.sources.records import FAULT, FaultCode
from freshet.sources.tables import SCHEMAS

COLUMN_NAMES_SQL = f"transform(fields.label, label -> {REPORT_LABEL.sql('label')})"
IS_FAILED_PAGE_SQL = "(fields IS NULL OR data IS NULL)"


def read_envelope_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON files with one page per line. A malformed line fails the job."""
    return spark.read.json(folder, schema=SCHEMAS["report_pages"], mode="FAILFAST")


def parse_envelope_records(
    pages_df: DataFrame, cell_specs: Sequence[CellSpec]
) -> DataFrame:
    """Parse report pages into cleaned, typed records in the ``sources.records`` format."""
    return parse_grid_records(_pages_to_grids(pages_df), cell_specs, CONTROL_CHARACTERS)


def extract_raw_envelope_records(
    pages_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per record with the raw values of ``columns``. A failed page fails the job."""
    records_sql = f"IF({IS_FAILED_PAGE_SQL}, raise_error('A page of the report could not be fetched.'), data)"
    indexes_sql = ", ".join(column_index_sql(literal_sql(name)) for name in columns)
    value_exprs = [
        f"get(_record, _positions[{i}]) AS {name_sql(name)}"
        for i, name in enumerate(columns)
    ]
    return (
        pages_df.selectExpr("*", f"{COLUMN_NAMES_SQL} AS {NAMES}")
        .selectExpr("*", f"array({indexes_sql}) AS _positions")
        .selectExpr("*", f"explode({records_sql}) AS _record")
        .selectExpr(*_get_passthrough_columns(pages_df), *value_exprs)
    )


def parse_envelope_cells(pages_df: DataFrame) -> DataFrame:
    """Unpivot report pages into one row per cleaned, non-null cell, with its column name and string value."""
    return unpivot_grids(_pages_to_grids(pages_df), CONTROL_CHARACTERS).filter(
        "cell_value IS NOT NULL"
    )


def validate_pages(
    pages_df: DataFrame, layout_column: str, layouts: Mapping[str, Sequence[CellSpec]]
) -> DataFrame:
    """Find failed pages and invalid cells across multiple reports. See ``validate_grids`` for the output format."""
    return validate_grids(
        _pages_to_grids(pages_df), layout_column, layouts, CONTROL_CHARACTERS
    )


def _get_passthrough_columns(pages_df: DataFrame) -> list[str]:
    return [name for name in pages_df.columns if name not in ("fields", "data")]


def _pages_to_grids(pages_df: DataFrame) -> DataFrame:
    return pages_df.selectExpr(
        *_get_passthrough_columns(pages_df),
        f"{COLUMN_NAMES_SQL} AS {NAMES}",
        f"data AS {LINES}",
        f"IF({IS_FAILED_PAGE_SQL}, {FaultCode.UNPARSABLE}, {FaultCode.NONE}) AS {FAULT}",
    )
