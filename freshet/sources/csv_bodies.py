"""Parse complete CSV documents stored in a ``body`` column, each with its own header.

``from_csv`` parses a single line with a known schema, and the file reader uses one header for all
files, so neither handles bodies with varying column order and line breaks in quoted fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.names import CSV_HEADER
from freshet.functions.text import LINE_FEED, literal_sql
from freshet.sources.grids import (
    LINES,
    NAMES,
    CellSpec,
    unpivot_grids,
    parse_grid_records,
)
from freshet.sources.records import FAULT, FaultCode

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_UP_TO_FIELD_END_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++'
_BLANK_LINES_PATTERN = r"(?:[^\S\n]*+\n)*+"
_REST_OF_BODY_PATTERN = "(?s:.++)"


def parse_csv_grids(bodies_df: DataFrame, skip_initial_space: bool) -> DataFrame:
    """Split CSV bodies into header names and lines of fields, in the ``sources.grids`` format.

    If ``skip_initial_space`` is set, leading spaces in fields are dropped. A body is unparsable, with null
    names and lines, if it is null, has an unclosed quote or has a line with more fields than its header.
    """
    padding_pattern = " *+" if skip_initial_space else ""
    field_pattern = (
        f'{padding_pattern}(?:{_QUOTED_FIELD_PATTERN}|(?!")){_UP_TO_FIELD_END_PATTERN}'
    )
    valid_line_pattern = rf"{padding_pattern}({_UNQUOTED_LINE_PATTERN}|{field_pattern}(?:,{field_pattern})*+)\r?\n"
    # If no valid line matches, a quote is unclosed. The fallback consumes the rest of the body and yields an empty line.
    line_pattern = (
        rf"\G{_BLANK_LINES_PATTERN}(?:{valid_line_pattern}|{_REST_OF_BODY_PATTERN})"
    )
    lines_df = bodies_df.selectExpr(
        "* EXCEPT (body)",
        f"regexp_extract_all(concat(body, chr(10)), r'{line_pattern}') AS _text",
    )
    fields_df = lines_df.selectExpr(
        "* EXCEPT (_text)",
        f"IF(array_contains(_text, ''), NULL, transform(_text, line -> {_split_fields_sql('line', padding_pattern)})) AS _table",
    )
    validated_df = fields_df.selectExpr(
        "*",
        "coalesce(forall(_table, line -> size(line) <= size(_table[0])), false) AS _parsed",
    )
    header_sql = "coalesce(get(_table, 0), array())"
    return validated_df.selectExpr(
        "* EXCEPT (_table, _parsed)",
        f"IF(_parsed, transform({header_sql}, title -> {CSV_HEADER.sql('title')}), NULL) AS {NAMES}",
        f"IF(_parsed, slice(_table, 2, size(_table)), NULL) AS {LINES}",
        f"IF(_parsed, {FaultCode.NONE}, {FaultCode.UNPARSABLE}) AS {FAULT}",
    )


def parse_csv_records(
    bodies_df: DataFrame, cell_specs: Sequence[CellSpec], skip_initial_space: bool
) -> DataFrame:
    """Parse CSV bodies into typed records in the ``sources.records`` format. Every column in ``cell_specs`` is required."""
    required_names_sql = ", ".join(literal_sql(spec.source) for spec in cell_specs)
    has_missing_columns_sql = (
        f"array_size(array_except(array({required_names_sql}), {NAMES})) > 0"
    )
    grids_df = parse_csv_grids(bodies_df, skip_initial_space).withColumn(
        FAULT,
        expr(f"IF({has_missing_columns_sql}, {FaultCode.MISSING_COLUMN}, {FAULT})"),
    )
    return parse_grid_records(grids_df, cell_specs, LINE_FEED)


def parse_csv_cells(bodies_df: DataFrame, skip_initial_space: bool) -> DataFrame:
    """Unpivot parsable CSV bodies into one row per cell, with its column name and string value."""
    return unpivot_grids(parse_csv_grids(bodies_df, skip_initial_space), LINE_FEED)


def _split_fields_sql(line_sql: str, padding_pattern: str) -> str:
    """Build SQL that splits a well-formed line into fields and unquotes any quoted ones."""
    fields_sql = rf"regexp_extract_all(concat({line_sql}, ','), r'\G{padding_pattern}((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),')"
    quoted_text_sql = r"""regexp_extract(field, r'^"((?:[^"]++|"")*+)"')"""
    trailing_text_sql = f"regexp_replace(field, r'^{_QUOTED_FIELD_PATTERN}', '')"
    unquoted_sql = f"""IF(startswith(field, '"'), concat(replace({quoted_text_sql}, '""', '"'), {trailing_text_sql}), field)"""
    return f"""IF(contains({line_sql}, '"'), transform({fields_sql}, field -> {unquoted_sql}), {fields_sql})"""
