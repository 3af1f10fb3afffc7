"""Grids: the shape that report pages and CSV bodies share once their syntax is dealt with.

A grid row has ``NAMES``, the column name of each position, ``LINES``, a list of lists of text
cells, and ``FAULT``. Its other columns are carried along. Each grid is resolved against its own
names, so any number of layouts can be read in one pass and none has to be known beforehand.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from freshet.functions.text import literal_sql, remove_chars_sql
from freshet.functions.values import parse_cell_sql
from freshet.sources.records import FAULT, MARKS, FaultCode

NAMES, LINES = "_names", "_lines"


class CellSpec(NamedTuple):
    """A typed column, and the name of the grid position that it is read from."""

    column: str
    data_type: str
    source: str


def parse_grid_records(
    grids: DataFrame, cells: Sequence[CellSpec], deleted: str
) -> DataFrame:
    """One row per line with the typed ``cells``, whose text first loses the ``deleted`` characters.

    Absent positions and cells are null, and of two positions with one name the first counts.
    """
    carried = _get_passthrough_columns(grids)
    positions = {
        f"_at{n}": column_index_sql(literal_sql(cell.source))
        for n, cell in enumerate(cells)
    }
    picked = f"array({', '.join(f'get(_line, {at})' for at in positions)})"
    texts = f"IF(_is_dirty, transform(_picked, text -> {remove_chars_sql('text', deleted)}), _picked)"
    values = {
        f"_value{n}": parse_cell_sql(f"_texts[{n}]", cell.data_type)
        for n, cell in enumerate(cells)
    }
    # Counting with a lambda also keeps this wide step out of whole-stage code generation, which
    # would make a single method of it that is too long for the JVM to compile.
    filled = "size(filter(_texts, text -> text != ''))"
    read = " + ".join(f"int({name} IS NOT NULL)" for name in values)
    fault = f"greatest({FAULT}, IF({read} < _filled, {FaultCode.BAD_VALUE}, {FaultCode.NONE}))"
    return (
        _explode_lines(grids.selectExpr("*", *_alias_expressions(positions)), deleted)
        .selectExpr("*", f"{picked} AS _picked")
        .selectExpr("*", f"{texts} AS _texts")
        .selectExpr("*", *_alias_expressions(values), f"{filled} AS _filled")
        .selectExpr(
            *carried,
            "_line_no IS NOT NULL",
            "coalesce(_line_no, 0) = 0",
            fault,
            *values,
        )
        .toDF(*carried, *MARKS, *[cell.column for cell in cells])
    )


def unpivot_grids(grids: DataFrame, deleted: str) -> DataFrame:
    """One row per line and column name, with ``row_no``, ``column_name`` and the text ``cell_value``.

    Values lose the ``deleted`` characters and are null if empty or absent. A grid without lines
    still lists its names, with a null ``row_no``.
    """
    first_of_name = f"transform({NAMES}, (name, at) -> IF(array_position({NAMES}, name) = at + 1, name, NULL))"
    return (
        _explode_lines(grids.selectExpr("*", f"{first_of_name} AS _firsts"), deleted)
        .selectExpr("*", "posexplode_outer(_firsts) AS (_at, column_name)")
        .filter("column_name IS NOT NULL")
        .selectExpr(
            "*",
            "_line_no + 1 AS row_no",
            f"{_clean_cell_sql('_at', deleted)} AS cell_value",
        )
        .select(*_get_passthrough_columns(grids), "row_no", "column_name", "cell_value")
    )


def validate_grids(
    grids: DataFrame,
    layout: str,
    layouts: Mapping[str, Sequence[CellSpec]],
    deleted: str,
) -> DataFrame:
    """Check grids of many layouts in one pass, each against the one that its column ``layout`` names.

    Every grid gives a row that tells whether it ``is_failed``. Rows with a ``cell_value`` are the
    cells that don't fit their ``target_type``, with their ``row_no`` and ``column_name``.
    """
    typed = [
        (name, *cell)
        for name, cells in layouts.items()
        for cell in cells
        if cell.data_type != "string"
    ]
    listed = ", ".join(f"({', '.join(map(literal_sql, entry))})" for entry in typed)
    columns = f"CAST(array({listed}) AS array<struct<layout: string, name: string, type: string, source: string>>)"
    # Mentioned only inside the lambda below, the names would be inlined and worked out for every cell.
    own = (
        f"IF({NAMES} IS NULL, NULL, filter({columns}, cell -> cell.layout = {layout}))"
    )
    located = f"transform({own}, cell -> (cell.name, cell.type, {column_index_sql('cell.source')} AS at))"
    types = sorted({data_type for _, _, data_type, _ in typed})
    misfits = " ".join(
        f"WHEN '{data_type}' THEN {parse_cell_sql('_text', data_type)} IS NULL"
        for data_type in types
    )
    # Rows are picked by exploding, as a filter would be pushed below the cleaning and repeat it.
    picked = f"""CASE
        WHEN _text IS NOT NULL AND CASE _cell.type {misfits} END THEN array(_text)
        WHEN coalesce(_cell_no, 0) + coalesce(_line_no, 0) = 0 THEN array(NULL)
    END"""
    return (
        _explode_lines(grids.selectExpr("*", f"{located} AS _cells"), deleted)
        .selectExpr("*", "posexplode_outer(_cells) AS (_cell_no, _cell)")
        .selectExpr("*", f"{_clean_cell_sql('_cell.at', deleted)} AS _text")
        .selectExpr(
            *_get_passthrough_columns(grids),
            f"{FAULT} > {FaultCode.NONE} AS is_failed",
            "_line_no + 1 AS row_no",
            "_cell.name AS column_name",
            "_cell.type AS target_type",
            f"explode({picked}) AS cell_value",
        )
    )


def column_index_sql(name: str) -> str:
    """The first position, from 0, that has the column name ``name``; -1 if none has."""
    return f"int(array_position({NAMES}, {name})) - 1"


def _explode_lines(grids: DataFrame, deleted: str) -> DataFrame:
    """Repeat each grid for every line, or once if it has none, and say whether the line needs cleaning.

    Few do, and one search of a whole line is cheaper than one of each cell.
    """
    is_dirty = " OR ".join(
        f"contains(_joined, {literal_sql(character)})" for character in deleted
    )
    lines = grids.selectExpr("*", f"posexplode_outer({LINES}) AS (_line_no, _line)")
    return lines.selectExpr("*", "concat_ws('', _line) AS _joined").selectExpr(
        "*", f"{is_dirty} AS _is_dirty"
    )


def _clean_cell_sql(position: str, deleted: str) -> str:
    text = f"get(_line, {position})"
    return f"nullif(IF(_is_dirty, {remove_chars_sql(text, deleted)}, {text}), '')"


def _get_passthrough_columns(grids: DataFrame) -> list[str]:
    return [name for name in grids.columns if name not in (NAMES, LINES, FAULT)]


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
