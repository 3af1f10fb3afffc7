"""Flattening of nested documents into rows and columns."""

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode
from pyspark.sql.types import DataType, StructType

from freshet.functions.text import name_sql


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and type of every non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            for path, data_type in iter_leaf_fields(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


def flatten_structs(
    df: DataFrame, separator: str = "_", drop: Collection[str] = ()
) -> DataFrame:
    """Flatten struct fields into top-level columns named by their paths. Arrays are left intact.

    Fields named in ``drop`` are excluded at any struct depth, along with their nested fields.
    """
    paths = [
        path for path, _ in iter_leaf_fields(df.schema) if set(path).isdisjoint(drop)
    ]
    names = [separator.join(path) for path in paths]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Flattening with {separator!r} gives two columns one name: {names}."
        )
    return df.selectExpr(*[name_sql(*path) for path in paths]).toDF(*names)


def explode_with_meta(
    df: DataFrame, record_path: Sequence[str], meta: Sequence[str] = ()
) -> DataFrame:
    """Return one flat row per child record, including the ``meta`` fields of its parent row.

    ``record_path`` names an array of structs, followed by the array nested in it at each level.
    Null or empty arrays produce no rows. ``meta`` holds dotted paths, whose dots become ``_`` in the output.
    """
    meta_columns = [path.replace(".", "_") for path in meta]
    children = df.select(*meta, explode(record_path[0])).toDF(*meta_columns, "_child")
    for name in record_path[1:]:
        children = children.select(
            *meta_columns, explode(col("_child")[name]).alias("_child")
        )
    return flatten_structs(children.select(*meta_columns, "_child.*"))


def get_max_array_length(df: DataFrame, column: str) -> int:
    """Return the length of the longest array in ``column``, or 0 if there is none."""
    return df.agg(F.max(array_size(column))).first()[0] or 0


def expand_array_to_columns(
    df: DataFrame, column: str, field: str, name_template: str, width: int | None = None
) -> DataFrame:
    """Add one column per array position, holding that element's ``field``, or null if it is missing.

    ``name_template`` is a format string such as ``manager_{}_id``, numbered from 1. Elements past
    ``width`` are ignored; it defaults to the length of the longest array.
    """
    width = get_max_array_length(df, column) if width is None else width
    element_exprs = [
        f"get({column}, {index}).{field} AS {name_sql(name_template.format(index + 1))}"
        for index in range(width)
    ]
    return df.selectExpr("*", *element_exprs)
