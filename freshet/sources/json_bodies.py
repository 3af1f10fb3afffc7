"""Parse complete JSON documents stored in a ``body`` column, with records in nested arrays.

Every value must have the expected JSON type. ``from_json`` enforces this for numbers, booleans and arrays,
but coerces any value to a string and parses dates leniently, so those two types are validated afterwards.
"""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, StringType, StructType

from freshet.functions.text import LINE_FEED, clean_text_sql, literal_sql, name_sql
from freshet.functions.values import iso_date_sql
from freshet.operators.nested import iter_leaf_fields
from freshet.sources.records import FAULT, IS_RECORD, MARKS, OPENS_PAGE, FaultCode

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'refused')"
_READ_TYPE_OVERRIDES = {"string": "variant", "date": "string"}
# Randomized so that input documents can't spoof the key.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def parse_json_sql(body_sql: str, data_type: str) -> str:
    """Build SQL that parses ``body_sql`` as ``data_type``, yielding null unless it is exactly one JSON document of that type."""
    # The parser ignores trailing text after a document. To detect it, wrap the body as the first value
    # of an object: the body is exactly one document if the sentinel is parsed as the next key.
    wrapped_sql = f"""concat('{{"{_SENTINEL_FIELD}":{{"document":', {body_sql}, ',"{_SENTINEL_FIELD}":null}}}}')"""
    parsed_sql = f"from_json({wrapped_sql}, {literal_sql(f'{_SENTINEL_FIELD} map<string, {data_type}>, refused string')}, {_STRICT_JSON_OPTIONS})"
    is_valid_sql = f"parsed.refused IS NULL AND map_keys(parsed.{_SENTINEL_FIELD}) = array('document', '{_SENTINEL_FIELD}')"
    return f"get(filter(array({parsed_sql}), parsed -> {is_valid_sql}), 0).{_SENTINEL_FIELD}.document"


def parse_json_records(
    bodies_df: DataFrame, level_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Parse JSON bodies into flat, typed records in the ``sources.records`` format.

    ``level_schemas`` maps the name of each nested array, outermost first, to the fields to read
    from its elements. Each element of the innermost array becomes a record and inherits the fields
    of its parent elements. Only the top-level array is required.
    """
    typed_schema = _build_document_schema(
        level_schemas,
        lambda leaf: _READ_TYPE_OVERRIDES.get(leaf.simpleString(), leaf.simpleString()),
    )
    variant_schema = _build_document_schema(level_schemas, lambda _: "variant")
    root_field = name_sql(next(iter(level_schemas)))
    root_array_sql = (
        f"{parse_json_sql('body', f'struct<{root_field}: array<string>>')}.{root_field}"
    )
    # The few bodies that fail to parse are reparsed with variant values and reserialized, which normalizes 12.0
    # to 12. If the nested structure doesn't match either, a final parse distinguishes that from a syntax error.
    records_df = (
        bodies_df.selectExpr("*", f"{parse_json_sql('body', typed_schema)} AS _fitting")
        .selectExpr(
            "*",
            f"IF(_fitting IS NULL, {parse_json_sql('body', variant_schema)}, NULL) AS _loose",
        )
        .selectExpr(
            "* EXCEPT (body, _fitting, _loose)",
            f"coalesce(_fitting, {parse_json_sql('to_json(_loose)', typed_schema)}) AS _element",
            f"_fitting.{root_field} IS NOT NULL OR _loose.{root_field} IS NOT NULL OR {root_array_sql} IS NOT NULL AS _parses",
        )
        .selectExpr(
            "* EXCEPT (_parses)",
            f"true AS {IS_RECORD}",
            f"true AS {OPENS_PAGE}",
            f"IF(_parses, IF(_element IS NULL, {FaultCode.BAD_VALUE}, {FaultCode.NONE}), {FaultCode.UNPARSABLE}) AS {FAULT}",
        )
    )
    for array_name, schema in level_schemas.items():
        records_df = _explode_level(records_df, array_name, schema)
    return records_df.drop("_element")


def _build_document_schema(
    level_schemas: Mapping[str, StructType], map_leaf_type: Callable[[DataType], str]
) -> str:
    """Build the nested DDL type of a document, applying ``map_leaf_type`` to each leaf."""

    def format_fields(schema: StructType) -> list[str]:
        return [
            f"{name_sql(field.name)}: {format_type(field.dataType)}" for field in schema
        ]

    def format_type(data_type: DataType) -> str:
        return (
            f"struct<{', '.join(format_fields(data_type))}>"
            if isinstance(data_type, StructType)
            else map_leaf_type(data_type)
        )

    nested_fields = []
    for array_name, schema in reversed(list(level_schemas.items())):
        nested_fields = [
            f"{name_sql(array_name)}: array<struct<{', '.join(format_fields(schema) + nested_fields)}>>"
        ]
    return f"struct<{nested_fields[0]}>"


def _explode_level(df: DataFrame, array_name: str, schema: StructType) -> DataFrame:
    """Explode the ``array_name`` array of each element and add a column for each leaf field in ``schema``."""
    value_exprs, invalid_conditions = [], ["false"]
    for path, data_type in iter_leaf_fields(schema):
        value_sql = raw_sql = name_sql("_element", *path)
        if isinstance(data_type, StringType):
            value_sql = clean_text_sql(f"string({raw_sql})", LINE_FEED)
            invalid_conditions.append(
                f"schema_of_variant({raw_sql}) NOT IN ('STRING', 'VOID')"
            )
        elif isinstance(data_type, DateType):
            value_sql = iso_date_sql(raw_sql)
            invalid_conditions.append(f"{value_sql} IS NULL AND {raw_sql} IS NOT NULL")
        value_exprs.append(f"{value_sql} AS {name_sql('_'.join(path))}")
    exploded_df = df.selectExpr(
        "* EXCEPT (_element)",
        f"posexplode_outer({name_sql('_element', array_name)}) AS (_at, _child)",
    )
    return exploded_df.withColumnRenamed("_child", "_element").selectExpr(
        f"* EXCEPT (_at, {', '.join(MARKS)})",
        f"_at IS NOT NULL AS {IS_RECORD}",
        f"{OPENS_PAGE} AND coalesce(_at, 0) = 0 AS {OPENS_PAGE}",
        f"IF({' OR '.join(invalid_conditions)}, {FaultCode.BAD_VALUE}, {FAULT}) AS {FAULT}",
        *value_exprs,
    )
