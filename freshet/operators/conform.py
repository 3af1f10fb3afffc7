"""Cast a batch to the schema of its target table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from freshet.functions.text import name_sql
from freshet.functions.values import bigint_sql


def conform_to_schema(
    batch: DataFrame, target_schema: StructType, require_all: bool = False
) -> DataFrame:
    """Select and cast the columns of ``batch`` to match the order and types of ``target_schema``.

    Extra columns are dropped. Missing columns are filled with null, or raise ``ValueError`` if
    ``require_all`` is set. Fractional values are rounded half to even when the target type is
    integral. An invalid cast fails the job under Spark's ANSI mode.
    """
    source_types = {field.name: field.dataType for field in batch.schema}
    missing_columns = [name for name in target_schema.names if name not in source_types]
    if require_all and missing_columns:
        raise ValueError(f"The batch lacks the columns {missing_columns}.")
    casts = [
        f"CAST({_castable_sql(field, source_types.get(field.name))} AS {field.dataType.simpleString()})"
        for field in target_schema
    ]
    return batch.selectExpr(*casts).toDF(*target_schema.names)


def _castable_sql(target_field: StructField, source_type: DataType | None) -> str:
    if source_type is None:
        return "NULL"
    column_sql = name_sql(target_field.name)
    if isinstance(target_field.dataType, IntegralType):
        if isinstance(source_type, FractionalType):
            return f"bround({column_sql})"
        if isinstance(source_type, StringType):
            return f"coalesce({bigint_sql(column_sql)}, CAST({column_sql} AS bigint))"
    return column_sql
