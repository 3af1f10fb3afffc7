"""Helpers for extracting values from array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get


def first_element(array_col: Column | str) -> Column:
    """Return the first element, or null if the array is null or empty."""
    return get(array_col, 0)


def first_where(array_col: Column | str, field: str, value: object) -> Column:
    """Return the first struct in the array whose ``field`` equals ``value``, or null if none matches."""
    return first_element(F.filter(array_col, lambda item: item[field] == value))


def get_custom_field(custom_fields: Column | str, name: str) -> Column:
    """Return the value of the first name-value pair matching ``name``, or null if none matches."""
    return first_where(custom_fields, "name", name)["value"]
