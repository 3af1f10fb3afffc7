"""Strict parsers for values that feeds send as strings. Malformed input is parsed as null.

Spark's built-in casts are far more lenient (they accept padding, exponents or a bare year), which
would silently let corrupt values into a table.
"""

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d"
INTEGER_PATTERN = r"-?\d{1,18}"
NUMBER_PATTERN = r"-?\d+(\.\d+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"


def matches_sql(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regex ``pattern``."""
    return rf"({text} RLIKE r'^{pattern}\z')"


def _cast_if_matches_sql(text: str, pattern: str, data_type: str) -> str:
    return f"IF({matches_sql(text, pattern)}, try_cast({text} AS {data_type}), NULL)"


def double_sql(text: str) -> str:
    """Parse a double from digits with an optional minus sign and an optional fractional part."""
    return _cast_if_matches_sql(text, NUMBER_PATTERN, "double")


def bigint_sql(text: str) -> str:
    """Parse a number in the ``double_sql`` format as a bigint, rounding half to even. Overflow yields null."""
    # Rounding depends only on the first decimal digit and on whether any later digit is non-zero.
    shortened = rf"regexp_replace({text}, r'(\.\d)0*(\d?)\d*', '$1$2')"
    rounded = f"try_cast(bround(try_cast({shortened} AS decimal(22, 2))) AS bigint)"
    return (
        f"CASE WHEN {matches_sql(text, INTEGER_PATTERN)} THEN try_cast({text} AS bigint) "
        f"WHEN {matches_sql(text, NUMBER_PATTERN)} THEN {rounded} END"
    )


def exact_bigint_sql(text: str) -> str:
    """Parse a bigint like ``bigint_sql``, but return null if the value would need rounding."""
    is_integral = matches_sql(text, r"-?\d+(\.0+)?")
    return f"IF({is_integral}, {bigint_sql(text)}, NULL)"


def boolean_sql(text: str) -> str:
    """Parse ``true`` or ``false``, case-insensitively."""
    return _cast_if_matches_sql(text, BOOLEAN_PATTERN, "boolean")


def wall_time_sql(text: str) -> str:
    """Parse an ISO timestamp with up to six fractional digits. A trailing ``Z`` or offset is dropped, not applied."""
    pattern = rf"^({_TIMESTAMP_PATTERN}(?:\.\d{{1,6}})?)(?:Z|[+-]\d\d:\d\d)?\z"
    return f"try_cast(regexp_extract({text}, r'{pattern}') AS timestamp_ntz)"


def timestamp_to_second_sql(text: str) -> str:
    """Parse the ISO timestamp at the start of ``text`` to second precision, ignoring whatever follows."""
    return (
        f"try_cast(regexp_extract({text}, r'^({_TIMESTAMP_PATTERN})') AS timestamp_ntz)"
    )


def utc_millisecond_sql(text: str, data_type: str = "timestamp") -> str:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as an instant or, for ``timestamp_ntz``, as UTC wall-clock time."""
    return _cast_if_matches_sql(text, rf"{_TIMESTAMP_PATTERN}\.\d{{3}}Z", data_type)


def iso_date_sql(text: str) -> str:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches_sql(text, _DATE_PATTERN, "date")


def us_date_sql(text: str) -> str:
    """Parse a date in ``MM/dd/yyyy`` format."""
    iso_date = (
        f"concat_ws('-', substr({text}, 7), substr({text}, 1, 2), substr({text}, 4, 2))"
    )
    is_well_formed = matches_sql(text, r"\d\d/\d\d/(?!0000)\d{4}")
    return f"IF({is_well_formed}, try_cast({iso_date} AS date), NULL)"


def has_date_prefix_sql(text: str) -> str:
    """Check whether the first ten characters are exactly a valid year-month-day date. Null yields false."""
    parsed_date = _cast_if_matches_sql(
        f"left({text}, 10)", r"(?!0000)\d{4}-\d\d?-\d\d?", "date"
    )
    return f"({parsed_date} IS NOT NULL)"


_CELL_PARSERS = {
    "string": lambda text: f"nullif({text}, '')",
    "bigint": bigint_sql,
    "exact bigint": exact_bigint_sql,
    "double": double_sql,
    "boolean": boolean_sql,
    "date": us_date_sql,
    "timestamp_ntz": wall_time_sql,
}


def parse_cell_sql(text: str, data_type: str) -> str:
    """Parse a report or CSV cell as ``data_type``. Empty cells become null."""
    if data_type not in _CELL_PARSERS:
        raise ValueError(
            f"Cells can be read as {sorted(_CELL_PARSERS)}, not as {data_type}."
        )
    return _CELL_PARSERS[data_type](text)
