"""Validation and parsing of user-entered timestamps in common formats."""

import re

from pyspark.sql import DataFrame

from freshet.functions.text import literal_sql, name_sql

# The accepted formats, in strptime notation and in the order they are tried.
FORMATS = (
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %I:%M:%S %p",
    "%d/%m/%Y %H:%M",
    "%m/%d/%Y %I:%M %p",
    "%d-%b-%Y %H:%M:%S",
    "%Y/%m/%d %H:%M",
    "%d %b %Y %I:%M:%S %p",
    "%b %d, %Y %H:%M:%S",
    "%d-%m-%Y %I:%M %p",
    "%m-%d-%Y %H:%M",
    "%Y.%m.%d %H:%M:%S",
    "%d.%m.%Y %I:%M:%S %p",
)
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_DIRECTIVE_PATTERNS = {
    "Y": r"(?!0000)\d{4}",
    "m": r"\d\d?",
    "b": "|".join(_MONTHS),
    "d": r"\d\d?",
    "H": r"[01]?\d|2[0-3]",
    "I": r"0?[1-9]|1[0-2]",
    "p": "am|pm",
    "M": r"[0-5]?\d",
    "S": r"[0-5]?\d",
    "f": r"\d{1,6}",
}


def parse_free_text_times(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column``, adding ``is_valid``, the matching ``format_no`` and the ``parsed`` ``timestamp_ntz``.

    The formats are mutually exclusive, so the matching one is normalized to a common list of parts,
    from which a single timestamp is built. Matching is case-insensitive; whitespace is not trimmed.
    """
    text_sql = name_sql(column)
    branches = " ".join(
        _format_branch_sql(text_sql, format_no, time_format)
        for format_no, time_format in enumerate(FORMATS, start=1)
    )
    parts = {
        directive: f"_parts[{index}]"
        for index, directive in enumerate(_DIRECTIVE_PATTERNS, start=1)
    }
    int_parts = {
        directive: f"int('0' || {value})" for directive, value in parts.items()
    }
    month = (
        f"{int_parts['m']} + find_in_set(lower({parts['b']}), '{','.join(_MONTHS)}')"
    )
    hour = f"{int_parts['H']} + {int_parts['I']} % 12 + IF(lower({parts['p']}) = 'pm', 12, 0)"
    second = f"CAST(concat('0', {parts['S']}, '.', {parts['f']}) AS decimal(8, 6))"
    timestamp_sql = f"try_make_timestamp_ntz({int_parts['Y']}, {month}, {int_parts['d']}, {hour}, {int_parts['M']}, {second})"
    return (
        df.selectExpr("*", f"split(CASE {branches} END, ';') AS _parts")
        .selectExpr("*", f"{timestamp_sql} AS parsed")
        .selectExpr(
            "* EXCEPT (_parts, parsed)",
            "parsed IS NOT NULL AS is_valid",
            "IF(parsed IS NULL, NULL, int(_parts[0])) AS format_no",
            "parsed",
        )
    )


def _format_branch_sql(text_sql: str, format_no: int, time_format: str) -> str:
    """Build a CASE branch that rewrites matching text to its format number and parts, leaving missing parts empty."""
    regex = re.sub(
        r"%(\w)",
        lambda match: f"(?<{match[1]}>{_DIRECTIVE_PATTERNS[match[1]]})",
        re.escape(time_format),
    )
    pattern = rf"r'(?i)^{regex}\z'"
    group_refs = [
        f"${{{directive}}}" if f"%{directive}" in time_format else ""
        for directive in _DIRECTIVE_PATTERNS
    ]
    replacement = literal_sql(";".join([str(format_no), *group_refs]))
    return f"WHEN {text_sql} RLIKE {pattern} THEN regexp_replace({text_sql}, {pattern}, {replacement})"
