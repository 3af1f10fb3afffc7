"""String cleaning and SQL quoting helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

# Characters removed from report cells on load: NUL, tab, line feed and carriage return.
CONTROL_CHARACTERS = "\x00\t\n\r"
LINE_FEED = "\n"


def name_sql(*path: str) -> str:
    """Quote a column name or nested field path so that dots and spaces are treated literally."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def literal_sql(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    escaped = (
        f"\\u{ord(char):04x}" if char in "'\\$" or char < " " else char for char in text
    )
    return "'" + "".join(escaped) + "'"


def remove_chars_sql(text: str, characters: str) -> str:
    """Remove ``characters`` from ``text`` without substituting a space."""
    for character in characters:
        text = f"replace({text}, {literal_sql(character)})"
    return text


def clean_text_sql(text: str, characters: str) -> str:
    """Remove ``characters`` from ``text`` and convert an empty result to null."""
    return f"nullif({remove_chars_sql(text, characters)}, '')"


def object_name(entity_id: Column, extension: str) -> Column:
    """Build the object store name for an entity from its id and a file extension."""
    return concat(entity_id.cast("string"), lit(extension))


def object_url(base_url: str, name: Column) -> Column:
    """Build the URL that a stored object is served from, or null if ``name`` is null."""
    return concat(lit(base_url.rstrip("/") + "/"), name)
