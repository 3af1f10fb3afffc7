"""Load the reference SQL queries (DuckDB dialect) that define each job's expected output.

The SQL files live next to the jobs and specify the logic without regard to scalability. Tests
compare job output against them. A ``{{ name }}`` placeholder refers to the result of another query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a query called ``name`` exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Return the query in ``<name>.sql``, with its placeholders recursively expanded into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{load_sql(match[1])})", template
    )
