"""Publish stored tables as catalog views, so that other jobs and plain SQL can query them."""

from collections.abc import Sequence

from freshet.functions.text import name_sql
from freshet.sinks.store import Store


def publish_view(
    store: Store,
    table: str,
    database: str,
    view_name: str,
    columns: Sequence[str] | None = None,
) -> None:
    """Create or replace a view of the latest revision of ``table`` in an existing ``database``. No data is copied.

    The view is replaced atomically, so readers never see a partial load.
    """
    revision = store.latest()
    schema, source_clause, file_columns = revision.schema(table), "WHERE false", []
    if folders := revision.folders(table):
        location = store.folder.path(f"data/{{{','.join(folders)}}}")
        source_clause, file_columns = (
            f"FROM parquet.{name_sql(location)}",
            store.spark.read.parquet(location).columns,
        )
    select_exprs = [
        (
            name_sql(column)
            if column in file_columns
            else f"NULL::{schema[column].dataType.simpleString()} {name_sql(column)}"
        )
        for column in columns or schema.names
    ]
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {name_sql(database, view_name)} AS SELECT {', '.join(select_exprs)} {source_clause}"
    )
