"""Parse the file store listing: files and folders with their parents and free-form properties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freshet.functions.text import literal_sql, name_sql
from freshet.functions.values import utc_millisecond_sql

FOLDER_MIME_TYPE = "application/vnd.folder"


def flatten_listing(
    listing_df: DataFrame, property_keys: Sequence[str] = ("user_id", "source")
) -> DataFrame:
    """Flatten each listing row into typed columns, keeping the first parent and the given ``property_keys``.

    Items listed more than once are not deduplicated. Unparsable timestamps become null.
    """
    return listing_df.selectExpr(
        "id",
        "name",
        "mime_type",
        f"{utc_millisecond_sql('created_time')} AS created_at",
        f"{utc_millisecond_sql('modified_time')} AS modified_at",
        "get(parents, 0) AS parent_id",
        *[
            f"try_element_at(properties, {literal_sql(key)}) AS {name_sql('properties_' + key)}"
            for key in property_keys
        ],
        f"mime_type = '{FOLDER_MIME_TYPE}' AS is_folder",
    )
