"""Clean, cast and load the price book materials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freshet.functions.names import DOTS_TO_UNDERSCORES
from freshet.functions.text import literal_sql, name_sql
from freshet.functions.values import has_date_prefix_sql, timestamp_to_second_sql
from freshet.operators.columns import (
    fill_missing_ids,
    rename_columns,
    sanitize_for_load,
    sort_columns,
    strip_control_characters,
)
from freshet.operators.inference import (
    convert_time_columns,
    find_time_columns,
    unreadable_times,
)
from freshet.operators.merge import KeyMatch, Merge
from freshet.operators.nested import flatten_structs
from freshet.operators.typed_times import parse_free_text_times
from freshet.sinks.loads import bulk_load, merge_batch
from freshet.sinks.store import Transaction, Store
from freshet.sources.tables import read_table

VENDOR_IDS = ("primary_vendor_id", "primary_vendor_vendor_id")
# Only these columns are converted, because codes can look like dates and ``last_counted`` is free text.
TIME_COLUMNS = ("created_on", "modified_on", "retired_on")


def price_book_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten and clean the raw materials, cast their vendor ids and timestamps, and upsert them by id.

    Unparseable timestamps become null in the price book and are recorded in the ``unreadable_times`` table.
    """
    cleaned = (
        flatten_structs(read_table(spark, data_dir, "materials"), separator=".")
        .transform(rename_columns, DOTS_TO_UNDERSCORES)
        .transform(fill_missing_ids, VENDOR_IDS)
        .transform(strip_control_characters)
    )
    batch = sort_columns(sanitize_for_load(convert_time_columns(cleaned, TIME_COLUMNS)))

    def write_tables(txn: Transaction) -> DataFrame:
        txn.replace("unreadable_times", unreadable_times(cleaned, "id", TIME_COLUMNS))
        return merge_batch(txn, "price_book", batch, Merge([KeyMatch("id")]))

    return Store(spark, output_dir).update(write_tables)


def fill_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each material's vendor ids from nullable floats to integers, filling missing ids with 0."""
    vendors = flatten_structs(
        read_table(spark, data_dir, "materials").select("id", "primary_vendor")
    )
    return fill_missing_ids(vendors, VENDOR_IDS)


def infer_timestamp_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect string columns that contain ISO timestamps and return the parse result for each value."""
    materials = read_table(spark, data_dir, "materials")
    map_entries_sql = ", ".join(
        f"{literal_sql(name)}, {name_sql(name)}"
        for name in find_time_columns(materials)
    )
    cells = materials.selectExpr(
        "id",
        f"explode(CAST(map({map_entries_sql}) AS map<string, string>)) AS (column_name, text)",
    )
    return cells.selectExpr(
        "id",
        "column_name",
        f"{has_date_prefix_sql('text')} AS has_date_prefix",
        f"{timestamp_to_second_sql('text')} AS parsed",
    )


def validate_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and parse each material's manually entered ``last_counted`` timestamp."""
    materials = read_table(spark, data_dir, "materials").select("id", "last_counted")
    return parse_free_text_times(materials, "last_counted").drop("last_counted")


def bulk_table_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bulk load all materials, overwrite them with the active ones, append the rest and return the table.

    The final overwrite has no rows, so it is a no-op and does not truncate the table.
    """
    materials = read_table(spark, data_dir, "materials").select(
        "id", "code", "display_name", "description", "price", "active", "category_ids"
    )
    loads = [
        ("true", "replace"),
        ("active", "replace"),
        ("active IS NOT TRUE", "append"),
        ("false", "replace"),
    ]
    store = Store(spark, output_dir)
    for load_no, (condition, mode) in enumerate(loads, start=1):
        bulk_load(
            store,
            "materials",
            materials.filter(condition).withColumn("load_no", lit(load_no)),
            mode,
        )
    return store.read("materials")
