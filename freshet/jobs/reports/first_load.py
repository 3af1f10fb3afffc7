"""Initial load with schema inference for reports that have no declared target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from freshet.functions.text import literal_sql
from freshet.operators.columns import (
    LOADED_AT,
    TENANT,
    select_columns,
    add_load_metadata,
)
from freshet.operators.inference import PRIMITIVE_TYPES, infer_types
from freshet.operators.keys import lookup_join
from freshet.operators.merge import KeyMatch, Merge
from freshet.plans.reports import PULL_KEY_COLUMNS, REQUEST_KEY_COLUMNS
from freshet.sinks.history import Feed
from freshet.sinks.pull_target import PullTarget
from freshet.sinks.store import Transaction, Store
from freshet.sources.envelopes import (
    COLUMN_NAMES_SQL,
    IS_FAILED_PAGE_SQL,
    validate_pages,
    parse_envelope_cells,
    parse_envelope_records,
)
from freshet.sources.grids import CellSpec
from freshet.sources.records import MARKS
from freshet.sources.tables import read_table
from freshet.workspace import new_scratch_path

REJECTED_CELLS_TABLE = "refused_cells"
# The load populates these columns, so source columns with the same names are ignored.
_RESERVED_COLUMNS = (*PULL_KEY_COLUMNS, "page_id", LOADED_AT, *MARKS, "")


def first_load_inferred_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec_name: str = "jobs_scheduled",
    key: Sequence[str] = ("job_id",),
    max_columns: int = 2_000,
) -> DataFrame:
    """Infer a new report's target schema from its first pull, load all its pulls and return the table.

    The inferred schema is persisted and never evolves. In later pulls, extra columns are dropped and
    missing ones are filled with nulls. A pull is rejected if a value doesn't match its column type;
    fractions are never rounded to integers. Invalid values are written to the ``refused_cells`` table
    in the ``layout`` store. Each pull upserts its tenant's rows by ``key``. The result is empty until
    a valid pull lands.
    """
    path = f"{output_dir or new_scratch_path(spark, 'reports')}/{spec_name}"
    pages = read_table(spark, data_dir, "report_pages").filter(
        col("spec_name") == spec_name
    )

    def get_or_infer_schema(txn: Transaction) -> list[CellSpec]:
        if "cells" not in txn.notes and (
            inferred_specs := infer_report_columns(
                get_first_valid_pull(pages, key), max_columns
            )
        ):
            txn.notes["cells"] = inferred_specs
        return [CellSpec(*spec) for spec in txn.notes.get("cells", [])]

    layout_store = Store(spark, f"{path}/layout")
    cell_specs = layout_store.update(get_or_infer_schema)
    columns = [spec.column for spec in cell_specs]
    if not cell_specs:
        return add_load_metadata(pages.filter("false"), col("pulled_at")).select(
            TENANT, LOADED_AT
        )

    def parse_pages(new_pages: DataFrame) -> DataFrame:
        return add_load_metadata(
            parse_envelope_records(new_pages, cell_specs), col("pulled_at")
        )

    target = PullTarget(
        spark,
        Feed(
            "page_id",
            parse_pages,
            Merge([KeyMatch(*key)], "pulled_at", TENANT, REQUEST_KEY_COLUMNS),
        ),
        path,
    )
    target.load(pages)
    if any(spec.data_type != "string" for spec in cell_specs):
        rejected_pages = lookup_join(
            pages,
            target.pulls().filter("outcome = 'broken'").select(*PULL_KEY_COLUMNS),
            PULL_KEY_COLUMNS,
            "semi",
        )
        validation_results = validate_pages(
            rejected_pages.dropDuplicates(["page_id"]),
            "spec_name",
            {spec_name: cell_specs},
        )
        layout_store.replace(
            REJECTED_CELLS_TABLE,
            validation_results.filter("cell_value IS NOT NULL").drop("is_failed"),
        )
    return select_columns(target.rows(), [*columns, TENANT, LOADED_AT])


def get_first_valid_pull(pages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the pages of the earliest pull that has records, all ``key`` columns and no failed pages."""
    has_key = f"array_size(array_except(array({', '.join(map(literal_sql, key))}), {COLUMN_NAMES_SQL})) = 0"
    is_valid = expr(
        f"NOT any({IS_FAILED_PAGE_SQL}) AND any(array_size(data) > 0 AND {has_key}) AS usable"
    )
    first_pull = (
        pages.groupBy(*PULL_KEY_COLUMNS)
        .agg(is_valid)
        .filter("usable")
        .orderBy("pulled_at", *PULL_KEY_COLUMNS)
        .limit(1)
    )
    return pages.join(first_pull, list(PULL_KEY_COLUMNS), "semi")


def infer_report_columns(pages: DataFrame, max_columns: int) -> list[CellSpec]:
    """Return the report's column specs in header order, inferring each type from all of the column's values."""
    types = infer_types(
        parse_envelope_cells(pages),
        ["column_name"],
        [*PRIMITIVE_TYPES, "timestamp_ntz"],
    )
    headers = pages.selectExpr(
        f"posexplode({COLUMN_NAMES_SQL}) AS (position, column_name)"
    )
    positions = (
        headers.filter(~col("column_name").isin(*_RESERVED_COLUMNS))
        .groupBy("column_name")
        .min("position")
    )
    columns = (
        lookup_join(positions, types, ["column_name"])
        .orderBy("min(position)", "column_name")
        .take(max_columns + 1)
    )
    if len(columns) > max_columns:
        raise ValueError(f"A report may have at most {max_columns} columns.")
    type_overrides = {None: "string", "bigint": "exact bigint"}
    return [
        CellSpec(
            row.column_name,
            type_overrides.get(row.inferred_type, row.inferred_type),
            row.column_name,
        )
        for row in columns
    ]
