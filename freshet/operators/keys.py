"""Skew-tolerant deduplication and lookup joins by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from freshet.functions.text import name_sql
from freshet.workspace import materialize


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the highest row by ``order`` for each key, with nulls ranked lowest, plus any ``aggregates``.

    This is an aggregation, so every task reduces a key to one row before the shuffle.
    """
    value_columns = [name_sql(name) for name in df.columns if name not in keys]
    top_row = max_by(struct(*value_columns), struct(*order)).alias("_picked")
    return (
        df.groupBy(*keys)
        .agg(top_row, *aggregates)
        .select("*", "_picked.*")
        .drop("_picked")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one or a few rows per key.

    The join is null-safe; filter null keys out of ``lookup_df`` if they must not match. ``where`` is
    an additional join condition over both sides, which must share no column names except the keys.

    Spark broadcasts ``lookup_df`` if it measures it as small. Otherwise adaptive query execution
    splits the skewed keys of ``df`` across tasks, but only when both sides come directly from a
    shuffle. A plain equi-join would reuse the shuffle of an aggregated ``lookup_df`` and skip the
    split; null-safe equality partitions by different expressions and so always allows it.
    """
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    key_conditions = [f"{name_sql(key)} <=> {alias}" for key, alias in aliases.items()]
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_latest_batches(
    batches: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return, for each key, all rows tied for the greatest values of the ``order`` columns."""
    latest = batches.groupBy(*keys).agg(F.max(struct(*order)).alias("_latest"))
    return lookup_join(
        batches, materialize(latest.select(*keys, "_latest.*")), [*keys, *order], "semi"
    )
