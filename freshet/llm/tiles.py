"""Pairwise comparison of rows within a hash bucket, in tiles of bounded size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, greatest, least


def compare_in_tiles(
    df: DataFrame,
    bucket_keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare`` once per pair of parts within each bucket and return the combined results.

    Each row belongs to one ``part`` of its bucket and is compared with the parts numbered below ``partners``.
    When a part is compared with itself, the same object is passed as both arguments. Regardless of bucket
    size, a task holds only two parts at a time, and candidate pairs are never materialized as rows.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        *_, first_part, second_part = key
        if first_part == second_part:
            return compare(tile, tile)
        in_first_part = pc.equal(tile["part"], first_part)
        return compare(
            tile.filter(in_first_part), tile.filter(pc.invert(in_first_part))
        )

    replicated = df.withColumn("partner", explode(expr("sequence(0, partners - 1)")))
    tiles = replicated.withColumns(
        {
            "first_part": least("part", "partner"),
            "second_part": greatest("part", "partner"),
        }
    )
    grouped = tiles.drop("partner", "partners").groupBy(
        *bucket_keys, "first_part", "second_part"
    )
    return grouped.applyInArrow(compare_tile, schema)
