"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id``, keeping the ``embedding`` that sorts last.

    An embedding with a null or non-finite component is treated as null.
    """
    is_finite = expr("forall(embedding, x -> abs(x) < double('inf'))")
    grouped = vectors.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.max(when(is_finite, col("embedding"))).alias("embedding"))


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype, min_width: int = 0
) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list and at least ``min_width`` columns."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        column
    ).to_numpy()
    return matrix
