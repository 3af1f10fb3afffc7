"""Exact top-k maximum inner product search over vectors bucketed by norm (Teflioudi et al., 2015)."""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    format_string,
    lit,
    log,
    map_from_arrays,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from freshet.llm.vectors import to_matrix, deduplicate_vectors
from freshet.workspace import materialize, temporary_steps

# Maximum ratio between the largest and smallest norm in a bucket.
NORM_CLASS_RATIO = 1.1
# At or above this local cosine threshold, a query's few largest coordinates prune most of a bucket.
COORDINATE_PRUNING_THRESHOLD = 0.9
FOCUS_COORDINATES = 4

# Widen bounds by this tolerance so that rounding error never prunes a tie.
_TOLERANCE = 1e-9
_QUERIES_PER_MATMUL = 64


class _NormClass(NamedTuple):
    number: int
    longest: float
    vectors: int
    buckets: range


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Keep valid embeddings (see ``deduplicate_vectors``) and map each component ``x`` to ``floor(scale * x)``."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return deduplicate_vectors(vectors).dropna().withColumn("embedding", quantized)


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bucket_size: int = 16_384,
    block_size: int = 16_384,
) -> DataFrame:
    """Find the ``k`` vectors with the largest inner product for each query, excluding the query's own id.

    Both inputs must have unique ids and integer embeddings, as produced by ``quantize``, so scores are exact.

    Vectors are grouped by norm into buckets of up to roughly ``bucket_size``, and queries into blocks
    of roughly ``block_size``. A first pass over the largest-norm buckets gives each query a score
    threshold. The second pass searches only the remaining buckets whose norms can reach that threshold.
    Within a bucket, the threshold implies a minimum cosine similarity. Candidates are pruned by coordinate
    if that minimum is high and by norm otherwise, and inner products are computed for the rest.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, with fewer than ``k`` rows per query
    if there are too few vectors. Ties go to the smaller id. Zero vectors are included, and vectors with fewer
    dimensions are zero-padded. Raises an error if a norm is large enough for products to overflow 64 bits.
    """
    with temporary_steps(vectors.sparkSession) as persist_result:
        vectors = materialize(_add_norm_columns(vectors))
        queries = materialize(
            _add_norm_columns(queries).withColumnRenamed("vec_id", "query_id")
        )
        norm_classes = _build_norm_classes(vectors, bucket_size)
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        queries = queries.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks))
        )
        vectors = vectors.withColumn("bucket", _assign_bucket(norm_classes))

        def search_buckets(query_df: DataFrame, start: int, stop: int) -> DataFrame:
            """Search buckets from ``start`` up to each query's ``reach``, which must not exceed ``stop``."""
            replicated_queries = query_df.filter(col("reach") > start).withColumn(
                "bucket", _explode_range(start, col("reach"))
            )
            replicated_vectors = vectors.filter(
                col("bucket").between(start, stop - 1)
            ).withColumn("block", _explode_range(0, num_blocks))
            tiles = replicated_queries.groupBy("block", "bucket").cogroup(
                replicated_vectors.groupBy("block", "bucket")
            )
            schema = "query_id long, vec_id long, score long"
            return tiles.applyInArrow(
                lambda block, bucket: _search_tile(block, bucket, k), schema
            )

        num_seed_buckets = _count_buckets_for_vectors(
            norm_classes, max(k + 1, bucket_size // 2)
        )
        seed_queries = queries.withColumns(
            {"to_beat": lit(-math.inf), "reach": lit(num_seed_buckets)}
        )
        seed_matches = materialize(
            _keep_top_k(search_buckets(seed_queries, 0, num_seed_buckets), k)
        )

        thresholds = seed_matches.filter(col("rank") == k).selectExpr(
            "query_id", "double(score) AS to_beat"
        )
        bounded_queries = queries.join(thresholds, "query_id", "left").fillna(
            {"to_beat": -math.inf}
        )
        bounded_queries = materialize(
            bounded_queries.withColumn("reach", _count_candidate_buckets(norm_classes))
        )
        remaining_matches = search_buckets(
            bounded_queries,
            num_seed_buckets,
            bounded_queries.agg(F.max("reach")).first()[0] or 0,
        )
        return persist_result(
            _keep_top_k(seed_matches.drop("rank").unionByName(remaining_matches), k)
        )


def _add_norm_columns(vectors: DataFrame) -> DataFrame:
    norm = sqrt(expr("aggregate(embedding, 0d, (total, x) -> total + double(x) * x)"))
    overflow_error = raise_error(
        format_string("The products of vector %s may not fit into 64 bits.", "vec_id")
    )
    with_norms = vectors.select(
        col("vec_id").cast("long"), "embedding", norm.alias("length")
    )
    validated = with_norms.withColumn(
        "length", when(col("length") < 2**31, col("length")).otherwise(overflow_error)
    )
    return validated.withColumn(
        "class", coalesce(floor(log(NORM_CLASS_RATIO, "length")), lit(-1)).cast("int")
    )


def _build_norm_classes(vectors: DataFrame, bucket_size: int) -> list[_NormClass]:
    """Return the norm classes and their bucket ranges, largest norm first. Norms below 2 ** 31 give at most 227 classes."""
    norm_classes, start = [], 0
    for class_id, max_norm, count in sorted(
        vectors.groupBy("class").agg(F.max("length"), F.count("*")).collect()
    )[::-1]:
        norm_classes.append(
            _NormClass(
                class_id,
                max_norm,
                count,
                range(start, start + math.ceil(count / bucket_size)),
            )
        )
        start = norm_classes[-1].buckets.stop
    return norm_classes


def _assign_bucket(norm_classes: list[_NormClass]) -> Column:
    """Return each vector's bucket. Classes are hash-partitioned by id, since all vectors may have the same norm."""
    class_ids = lit([norm_class.number for norm_class in norm_classes]).cast(
        "array<int>"
    )
    bucket_ranges = lit(
        [
            [norm_class.buckets.start, len(norm_class.buckets)]
            for norm_class in norm_classes
        ]
    ).cast("array<array<long>>")
    bucket_range = map_from_arrays(class_ids, bucket_ranges)[col("class")]
    return bucket_range[0] + pmod(xxhash64("vec_id"), bucket_range[1])


def _count_buckets_for_vectors(norm_classes: list[_NormClass], num_vectors: int) -> int:
    """Count the leading buckets needed to cover roughly ``num_vectors`` vectors."""
    for norm_class in norm_classes:
        if norm_class.vectors >= num_vectors:
            return norm_class.buckets.start + math.ceil(
                num_vectors / norm_class.vectors * len(norm_class.buckets)
            )
        num_vectors -= norm_class.vectors
    return sum(len(norm_class.buckets) for norm_class in norm_classes)


def _count_candidate_buckets(norm_classes: list[_NormClass]) -> Column:
    """Count the leading buckets whose norms are large enough to reach a query's score threshold."""
    max_norms = lit(
        [norm_class.longest * (1 + _TOLERANCE) for norm_class in norm_classes]
    ).cast("array<double>")
    candidate_norms = F.filter(
        max_norms, lambda norm: norm * col("length") >= col("to_beat")
    )
    return lit([0, *(norm_class.buckets.stop for norm_class in norm_classes)])[
        size(candidate_norms)
    ]


def _explode_range(start: int, stop: int | Column) -> Column:
    return explode(sequence(lit(start).cast("long"), lit(stop).cast("long") - 1))


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` matches per query. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(query_block: pa.Table, bucket_table: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(query_block) and len(bucket_table):
        bucket = _Bucket(
            bucket_table, to_matrix(query_block["embedding"], np.int64).shape[1]
        )
        query_ids, query_norms, thresholds = (
            query_block[name].to_numpy() for name in ("query_id", "length", "to_beat")
        )
        queries = to_matrix(
            query_block["embedding"], np.float64, bucket.vectors.shape[1]
        )
        for rows, candidates in bucket.prune(queries, query_norms, thresholds):
            scores = bucket.products(queries[rows], query_norms[rows].max(), candidates)
            matches.append(
                _select_top_scores(
                    query_ids[rows], bucket.ids[candidates], scores, thresholds[rows], k
                )
            )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


class _Bucket:
    """Vectors of similar norm, sorted by descending norm."""

    def __init__(self, table: pa.Table, min_width: int):
        table = table.sort_by([("length", "descending")])
        self.ids = table["vec_id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        self.vectors = to_matrix(table["embedding"], np.float64, min_width)

    def prune(
        self, queries: np.ndarray, query_norms: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield row indices of ``queries`` with their candidates, skipping queries whose threshold is unreachable."""
        with np.errstate(divide="ignore", invalid="ignore"):
            min_norm = np.where(
                thresholds > 0, thresholds / query_norms * (1 - _TOLERANCE), 0
            )
            min_cosine = np.where(thresholds > 0, min_norm / self.lengths[0], 0)
        norm_pruning_rows = np.flatnonzero(min_cosine < COORDINATE_PRUNING_THRESHOLD)
        norm_pruning_rows = norm_pruning_rows[np.argsort(min_norm[norm_pruning_rows])]
        for start in range(0, len(norm_pruning_rows), _QUERIES_PER_MATMUL):
            rows = norm_pruning_rows[start : start + _QUERIES_PER_MATMUL]
            yield rows, slice(np.count_nonzero(self.lengths >= min_norm[rows[0]]))
        for row in np.flatnonzero(
            (min_cosine >= COORDINATE_PRUNING_THRESHOLD) & (min_cosine <= 1)
        ):
            yield [row], self._within_angle(
                queries[row] / query_norms[row], math.acos(min_cosine[row])
            )

    def products(
        self, queries: np.ndarray, max_query_norm: float, candidates: slice | np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, preferring float64, which is exact below 2 ** 53 and much faster than int64."""
        dtype = np.float64 if max_query_norm * self.lengths[0] < 2**52 else np.int64
        return (
            queries.astype(dtype) @ self.vectors[candidates].astype(dtype, copy=False).T
        ).astype(np.int64)

    def _within_angle(self, unit_query: np.ndarray, max_angle: float) -> np.ndarray:
        """Return the indices of vectors whose angle to each focus axis is within ``max_angle`` of the query's."""
        focus_axes = np.argsort(-np.abs(unit_query))[:FOCUS_COORDINATES]
        axis_angles = np.arccos(np.clip(unit_query[focus_axes], -1, 1))
        low = np.cos(np.minimum(axis_angles + max_angle, math.pi)) - _TOLERANCE
        high = np.cos(np.maximum(axis_angles - max_angle, 0)) + _TOLERANCE
        unit_coords, sort_indices, sorted_coords = self._coordinate_index
        start, stop = np.searchsorted(sorted_coords[focus_axes[0]], [low[0], high[0]])
        candidates = sort_indices[focus_axes[0], start:stop]
        values = unit_coords[np.ix_(focus_axes, candidates)].T
        return candidates[((low <= values) & (values <= high)).all(axis=1)]

    @cached_property
    def _coordinate_index(self) -> tuple[np.ndarray, ...]:
        """Per-coordinate index of the unit vectors: the values, their argsort indices and the sorted values."""
        unit_coords = np.ascontiguousarray(self.vectors.T) / self.lengths
        sort_indices = np.argsort(unit_coords)
        return (
            unit_coords,
            sort_indices,
            np.take_along_axis(unit_coords, sort_indices, axis=1),
        )


def _select_top_scores(
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the query ids, vector ids and scores of each query's top ``k`` matches at or above its threshold."""
    if len(vec_ids) > k + 1:
        thresholds = np.maximum(thresholds, np.partition(scores, -k - 1)[:, -k - 1])
    rows, columns = np.nonzero(
        (scores >= thresholds[:, None]) & (query_ids[:, None] != vec_ids)
    )
    columns = columns[np.lexsort((vec_ids[columns], -scores[rows, columns], rows))]
    is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return np.stack([query_ids[rows], vec_ids[columns], scores[rows, columns]])[
        :, is_top_k
    ]
