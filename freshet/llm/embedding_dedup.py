"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, 2002) and exact cosine verification."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from freshet.llm.arrays import pack_column, unpack_column
from freshet.llm.components import connected_components, add_component_ids
from freshet.llm.tiles import compare_in_tiles
from freshet.llm.vectors import to_matrix, deduplicate_vectors
from freshet.operators.keys import lookup_join
from freshet.workspace import materialize, temporary_steps

MIN_BITS = 6
SIGNATURE_BITS = 256
# Fraction of the miss rate budgeted for signature screening. The rest goes to the hash tables.
MAX_SCREENING_MISS_SHARE = 0.1

_BUCKET_KEY = ["table", "key", "dimensions"]
_MEMBER_SCHEMA = "id long, table int, key long, dimensions int"
# Quantization scales: fine enough to preserve angles, coarse enough that dot products are exact in a double.
_VECTOR_STEPS, _PLANE_STEPS = 1 << 20, 1 << 12


@dataclass(frozen=True)
class Hyperplanes:
    """LSH tables whose keys encode which side of each of ``bits`` random hyperplanes a vector lies on."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        bucket_size: int,
        seed: int,
    ) -> "Hyperplanes":
        """Choose enough bits for buckets of ``bucket_size``, and enough tables for ``miss_rate`` at the threshold."""
        bits = max(MIN_BITS, (num_vectors // bucket_size).bit_length())
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(math.log(miss_rate, max(table_miss_rate, miss_rate))), bits, seed
        )

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vectors' hash keys, one array per table.

        Vectors and planes are quantized to integers, so sums are exact in any order. Keys are therefore
        deterministic across batches and machines, and can be recomputed instead of shuffled.
        """
        quantized = np.rint(vectors * _VECTOR_STEPS)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.tables):
            planes = np.rint(
                rng.standard_normal((quantized.shape[1], self.bits)) * _PLANE_STEPS
            )
            yield (quantized @ planes > 0) @ (1 << np.arange(self.bits))

    @property
    def signed_tables(self) -> int:
        """Number of keys that fit in a signature. Any beyond ``tables`` are used only for the signature."""
        return SIGNATURE_BITS // self.bits

    def most_differing(self, threshold: float, miss_rate: float) -> int:
        """Return the Hamming distance cutoff that a pair at the threshold exceeds with probability at most ``miss_rate``."""
        bits = self.signed_tables * self.bits
        p_flip = math.acos(threshold) / math.pi
        probabilities = [
            math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n)
            for n in range(bits, 0, -1)
        ]
        return int(np.count_nonzero(np.cumsum(probabilities) > miss_rate))

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce each vector to its ``dimensions``, its ``keys`` and a ``signature`` of the first keys' bits."""
        extended_planes = replace(self, tables=max(self.tables, self.signed_tables))
        for batch in batches:
            dimensions = batch["dimensions"].to_numpy()
            for dim in np.unique(dimensions):
                rows = batch.filter(dimensions == dim)
                keys = np.column_stack(
                    list(extended_planes.keys(_rescale_vectors(rows["embedding"])))
                )
                offsets = pa.array(np.arange(len(rows) + 1) * self.tables, pa.int32())
                rows = rows.append_column(
                    "keys",
                    pa.ListArray.from_arrays(offsets, keys[:, : self.tables].ravel()),
                )
                yield rows.select(["id", "dimensions", "keys"]).append_column(
                    "signature", pack_column(self.sign(keys))
                )

    def sign(self, keys: np.ndarray) -> np.ndarray:
        """Bit-pack the first ``signed_tables`` keys of each row into a signature."""
        sign_bits = (
            keys[:, : self.signed_tables, None] >> np.arange(self.bits) & 1
        ).reshape(len(keys), -1)
        return np.packbits(
            np.pad(sign_bits, [(0, 0), (0, SIGNATURE_BITS - sign_bits.shape[1])]),
            axis=1,
        )

    def signed_keys(self, signatures: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hash keys packed in the signatures, one array per table."""
        sign_bits = np.unpackbits(signatures, axis=1)
        for start in range(0, self.signed_tables * self.bits, self.bits):
            yield sign_bits[:, start : start + self.bits] @ (1 << np.arange(self.bits))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-5,
    bucket_size: int = 256,
    part_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster vectors whose cosine similarity, in double precision, is at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is missed with probability ``miss_rate``
    regardless of input size, and more similar pairs far less often.

    Exact duplicates are collapsed into one weighted vector. Only 32-byte signatures are shuffled to every
    hash table; a full vector is sent only to the buckets where its signature has a close match.

    Buckets larger than ``part_size`` are split into parts that are compared pairwise. Each tile emits only
    counts and a spanning forest of its links, so a large cluster never explodes into one row per pair.

    Returns one row per id: ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id``
    (the cluster's minimum id) and ``kept`` (true for that id). Vectors that are null, empty or zero, or contain
    a null or non-finite element, are never linked, nor are vectors of different dimensions. Null and
    duplicate ids are handled as in ``deduplicate_vectors``. Empty input produces empty output.
    """
    with temporary_steps(vectors.sparkSession) as keep_result:
        deduped_df = materialize(deduplicate_vectors(vectors))
        by_embedding = deduped_df.filter("exists(embedding, x -> x <> 0)").groupBy(
            "embedding"
        )
        distinct_df = materialize(
            by_embedding.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        )
        planes = Hyperplanes.sized_for(
            distinct_df.count(),
            threshold,
            miss_rate * (1 - MAX_SCREENING_MISS_SHARE),
            bucket_size,
            seed,
        )
        with_dimensions_df = distinct_df.withColumn("dimensions", size("embedding"))
        sketches_df = with_dimensions_df.mapInArrow(
            planes.sketch, "id long, dimensions int, keys array<long>, signature binary"
        )
        members_df = (
            materialize(sketches_df)
            .select("*", posexplode("keys").alias("table", "key"))
            .drop("keys")
        )

        screen_tile = partial(
            _find_candidates_in_tile,
            planes,
            planes.most_differing(threshold, miss_rate * MAX_SCREENING_MISS_SHARE),
        )
        screened_df = compare_in_tiles(
            _split_buckets(members_df, part_size),
            _BUCKET_KEY,
            screen_tile,
            _MEMBER_SCHEMA,
        )
        candidates_df = _split_buckets(
            materialize(screened_df.distinct()), part_size
        ).join(distinct_df, "id")
        verify_tile = partial(_find_links_in_tile, planes, threshold)
        matches_df = materialize(
            compare_in_tiles(
                candidates_df,
                _BUCKET_KEY,
                verify_tile,
                "id long, root long, links long",
            )
        )

        link_counts_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
        with_canonical_id_df = lookup_join(
            deduped_df, distinct_df, ["embedding"]
        ).withColumn("id", coalesce("id", "vec_id"))
        clustered_df = add_component_ids(
            lookup_join(with_canonical_id_df, link_counts_df, ["id"]),
            connected_components(matches_df.drop("links")),
            "id",
        )
        n_links_expr = "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"
        return keep_result(
            clustered_df.selectExpr(
                "vec_id", n_links_expr, "component_id", "vec_id = component_id AS kept"
            )
        )


def _split_buckets(members_df: DataFrame, part_size: int) -> DataFrame:
    """Hash-partition each bucket into parts of at most about ``part_size`` members, to be compared pairwise."""
    part_counts_df = members_df.groupBy(*_BUCKET_KEY).agg(
        ceil(count("*") / part_size).alias("partners")
    )
    members_df = lookup_join(
        members_df, materialize(part_counts_df.filter("partners > 1")), _BUCKET_KEY
    ).fillna({"partners": 1})
    return members_df.withColumn("part", pmod(xxhash64("id"), "partners"))


def _rescale_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, which keeps its squares in range without adding rounding error."""
    vectors = to_matrix(column, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_candidates_in_tile(
    planes: Hyperplanes, most_differing: int, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return members with a close signature in this tile, skipping pairs whose signatures show a collision in an earlier table."""
    left_signatures, right_signatures = (
        unpack_column(part["signature"], np.uint8)[0].reshape(-1, SIGNATURE_BITS // 8)
        for part in (left, right)
    )
    hamming_distances = np.zeros(
        (len(left_signatures), len(right_signatures)), np.uint16
    )
    for left_words, right_words in zip(
        left_signatures.view(np.uint64).T, right_signatures.view(np.uint64).T
    ):
        hamming_distances += np.bitwise_count(left_words[:, None] ^ right_words)
    is_close = (
        np.triu(hamming_distances <= most_differing, 1)
        if left is right
        else hamming_distances <= most_differing
    )
    left_indices = np.flatnonzero(is_close.any(axis=1))
    right_indices = np.flatnonzero(is_close.any(axis=0))
    earlier_keys = islice(
        planes.signed_keys(
            np.vstack([left_signatures[left_indices], right_signatures[right_indices]])
        ),
        left["table"][0].as_py(),
    )
    is_new_pair = _mask_seen_pairs(
        is_close[np.ix_(left_indices, right_indices)], earlier_keys
    )
    candidates = pa.concat_tables(
        [
            left.take(left_indices[is_new_pair.any(axis=1)]),
            right.take(right_indices[is_new_pair.any(axis=0)]),
        ]
    )
    return candidates.select(["id", *_BUCKET_KEY])


def _find_links_in_tile(
    planes: Hyperplanes, threshold: float, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return each linked vector's link count (including exact duplicates) and minimum reachable id in this tile.

    A pair is counted only in the first hash table in which it collides.
    """
    left_vectors = _rescale_vectors(left["embedding"])
    right_vectors = _rescale_vectors(right["embedding"])
    is_linked = (
        left_vectors
        @ right_vectors.T
        / np.sqrt(
            np.outer((left_vectors**2).sum(axis=1), (right_vectors**2).sum(axis=1))
        )
        >= threshold
    )
    if left is right:
        is_linked = np.triu(is_linked, 1)
    left_mask = is_linked.any(axis=1)
    right_mask = is_linked.any(axis=0)
    earlier_keys = islice(
        planes.keys(np.vstack([left_vectors[left_mask], right_vectors[right_mask]])),
        left["table"][0].as_py(),
    )
    left = left.filter(left_mask)
    right = right.filter(right_mask)
    is_linked = _mask_seen_pairs(is_linked[np.ix_(left_mask, right_mask)], earlier_keys)

    ids = np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()])
    link_counts = np.concatenate(
        [is_linked @ right["copies"].to_numpy(), left["copies"].to_numpy() @ is_linked]
    )
    src, dst = np.nonzero(is_linked)
    return pa.table(
        {
            "id": ids,
            "root": _propagate_min_ids(ids, src, dst + len(left)),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _mask_seen_pairs(
    pair_mask: np.ndarray, earlier_keys: Iterable[np.ndarray]
) -> np.ndarray:
    """Clear, in place, pairs that collided in an earlier table. Each key array lists row keys, then column keys."""
    for keys in earlier_keys:
        if not pair_mask.any():
            break
        pair_mask &= keys[: len(pair_mask), None] != keys[len(pair_mask) :]
    return pair_mask


def _propagate_min_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Propagate the minimum id in both directions along the ``(src, dst)`` edges until convergence."""
    min_ids = ids.copy()
    while (min_ids[src] != min_ids[dst]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
        np.minimum.at(min_ids, dst, min_ids[src])
    return min_ids
