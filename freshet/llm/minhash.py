"""Near-duplicate detection using MinHash and LSH banding, verified against the full shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    expr,
    posexplode,
    substring,
    xxhash64,
)

from freshet.llm.arrays import pack_column, row_sums, slice_batches, unpack_column
from freshet.llm.components import connected_components, add_component_ids
from freshet.llm.tiles import compare_in_tiles
from freshet.llm.tokens import WORD_BYTE_CLASSES, hash_ngrams, mix64, hash_tokens
from freshet.operators.keys import lookup_join
from freshet.workspace import materialize, temporary_steps

_BUCKET_KEY = ["band", "bucket"]
# Small enough that a batch's shingles stay in the CPU cache across all hash functions.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters, with methods to compute signatures and verify candidate pairs.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``: by default
    2 in a million at the threshold, and 5 in a billion at 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    rows: int = 5
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching signature values: five standard deviations below the mean at the threshold."""
        return (
            self.hashes * self.threshold
            - 5 * (self.hashes * self.threshold * (1 - self.threshold)) ** 0.5
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, with per-text offsets."""
        words, offsets = hash_tokens(texts, WORD_BYTE_CLASSES, fold_case=True)
        shingles, remaining_words = hash_ngrams(words, offsets, self.shingle_words)
        shingles, offsets = _filter_values_keeping_first(
            remaining_words >= self.shingle_words, shingles, offsets
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        return _filter_values_keeping_first(
            shingles != np.roll(shingles, 1), shingles, offsets
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set.

        The hash functions are random affine maps ``a * x + b`` modulo 2 ** 32, with odd ``a``. A signature
        stores the low 16 bits of each minimum.
        """
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.hashes, 2), dtype=np.uint32
        )
        for docs in slice_batches(batches, "text", _SLICE_BYTES):
            shingles, offsets = self.shingle_sets(docs["text"])
            sizes = np.diff(offsets)
            keys = shingles.astype(np.uint32)
            starts = offsets[:-1][sizes > 0]
            hashed = np.empty_like(keys)
            min_hashes = []
            for a, b in coefficients:
                np.add(np.multiply(keys, a | 1, out=hashed), b, out=hashed)
                min_hashes.append(np.minimum.reduceat(hashed, starts))
            signatures = np.zeros((len(docs), self.hashes), np.uint16)
            signatures[sizes > 0] = np.transpose(min_hashes)
            digests = np.column_stack(
                [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
            )
            yield pa.record_batch(
                {
                    "id": docs["id"],
                    "n_shingles": sizes,
                    "digest": pack_column(digests),
                    "signature": pack_column(signatures),
                }
            )

    def confirm_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Filter candidate pairs by signature agreement, then by exact Jaccard similarity."""
        for pairs in slice_batches(batches, "text_a", _SLICE_BYTES):
            candidates = pairs.filter(
                self._agree(
                    *(self._signatures(pairs[f"signature_{side}"]) for side in "ab")
                )
            )
            is_similar = map(
                self._similar,
                self._sets(candidates["text_a"]),
                self._sets(candidates["text_b"]),
            )
            yield candidates.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    def link_tile(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Return enough verified edges between two parts of a bucket to connect all their near-duplicates."""
        members = left if left is right else pa.concat_tables([left, right])
        ids = members["id"].to_numpy()
        groups = members["group"].to_numpy().copy()
        pairs = np.hstack(
            [
                np.empty((2, 0), int),
                *self._agreeing_rows(members, len(left), len(members) - len(right)),
            ]
        )
        candidate_rows = np.unique(pairs)
        shingle_sets = dict(
            zip(candidate_rows, self._sets(members["text"].take(candidate_rows)))
        )
        edges = []
        for a, b in pairs.T:
            if groups[a] != groups[b] and self._similar(
                shingle_sets[a], shingle_sets[b]
            ):
                groups[groups == groups[b]] = groups[a]
                edges.append((a, b))
        return pa.table(list(ids[np.array(edges, int).reshape(-1, 2).T]), ["a", "b"])

    def _agreeing_rows(
        self, members: pa.Table, left_end: int, right_start: int
    ) -> Iterator[np.ndarray]:
        """Yield row pairs from different groups whose signatures agree, skipping pairs that share an earlier band."""
        band = members["band"][0].as_py()
        groups = members["group"].to_numpy()
        signatures = self._signatures(members["signature"])
        earlier_bands = signatures.reshape(-1, self.bands, self.rows)[:, :band]
        for row in range(left_end):
            start = max(row + 1, right_start)
            candidates = start + np.flatnonzero(groups[start:] != groups[row])
            candidates = candidates[
                self._agree(signatures[candidates], signatures[row])
            ]
            if len(candidates):
                candidates = candidates[
                    ~(earlier_bands[candidates] == earlier_bands[row])
                    .all(axis=2)
                    .any(axis=1)
                ]
                yield np.stack([np.full_like(candidates, row), candidates])

    def _agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(np.packbits(left == right, axis=1)).sum(axis=1)
            >= self.least_agreement
        )

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection = len(np.intersect1d(left, right, assume_unique=True))
        return (
            intersection > 0
            and intersection / (len(left) + len(right) - intersection) >= self.threshold
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = self.shingle_sets(texts) if len(texts) else (None, ())
        return [shingles[start:end] for start, end in pairwise(offsets)]

    def _signatures(self, column: pa.Array) -> np.ndarray:
        return unpack_column(column, np.uint16)[0].reshape(-1, self.hashes)


def find_near_duplicate_documents(
    docs: DataFrame, minhash: MinHash = MinHash(), part_size: int = 1024
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity at or above the threshold.

    Texts are split on ASCII whitespace and ASCII lower-cased. A text shorter than the shingle size forms
    a single shingle. A null or blank text has no shingles and matches nothing.

    Identical shingle sets are deduplicated before banding. Each bucket member is first compared with the
    bucket's minimum id, which connects a group of near-duplicates in linear time. Members still in
    different groups are then compared in tiles of about ``part_size`` rows per side, so bucket size is
    never capped. Each pair is checked on its signatures first, then on its full shingle sets.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (true for that minimum id). Rows with a null id are dropped. Rows sharing an id
    are one document, which matches through any of its texts and takes the largest ``n_shingles``. Empty
    input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text").filter(
        "id IS NOT NULL"
    )
    with temporary_steps(docs.sparkSession) as persist_result:
        sketches = texts.mapInArrow(
            minhash.sketch, "id long, n_shingles long, digest binary, signature binary"
        )
        sketches = materialize(sketches)
        non_empty = sketches.filter("n_shingles > 0")
        dedup_aggs = F.min("id").alias("id"), any_value("signature").alias("signature")
        deduped = materialize(non_empty.groupBy("digest").agg(*dedup_aggs))
        exact_matches = lookup_join(
            non_empty.select("digest", "id"),
            deduped.selectExpr("digest", "id AS least"),
            ["digest"],
        )

        members = materialize(_get_bucket_members(deduped, minhash))
        ids = materialize(members.select("id").distinct())
        signatures = deduped.select("id", "signature").join(ids, "id", "semi")
        candidates = materialize(
            signatures.join(texts.join(ids, "id", "semi"), "id").distinct()
        )

        star_pairs = (
            members.selectExpr("id AS a", "least AS b").filter("a <> b").distinct()
        )
        edges = materialize(
            _join_pair_sides(star_pairs, candidates).mapInArrow(
                minhash.confirm_pairs, star_pairs.schema
            )
        )
        unresolved = _split_unresolved_buckets(members, edges, part_size).join(
            candidates, "id"
        )
        edges = edges.union(
            compare_in_tiles(
                unresolved, _BUCKET_KEY, minhash.link_tile, "a long, b long"
            )
        )

        components = connected_components(
            edges.union(exact_matches.select("id", "least"))
        )
        sizes = sketches.groupBy(col("id").alias("doc_id")).agg(
            F.max("n_shingles").alias("n_shingles")
        )
        return persist_result(
            add_component_ids(sizes, components, "doc_id").selectExpr(
                "*", "doc_id = component_id AS kept"
            )
        )


def _filter_values_keeping_first(
    mask: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    mask[offsets[:-1][np.diff(offsets) > 0]] = True
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def _get_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with each bucket's ``size`` and minimum id (``least``)."""
    band_bytes = 2 * minhash.rows
    keys = (
        xxhash64(substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(minhash.bands)
    )
    members = sketches.select("id", posexplode(array(*keys)).alias(*_BUCKET_KEY))
    buckets = members.groupBy(*_BUCKET_KEY).agg(
        count("*").alias("size"), F.min("id").alias("least")
    )
    return lookup_join(
        members, materialize(buckets.filter("size > 1")), _BUCKET_KEY, "inner"
    )


def _split_unresolved_buckets(
    members: DataFrame, edges: DataFrame, part_size: int
) -> DataFrame:
    """Partition buckets that span multiple groups into parts, excluding the already compared minimum id.

    A member's ``group`` is the minimum id it is linked to. Members outside a bucket's largest group go in
    the first ``stray_parts`` parts and are compared with every part. Members of the largest group are
    compared only with those first parts.
    """
    groups = edges.groupBy(col("a").alias("id")).agg(F.min("b").alias("group"))
    remaining = members.filter("size > 2 AND id <> least").join(groups, "id", "left")
    remaining = materialize(
        remaining.select(*_BUCKET_KEY, "id", coalesce("group", "id").alias("group"))
    )
    buckets = (
        remaining.groupBy(*_BUCKET_KEY, "group")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(
            expr("max(struct(count, group)).group AS largest"),
            expr(f"ceil(max(count) / {part_size}) AS main_parts"),
            expr(f"ceil((sum(count) - max(count)) / {part_size}) AS stray_parts"),
        )
    )
    return lookup_join(
        remaining, buckets.filter("stray_parts > 0"), _BUCKET_KEY, "inner"
    ).selectExpr(
        *_BUCKET_KEY,
        "id",
        "group",
        "IF(group = largest, stray_parts + pmod(xxhash64(id), main_parts), pmod(xxhash64(id), stray_parts)) AS part",
        "IF(group = largest, stray_parts, stray_parts + main_parts) AS partners",
    )


def _join_pair_sides(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = lookup_join(
            pairs,
            candidates.toDF(side, f"signature_{side}", f"text_{side}"),
            [side],
            "inner",
        )
    return pairs
