"""Score documents by their cross-entropy difference under two n-gram models (Moore and Lewis, 2010)."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from freshet.llm.arrays import lengths_to_offsets, row_sums, run_offsets, slice_batches
from freshet.llm.tokens import WORD_AND_PUNCTUATION_BYTE_CLASSES, mix64, hash_tokens
from freshet.operators.keys import lookup_join

# Sentinel token hash that marks a document boundary.
_BOUNDARY_TOKEN = 1
# Above this many bytes per token, the number of blocks is based on byte size instead of token count.
_BYTES_PER_TOKEN = 16
_SLICE_BYTES = 1 << 22
# Hashing and scoring use many times the input size in memory, so text is processed in chunks of this size.
_CHUNK_BYTES = 1 << 17
_COUNTS_SCHEMA = "block long, shard long, grams binary, counts binary"
_TOTALS_SCHEMA = "block long, shard long, totals binary"
_SCORES_SCHEMA = """
    doc_id long, in_target boolean, n_tokens long, target_entropy double, background_entropy double, score double"""


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    *,
    prior: float = 1000.0,
    block_tokens: int = 2_000_000,
) -> DataFrame:
    """Score how much better a model of the target documents predicts each text than a model of all documents.

    The target set is the documents whose ``doc_id`` is in ``target_ids``. Both models use the same
    ``order``, vocabulary (all words and punctuation in the corpus, ASCII lower-cased) and smoothing,
    which gives the next lower order a pseudo-count of ``prior``. Counts are leave-one-out: a token's own
    occurrence is excluded when predicting it, so a document gains little from being in the training
    data.

    Every n-gram in every document is counted, keyed by a 64-bit hash. The vocabulary and counts grow with
    the corpus, so they are never collected to the driver. Documents are partitioned into blocks of about
    ``block_tokens``; each block sends its partial counts to the shards that own the n-grams and receives
    the global totals. Each n-gram is shuffled once per block, regardless of its frequency.

    Returns, for every row, ``doc_id``, ``in_target``, ``n_tokens``, ``target_entropy`` and
    ``background_entropy`` in bits per token, and their difference, ``score`` (lower is closer to the
    target). The last three are null for null or blank text. Duplicate rows are each counted and scored,
    a null id is never in the target set, and an empty target set gives a uniform model.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}.")
    texts = docs.select(col("doc_id").cast("long"), "text")
    vocabulary_size, corpus_tokens = _count_tokens(texts)
    num_rows, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    effective_tokens = max(
        corpus_tokens + num_rows, (total_bytes or 0) / _BYTES_PER_TOKEN
    )
    num_blocks = max(
        math.ceil(effective_tokens / block_tokens),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    models = _NgramModels(order, vocabulary_size, prior, num_blocks)

    with_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    )
    # The target set is unbounded, so force a sort-merge join instead of a broadcast.
    target = target_ids.select("doc_id").dropna().distinct().hint("merge")
    # Union the target ids in as separate label rows, so the texts are shuffled only once.
    labels = lookup_join(
        with_block.drop("text"), target, ["doc_id"], "semi"
    ).withColumn("is_label", lit(True))
    blocks = (
        with_block.withColumn("is_label", lit(False))
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("block")
    )
    counts = blocks.applyInArrow(
        lambda block: models.count_block(block), _COUNTS_SCHEMA
    ).groupBy("shard")
    totals = counts.applyInArrow(
        lambda shard: models.add_up_shard(shard), _TOTALS_SCHEMA
    ).groupBy("block")
    return blocks.cogroup(totals).applyInArrow(
        lambda block, shard_totals: models.score_block(block, shard_totals),
        _SCORES_SCHEMA,
    )


def _count_tokens(texts: DataFrame) -> tuple[int, int]:
    """Return the distinct and total token counts."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            tokens, counts = _count_hashes(
                tokens for _, tokens, _ in _iter_token_chunks([batch])
            )
            yield pa.record_batch({"token": tokens.view(np.int64), "uses": counts})

    partial_counts = texts.select("text").mapInArrow(
        compute_partial_counts, "token long, uses long"
    )
    num_distinct, total = partial_counts.agg(
        count_distinct("token"), F.sum("uses")
    ).first()
    return num_distinct, total or 0


def _iter_token_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of whole documents with their token hashes and per-document offsets."""
    for chunk in slice_batches(batches, "text", _CHUNK_BYTES):
        yield chunk, *hash_tokens(
            chunk["text"], WORD_AND_PUNCTUATION_BYTE_CLASSES, fold_case=True
        )


def _count_hashes(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes across ``chunks`` in ascending order, and their counts."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
    hashes = np.frombuffer(buffer, np.uint64)
    hashes.sort()
    run_bounds = run_offsets(hashes)
    return hashes[run_bounds[:-1]], np.diff(run_bounds)


def _pack_byte_planes(columns: list[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Pack 64-bit integers into a binary column, grouping bytes by significance so they compress well.

    High-order byte planes that are all zero in a row are omitted. The row's first byte is its plane count.
    """

    def pack_row(start: int, end: int) -> bytes:
        values = np.stack([column[start:end] for column in columns]).astype("<u8")
        num_planes = max(math.ceil(int(values.max()).bit_length() / 8), 1)
        return (
            bytes([num_planes])
            + values[:, :, None]
            .view(np.uint8)[:, :, :num_planes]
            .swapaxes(1, 2)
            .tobytes()
        )

    return pa.array(
        [pack_row(start, end) for start, end in pairwise(offsets)], pa.binary()
    )


def _unpack_byte_planes(
    column: pa.ChunkedArray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_pack_byte_planes``, returning the original ``num_columns`` columns and offsets."""
    rows = (np.frombuffer(row.as_buffer(), np.uint8) for row in column)
    planes = [row[1:].reshape(num_columns, row[0], -1).swapaxes(1, 2) for row in rows]
    offsets = lengths_to_offsets([row.shape[1] for row in planes])
    values = np.zeros((num_columns, offsets[-1], 8), np.uint8)
    for row, (start, end) in zip(planes, pairwise(offsets)):
        values[:, start:end, : row.shape[2]] = row
    return values.view("<i8")[:, :, 0], offsets


@dataclass(frozen=True)
class _NgramModels:
    """Executor-side counting and scoring. An n-gram's hash combines its last token with the hash of its prefix."""

    order: int
    vocabulary_size: int
    prior: float
    shards: int

    @property
    def edges(self) -> int:
        """The number of boundary tokens after each document, enough that no n-gram spans two documents."""
        return max(self.order - 1, 1)

    def count_block(self, block: pa.Table) -> pa.Table:
        """Return a block's n-grams with their target and background counts, packed into one row per shard."""
        docs = self._documents(block)
        ngrams, background_counts = self._count(docs)
        target_ngrams, sparse_counts = self._count(docs.filter(docs["in_target"]))
        target_counts = np.zeros_like(background_counts)
        target_counts[np.searchsorted(ngrams, target_ngrams)] = sparse_counts
        shard_ids = ((ngrams >> 32) * self.shards >> 32).view(np.int64)
        offsets = run_offsets(shard_ids)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]],
                "grams": _pack_byte_planes([ngrams], offsets),
                "counts": _pack_byte_planes(
                    [target_counts, background_counts], offsets
                ),
            }
        )

    def add_up_shard(self, shard: pa.Table) -> pa.Table:
        """Sum a shard's partial counts and return the totals for each block's n-grams, in their input order."""
        (ngrams,), offsets = _unpack_byte_planes(shard["grams"], 1)
        sort_order = np.argsort(ngrams)
        run_bounds = run_offsets(ngrams[sort_order])
        totals = list(_unpack_byte_planes(shard["counts"], 2)[0])
        for counts in totals:
            counts[sort_order] = np.repeat(
                np.add.reduceat(counts[sort_order], run_bounds[:-1]),
                np.diff(run_bounds),
            )
        return pa.table(
            {
                "block": shard["block"],
                "shard": shard["shard"],
                "totals": _pack_byte_planes(totals, offsets),
            }
        )

    def score_block(self, block: pa.Table, shard_totals: pa.Table) -> pa.Table:
        docs = self._documents(block)
        block_ngrams = self._count(docs)[0]
        totals = _unpack_byte_planes(shard_totals.sort_by("shard")["totals"], 2)[0]
        scores = [
            self._score(*chunk, block_ngrams, totals) for chunk in self._ngrams(docs)
        ]
        return pa.concat_tables(scores).combine_chunks()

    def _score(
        self,
        docs: pa.RecordBatch,
        ngrams: np.ndarray,
        offsets: np.ndarray,
        block_ngrams: np.ndarray,
        totals: np.ndarray,
    ) -> pa.Table:
        """Score one chunk of a block, given both models' ``totals`` for the distinct ``block_ngrams``."""
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        indices = np.zeros((self.order + 1, offsets[-1]), np.int64)
        indices[1:] = np.searchsorted(block_ngrams, unique_ngrams)[inverse].reshape(
            ngrams.shape
        )
        in_target = np.repeat(
            docs["in_target"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        target, background = (
            row_sums(self._losses(counts, indices, own_count), offsets)
            / np.diff(offsets)
            for counts, own_count in zip(totals, (in_target, 1))
        )
        n_tokens = np.diff(offsets) - self.edges
        entropies = {
            "target_entropy": target,
            "background_entropy": background,
            "score": target - background,
        }
        masked = {
            name: pa.array(values, mask=n_tokens == 0)
            for name, values in entropies.items()
        }
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "in_target": docs["in_target"],
                "n_tokens": n_tokens,
                **masked,
            }
        )

    def _losses(
        self, counts: np.ndarray, indices: np.ndarray, own_count: np.ndarray | int
    ) -> np.ndarray:
        """Return each token's log loss in bits, excluding its ``own_count`` occurrences from ``counts``.

        ``indices[n, i]`` is the index in ``counts`` of the n-gram of length ``n`` ending at token ``i``.
        """
        # The uniform base distribution covers the vocabulary, the boundary token and an unknown token.
        probability = np.full(indices.shape[1], 1 / (self.vocabulary_size + 2))
        for length in range(1, self.order + 1):
            probability *= self.prior
            probability += counts[indices[length]] - own_count
            probability /= (
                np.roll(counts[indices[length - 1]], 1) - own_count + self.prior
            )
        return -np.log2(probability)

    @staticmethod
    def _documents(block: pa.Table) -> pa.Table:
        """Return a block's document rows, with an ``in_target`` flag derived from its label rows."""
        docs = block.filter(pc.invert(block["is_label"]))
        target_ids = block["doc_id"].filter(block["is_label"])
        return docs.append_column(
            "in_target", pc.is_in(docs["doc_id"], target_ids.combine_chunks())
        )

    def _count(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ``docs`` and their counts, sorted by hash regardless of row order.

        The first entry is the empty n-gram, which has hash 0 and is counted once per token.
        """
        unique_ngrams, counts = _count_hashes(
            ngrams for _, ngrams, _ in self._ngrams(docs)
        )
        return np.insert(unique_ngrams, 0, 0), np.insert(
            counts, 0, counts.sum() // self.order
        )

    def _ngrams(
        self, docs: pa.Table
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield chunks of documents, each padded with boundary tokens, with their ``ngrams`` and offsets.

        ``ngrams[n, i]`` is the hash of the ``n + 1`` tokens ending at token ``i``.
        """
        for chunk, tokens, offsets in _iter_token_chunks(docs.to_batches()):
            padded = np.insert(
                tokens, np.repeat(offsets[1:], self.edges), _BOUNDARY_TOKEN
            )
            ngrams = [mix64(padded)]
            while len(ngrams) < self.order:
                ngrams.append(mix64(np.roll(ngrams[-1], 1) + padded))
            yield chunk, np.stack(ngrams), lengths_to_offsets(
                np.diff(offsets) + self.edges
            )
