"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024)."""

import math
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    xxhash64,
)

from freshet.llm.arrays import (
    lengths_to_offsets,
    pack_column,
    offsets_to_row_indices,
    slice_batches,
)
from freshet.llm.bpe import TOKEN_DTYPE, encode_texts, load_tokenizer

# Coalesce partitions to roughly this many documents, since packing is inefficient with few pieces.
MIN_DOCUMENTS_PER_TASK = 4096

_PIECES_SCHEMA = """
    doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, row_id long"""
_IDS_PER_TASK = 1 << 36
_SLICE_BYTES = 1 << 24


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_length: int = 1024,
    eos_id: int = 0,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``max_length`` tokens.

    Each document is encoded as byte-level BPE ids followed by ``eos_id``. Only documents longer than
    ``max_length`` are split, into full-length pieces and a remainder. Each task packs its own documents
    in pools of ``pool_tokens``, so there is no shuffle and sorted input keeps its order across partitions.

    Returns one row per piece: ``doc_id``, the piece's ``start`` in the document, its ``length``, its
    ``ids`` (32-bit little-endian), ``doc_tokens``, the ``sequence_id``, the ``offset`` in that
    sequence, and a ``row_id``. Sequence and row ids are unique but not consecutive.

    Rows with a null or duplicate ``doc_id`` are packed too, and ``row_id`` distinguishes them. Null text
    is treated as empty, and an added token is encoded as its single id. Ties are broken by a hash of
    ``doc_id``, so task retries are deterministic. Empty input produces empty output.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))
    eos_token = np.array([eos_id], TOKEN_DTYPE)

    def iter_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        doc_ids, tokens, token_count = [], [], 0
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            token_ids, offsets = encode_texts(tokenizer.value, batch["text"])
            for doc_id, (start, stop) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                doc_ids.append(doc_id)
                tokens.append(np.concatenate([token_ids[start:stop], eos_token]))
                token_count += len(tokens[-1])
                if token_count >= pool_tokens or 64 * len(doc_ids) >= pool_tokens:
                    yield doc_ids, tokens
                    doc_ids, tokens, token_count = [], [], 0
        if doc_ids:
            yield doc_ids, tokens

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        for doc_ids, tokens in iter_pools(batches):
            pieces = _pack_pool(doc_ids, tokens, max_length, base_id)
            base_id += len(pieces)
            yield from pieces.to_batches(1024)

    num_partitions = max(1, math.ceil(docs.count() / MIN_DOCUMENTS_PER_TASK))
    texts = docs.select("doc_id", "text").coalesce(num_partitions)
    return texts.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, max_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with padded ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        max_length * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", padded_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


class WindowCapacityTree:
    """Segment tree that indexes partially filled context windows by remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so a best-fit lookup is one root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window_id: int, remaining: int) -> None:
        self._with_room[remaining].append(window_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._first_leaf
        window_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return window_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._most_room[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces, longest first, to the fullest window they fit in. Return their window ids and offsets."""
    window_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_windows = WindowCapacityTree(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        window_id, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window_id + 1)
        window_ids[piece_idx], offsets[piece_idx] = window_id, capacity - remaining
        if remaining > length:
            open_windows.add(window_id, remaining - length)
    return window_ids, offsets


def _pack_pool(
    doc_ids: list, tokens: list[np.ndarray], max_length: int, base_id: int
) -> pa.Table:
    doc_lengths = np.array([len(ids) for ids in tokens])
    piece_offsets = lengths_to_offsets(-(-doc_lengths // max_length))
    doc_indices = offsets_to_row_indices(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    window_ids, offsets = best_fit_decreasing(lengths, max_length)
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": pack_column(np.concatenate(tokens), lengths_to_offsets(lengths)),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": base_id + window_ids,
            "offset": offsets,
            "row_id": base_id + doc_indices,
        }
    )
