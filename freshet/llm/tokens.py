"""Vectorized splitting of text batches into tokens and n-grams, each represented by a 64-bit hash."""

import string

import numpy as np
import pyarrow as pa

from freshet.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    unpack_column,
)

# Lookup tables from byte to class. A token is a run of bytes of the same class; class 0 is whitespace.
WORD_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    byte_class + (chr(byte) in string.punctuation)
    for byte, byte_class in enumerate(WORD_BYTE_CLASSES)
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_tokens(
    texts: pa.Array, class_table: bytes, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and each text's offset into them. ``fold_case`` lowercases ASCII letters only."""
    values, text_offsets = unpack_column(texts, np.uint8)
    data = values.tobytes().lower() if fold_case else values.tobytes()
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_indices]
    return _hash_spans(data, starts, boundaries[token_indices + 1]), np.searchsorted(
        starts, text_offsets
    )


def hash_ngrams(
    token_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each token, and the number of tokens from there to the end of its text.

    N-grams near the end of a text are truncated to the remaining tokens.
    """
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(token_hashes))
    hashes = token_hashes.copy()
    for shift in range(1, n):
        hashes *= _GOLDEN
        hashes[:-shift] += token_hashes[shift:] * (remaining[:-shift] > shift)
    return mix64(hashes), remaining


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks, so the cost doesn't depend on the longest span."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    offsets = lengths_to_offsets((ends - starts + 7) >> 3)
    span_indices = offsets_to_row_indices(offsets)
    chunk_starts = (starts - 8 * offsets[:-1])[span_indices] + 8 * np.arange(
        len(span_indices)
    )
    remaining = (ends[span_indices] - chunk_starts).view(np.uint64)
    chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining, 8))
    return row_sums(mix64(chunks ^ (remaining * _GOLDEN)), offsets)
