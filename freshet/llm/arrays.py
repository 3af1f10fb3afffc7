"""Ragged arrays stored as flat NumPy arrays, for vectorized processing on the executors.

Row ``i`` of ``(values, offsets)`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about ``target_bytes`` of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths + 1)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (as ``dtype``) and offsets of a string or binary column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_column(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a binary column from a ragged array, or from the rows of a matrix if ``offsets`` is omitted."""
    values = np.ascontiguousarray(values)
    offsets = np.arange(len(values) + 1) if offsets is None else offsets
    byte_offsets = pa.array(
        offsets * values.itemsize * int(np.prod(values.shape[1:])), pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), values.dtype)
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums
