"""Executor-side conversions between Arrow list or binary columns and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def as_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Split flat values into lists of the given lengths, or a single list if `lengths` is None."""
    offsets = lengths_to_offsets([len(values)] if lengths is None else lengths)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each list."""
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def as_blobs(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Like `as_lists`, but serialize each list as raw bytes.

    Spark converts lists element by element whenever it reads or writes Arrow or Parquet. Binary
    values are just copied, which is cheaper for long arrays that Spark only passes through.
    """
    offsets = (
        lengths_to_offsets([len(values)] if lengths is None else lengths)
        * values.itemsize
    )
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Deserialize a column produced by `as_blobs` into a flat NumPy array."""
    return np.frombuffer(b"".join([blob.as_buffer() for blob in blobs]), dtype)


def blob_lengths(
    blobs: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Return the number of `dtype` elements in each blob."""
    return (
        pc.binary_length(blobs).to_numpy(zero_copy_only=False)
        // np.dtype(dtype).itemsize
    )


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield similarly sized row slices of a string or binary column, up to about `max_bytes` each.

    Spark sizes its batches by row count. This bounds a task's working memory by bytes instead; only
    a single oversized value can exceed the limit.
    """
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    if len(end_offsets):
        num_slices = -(-end_offsets[-1] // max_bytes)
        split_points = (
            np.searchsorted(
                end_offsets, np.arange(1, num_slices) * end_offsets[-1] / num_slices
            )
            + 1
        )
        bounds = np.unique([0, *split_points, len(end_offsets)]).tolist()
        yield from map(slice, bounds, bounds[1:])
