"""Array helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into at most ``max_bytes`` of ``text`` plus one row each."""
    for batch in batches:
        if batch.num_rows:
            starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            split_indices = np.flatnonzero(np.diff(starts // max_bytes)) + 1
            for start, stop in pairwise([0, *split_indices, batch.num_rows]):
                yield batch.slice(start, stop - start)


def concat_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the byte offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element in the runs delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    shifts = np.repeat(starts - (lengths.cumsum() - lengths), lengths)
    return shifts + np.arange(len(shifts))


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    offsets = run_offsets(sorted_values)
    return np.arange(len(sorted_values)) - np.repeat(offsets[:-1], np.diff(offsets))


def written(array: np.ndarray, start: int, rows: np.ndarray) -> np.ndarray:
    """Write ``rows`` at ``start`` and return ``array``, or a larger copy if they do not fit."""
    if (stop := start + len(rows)) > len(array):
        prefix = array[:start]
        array = np.empty((start + stop, *array.shape[1:]), array.dtype)
        array[:start] = prefix
    array[start:stop] = rows
    return array


def as_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of numeric lists, all of length ``width``, to a 2D array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width)


def as_blobs(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each run of ``values`` into a blob, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def take_from_blobs(
    blobs: pa.ChunkedArray, indices: np.ndarray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the rows at ``indices`` into offsets and values, like ``from_blobs``.

    Only those rows are copied; Arrow's ``take`` would first concatenate all chunks.
    """
    byte_offsets = lengths_to_offsets(pc.binary_length(blobs).to_numpy()[indices])
    data = np.empty(byte_offsets[-1], np.uint8)
    order = np.argsort(indices)
    chunk_offsets = lengths_to_offsets([len(chunk) for chunk in blobs.chunks])
    data_view = memoryview(data)
    positions_by_chunk = np.split(order, indices[order].searchsorted(chunk_offsets[1:]))
    for chunk, chunk_offset, positions in zip(
        blobs.chunks, chunk_offsets, positions_by_chunk
    ):
        for start, blob in zip(
            byte_offsets[positions].tolist(),
            chunk.take(indices[positions] - chunk_offset).to_pylist(),
        ):
            data_view[start : start + len(blob)] = blob
    values = data.view(dtype)
    return byte_offsets // values.itemsize, values


def from_blobs(blobs: pa.Array, dtype: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    """Decode blobs into offsets and values. This is the inverse of ``as_blobs``."""
    data, byte_offsets = concat_utf8_bytes(blobs)
    values = np.frombuffer(data, dtype)
    return byte_offsets // values.itemsize, values
