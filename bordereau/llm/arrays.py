"""Helpers for ragged arrays within a task, stored as flat values plus offsets: each row's start, then the last row's end."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Returns the offsets of consecutive rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Returns the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Returns the sum of each row's integers, or 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenates `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Returns a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    equals_next = np.diff(values[order]) == 0
    mask = np.zeros(len(values), bool)
    mask[order[1:][equals_next]] = mask[order[:-1][equals_next]] = True
    return mask


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Returns the first index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Splits rows into consecutive (start, stop) ranges whose total size, excluding the last row, is within `limit`."""
    boundaries = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Returns the bytes and zero-based offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Returns the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Builds an Arrow binary array from bytes and offsets. This is the zero-copy inverse of `to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Builds an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def take_and_concat(
    rows: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Takes the `rows` at `indices` and concatenates each group delimited by `offsets` into one list."""
    selected_rows = rows.take(indices)
    return list_array(selected_rows.values, selected_rows.offsets.to_numpy()[offsets])
