"""NumPy helpers for ragged arrays, stored as flat values plus row boundary offsets."""

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def split_row_ranges(offsets: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split rows into ``(start, end)`` ranges of at most ``limit`` values, or one oversized row."""
    ranges, start = [], 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        ranges.append((start, end))
        start = end
    return ranges


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size``, true within the sorted, disjoint, half-open ranges."""
    bounds = np.r_[0, np.column_stack([starts, ends]).ravel(), size]
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a unique dense id to each distinct pair of small non-negative integers."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, treating nulls as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes of each row."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = byte_offsets, np.ascontiguousarray(values).view(np.uint8)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def numbers(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column with no nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)
