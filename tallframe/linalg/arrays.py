"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Increment and mixing constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def flatten_lists(column: ArrowColumn) -> np.ndarray:
    """Flatten an Arrow list column into a one-dimensional array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list in a column, treating nulls as empty lists."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def as_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list."""
    if (list_lengths(column) != width).any():
        raise ValueError(f"every vector must have {width} elements")
    return flatten_lists(column).reshape(len(column), width)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` of all runs."""
    return np.repeat(starts - starts_of(lengths), lengths) + np.arange(lengths.sum())


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs along the last axis. Empty runs sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(lengths)))
    is_nonempty = lengths > 0
    sums[..., is_nonempty] = np.add.reduceat(
        values, starts_of(lengths)[is_nonempty], axis=-1
    )
    return sums


def keyed_uniform(ids: np.ndarray, seed: int, stream: int) -> np.ndarray:
    """Draw one uniform sample from [0, 1) per id, determined only by the id, seed and stream."""
    bits = ids.astype(np.uint64)
    for salt in (seed, stream):
        bits = bits + np.uint64((salt + 1) * _INCREMENT % 2**64)
        for shift, multiplier in _MIXERS:
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
        bits ^= bits >> np.uint64(31)
    return (bits >> np.uint64(11)) / float(2**53)


def keyed_uniform_vectors(ids: np.ndarray, seed: int, width: int) -> np.ndarray:
    """Draw ``width`` independent samples per id using :func:`keyed_uniform`."""
    return np.column_stack(
        [keyed_uniform(ids, seed, stream) for stream in range(width)]
    )
