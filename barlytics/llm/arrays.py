"""NumPy helpers for hashing and ragged arrays.

A ragged array is a flat array plus offsets in `bounds`: row `i` is `flat[bounds[i]:bounds[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row bounds."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`; return one index per distinct value and each element's code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return unique_indices, codes


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `values` in `sorted_values` and return the indices of the matches in each array."""
    positions = np.searchsorted(sorted_values, values)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == values[in_bounds]]
    return matched, positions[matched]


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively to 64 bits using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class RangeHasher:
    """Computes a position-independent polynomial hash of any array range in constant time."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._powers = np.full(self._size + 1, _HASH_BASE, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(self._size + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = np.uint64(pow(_HASH_BASE, -self._size, 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[
            self._size - starts
        ]
        return mix(shifted * self._unshift + (ends - starts).astype(np.uint64))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary column containing each row's raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def get_byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and row bounds of an Arrow string or binary column."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[flag_run_starts(sorted_values)]
