"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Sequence ``i`` occupies ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each sequence, returning zero for empty ones."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Sum ``counts`` by group id."""
    return np.bincount(group_ids, counts, min_length).astype(np.int64)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices. Keys must be non-negative.

    Sorting keys with their positions packed into the low bits is about twice as fast as argsort.
    """
    position_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + position_bits - 64, 0)
    packed = keys.view(np.uint64) >> truncated_bits << position_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << position_bits) - 1).view(np.int64)
    sorted_keys = keys[order]
    if truncated_bits and (sorted_keys[1:] < sorted_keys[:-1]).any():
        corrected_order = np.argsort(sorted_keys, kind="stable")
        order = order[corrected_order]
        sorted_keys = sorted_keys[corrected_order]
    offsets = run_offsets(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = segment_ids(np.diff(offsets))
    return sorted_keys[offsets[:-1]], inverse


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [values[1:] != values[:-1] for values in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def interval_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals covering each position in ``[0, size)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag the sorted matches a greedy left-to-right scan selects. Only overlaps need the loop."""
    is_selected = np.ones(len(starts), bool)
    is_selected[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    last_end = 0
    for index in np.flatnonzero(~is_selected).tolist():
        if is_selected[index - 1]:
            last_end = ends[index - 1]
        is_selected[index] = starts[index] >= last_end
    return is_selected


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix."""
    return list_values(lists)[0].astype(np.float64).reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
