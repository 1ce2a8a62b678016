"""NumPy helpers for ragged arrays, shared by executor-side code."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(changes(values))
    return starts, np.diff(starts, append=len(values))


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of non-negative integers and their counts."""
    right_bits = int(right.max(initial=0)).bit_length()
    pairs = np.sort(left.astype(np.int64) << right_bits | right)
    starts, counts = run_lengths(pairs)
    return pairs[starts] >> right_bits, pairs[starts] & ((1 << right_bits) - 1), counts


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse permutation."""
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Apply `np.minimum` or `np.maximum` over each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def find_minima_positions(
    values: np.ndarray, minima: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the positions of the `sliding_reduce` window minima. Values must be non-negative."""
    if not len(minima):
        return np.empty(0, np.int64)
    return np.flatnonzero(
        values
        == sliding_reduce(np.maximum, np.pad(minima, window_size - 1), window_size)
    )


def group_maxima(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the maximum of each group's non-negative values, or 0 for an empty group."""
    maxima = np.zeros(num_groups, values.dtype)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. The result is sorted."""
    stride = int(ends.max(initial=0)) + 1
    group_offsets = group_ids.astype(np.int64) * stride
    starts = np.sort(group_offsets + starts)
    ends = np.sort(group_offsets + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_start] // stride,
        starts[is_start] % stride,
        ends[np.roll(is_start, -1)] % stride,
    )


def build_list_array(
    group_ids: np.ndarray, values: pa.Array, num_groups: int
) -> pa.ListArray:
    """Build one list per group from values that are sorted by group."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(group_ids, minlength=num_groups)), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
