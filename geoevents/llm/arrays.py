"""NumPy helpers for ragged arrays: many short lists concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def argsort_with_run_starts(
    keys: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Argsort by multiple unsigned keys. Returns the sort order and the start of each run of equal keys in it.

    Keys are packed in pairs into one integer, so each must fit in 32 bits unless there is only one key.
    """
    packed_key = (
        keys[0] if len(keys) == 1 else keys[0].astype(np.uint64) << 32 | keys[1]
    )
    order = np.argsort(packed_key)
    starts = find_run_starts(packed_key[order])
    if len(keys) <= 2:
        return order, starts
    suborder, starts = argsort_with_run_starts(
        [
            parent_indices(np.diff(starts, append=len(order))),
            *(key[order] for key in keys[2:]),
        ]
    )
    return order[suborder], starts


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices in ascending order. Labels are small non-negative integers."""
    downcast_labels = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast_labels, kind="stable")
    starts = find_run_starts(downcast_labels[order])
    return zip(downcast_labels[order[starts]].tolist(), np.split(order, starts[1:]))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a value except the first."""
    order = np.argsort(values)
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.minimum.reduceat(order, find_run_starts(values[order]))] = False
    return is_duplicate


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices of total size at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of equal-length integer columns. The hash depends on column order."""
    hashes = GOLDEN_GAMMA
    for column in columns:
        hashes = np.add(hashes, column, dtype=np.uint64, casting="unsafe")
        hashes *= FIRST_MULTIPLIER
        hashes ^= hashes >> 32
    hashes *= SECOND_MULTIPLIER
    hashes ^= hashes >> 29
    return hashes
