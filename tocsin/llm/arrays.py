"""NumPy utilities for variable-length segments (ragged arrays) and hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Number of 64-bit values that fit in the CPU cache along with their temporaries.
CACHE_BLOCK_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def hash_segments(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute an order-sensitive hash of each segment of unsigned 64-bit values. Segments may overlap."""
    hashes = np.empty(len(starts), np.uint64)
    for block in slice_by_weight(lengths, CACHE_BLOCK_SIZE):
        positions = concat_ranges(0, lengths[block])
        keys = (positions.view(np.uint64) + ((seed << 32) + 1)) * GOLDEN_RATIO_64
        terms = mix64(
            values[np.repeat(starts[block], lengths[block]) + positions] + keys
        )
        hashes[block] = segment_sums(terms, lengths_to_offsets(lengths[block]))
    return hashes


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). ``roots`` maps each item to the smallest member of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


class SortedHashMap:
    """A read-only map from distinct 64-bit keys to numbers, backed by a sorted array of key hashes.

    The hash is bijective, so keys never collide, and uniform, so its top bits give the starting position for probing.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(hashes)
        bits = len(keys).bit_length() + 1
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._values = np.append(values[order], values.dtype.type(default))
        self._shift = 64 - bits
        self._starts = np.searchsorted(
            self._hashes, np.arange(1 << bits, dtype=np.uint64) << self._shift
        )
        self._starts = self._starts.astype(np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or the default if the key is missing."""
        key_hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        positions = self._starts[(key_hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[positions] < key_hashes)
        while pending.size:
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < key_hashes[pending]]
        return np.where(
            self._hashes[positions] == key_hashes,
            self._values[positions],
            self._values[-1],
        )
