"""A word-level FM-index over one shard of texts (Ferragina and Manzini, "Indexing Compressed Text").

Word ids start at 1, and 0 terminates each text. The index stores only the Burrows-Wheeler transform, in a wavelet
tree, and a sampled suffix array.
"""

from __future__ import annotations

import numpy as np

END_MARKER = 0

# Suffix array sampling interval, in words. Locating an unsampled suffix takes fewer LF-mapping steps than this.
SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words)
        self._before = np.cumsum(counts, dtype=np.int64) - counts

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        prefix_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree over a symbol sequence, least significant bit first, with one bit vector per level.

    The leaves are sorted by symbol, so descending from a position yields the count of all smaller symbols plus the
    rank of the symbol at that position. This sum is the LF-mapping used by the FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[RankBitVector, int]] = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = symbols & (1 << level) != 0
            left = np.flatnonzero(~bits)
            self._levels.append((RankBitVector(bits), len(left)))
            symbols = np.concatenate(
                [symbols.take(left), symbols.take(np.flatnonzero(bits))]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than each given symbol, plus its occurrences before the given position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, (bits, left_size) in enumerate(self._levels):
            goes_right = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(goes_right, left_size + ones, positions - ones)
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    End markers are ranked by position so that comparisons never cross into the next text.
    """
    ends = np.flatnonzero(symbols == END_MARKER)
    ranks = symbols.astype(np.int64) + len(ends)
    ranks[ends] = np.arange(len(ends))
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_length = 1
    while tied.size:
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        is_new_key = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_new_key
        )
        tied = tied[np.flatnonzero(~(is_new_key & np.append(is_new_key[1:], True)))]
        prefix_length = 2 * prefix_length
    return suffix_array


class FMIndex:
    """A phrase search index over word ids. Every text, including the last, must be followed by ``END_MARKER``."""

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        # Always sample the first word of a text so that LF-mapping never has to cross an end marker.
        is_sampled = (suffix_array % SAMPLE_RATE == 0) | (bwt == END_MARKER)
        self._size = len(symbols)
        self._transform = WaveletTree(bwt)
        self._sampled = RankBitVector(is_sampled)
        self._positions = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized backward search for the phrases ``symbols[start : start + length]``.

        Returns the start and size of each phrase's suffix array range. Within a phrase, ``END_MARKER`` represents
        an out-of-vocabulary word.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        active, num_matched = np.arange(len(starts)), 0
        while active.size:
            num_matched += 1
            query_symbols = symbols[starts[active] + lengths[active] - num_matched]
            low, high = self._transform.sorted_rank(
                bounds[:, active], query_symbols
            ) * (query_symbols != END_MARKER)
            bounds[:, active] = low, high
            active = active[(low < high) & (lengths[active] > num_matched)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, suffix_indices: np.ndarray) -> np.ndarray:
        """Map suffix array indices to sequence positions by following the LF-mapping to a sampled suffix."""
        positions = np.empty(len(suffix_indices), np.int64)
        pending = np.arange(len(suffix_indices))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.get(suffix_indices)
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(suffix_indices[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffix_indices = self._transform.sorted_rank(suffix_indices[~is_sampled])
        return positions
