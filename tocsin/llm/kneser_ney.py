"""Character language models with interpolated Kneser-Ney smoothing.

Each n-gram is packed into a 64-bit integer as four 16-bit symbols, with the oldest in the lowest bits. A right shift
backs off to a lower-order n-gram, and masking out the newest symbol gives the context.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from tocsin.llm.arrays import SortedHashMap
from tocsin.llm.texts import to_code_points, wrap_texts, parts

ORDER = 4

_SYMBOL_BITS = 16
_SEPARATOR = ord(" ")

# Letters that don't fit in 16 bits are mapped into the surrogate range, which never occurs in valid text.
_SURROGATES = range(0xD800, 0xE000)


def build_symbol_table() -> np.ndarray:
    """Map code points to symbols: lowercase letters and combining marks, and treat everything else as a separator."""
    table = np.full(sys.maxunicode + 1, _SEPARATOR, np.uint16)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower
                if lower >> _SYMBOL_BITS == 0
                else _SURROGATES[lower % len(_SURROGATES)]
            )
    return table


def extract_char_ngrams(
    symbol_table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and word end, and each text's offset into them."""
    code_points, offsets = to_code_points(wrap_texts(texts, " " * (ORDER - 1), " "))
    symbols = symbol_table[code_points]
    is_predicted = _is_predicted(symbols)
    keep_mask = is_predicted.copy()
    keep_mask[offsets[:-1, None] + np.arange(ORDER - 1)] = True
    symbols = symbols[keep_mask]
    is_predicted = is_predicted[keep_mask]
    pad_starts = np.flatnonzero(np.append(~is_predicted, True))[:: ORDER - 1]
    return _sliding_windows(symbols)[is_predicted[ORDER - 1 :]], pad_starts - (
        ORDER - 1
    ) * np.arange(len(pad_starts))


def iter_ngram_chunks(
    symbol_table: np.ndarray, block: pa.Array, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`extract_char_ngrams`, but stream a single long text in chunks, carrying context between them."""
    if len(block) != 1:
        yield extract_char_ngrams(symbol_table, block)
        return
    symbols = np.full(ORDER - 1, _SEPARATOR, np.uint16)
    for chunk in chain(parts(block, chunk_bytes), [pa.array([" "])]):
        symbols = np.append(
            symbols[1 - ORDER :], symbol_table[to_code_points(chunk)[0]]
        )
        symbols = symbols[
            _is_predicted(symbols) | (np.arange(len(symbols)) < ORDER - 1)
        ]
        yield (grams := _sliding_windows(symbols)), np.array([0, len(grams)])


class KneserNey:
    """A single-language model, estimated from the counts of its distinct highest-order n-grams.

    Each order stores two sorted hash maps: the discounted probability of each n-gram and the backoff weight of each
    context. Lower orders use continuation counts (the number of distinct contexts) instead of raw frequencies.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self._orders, grams = [], grams.view(np.uint64)
        for order in range(ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 3) / (n1 + 2 * n2 + 4)
            contexts, context_idx, num_successors = np.unique(
                _ngram_context(grams, order), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = SortedHashMap(
                grams, ((counts - discount) / totals[context_idx]).astype(np.float32), 0
            )
            backoff_weights = SortedHashMap(
                contexts, (discount * num_successors / totals).astype(np.float32), 1
            )
            self._orders.insert(0, (discounted_probs, backoff_weights))
            grams, counts = np.unique(grams >> _SYMBOL_BITS, return_counts=True)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given its context."""
        probs = np.full(len(grams), 2.0**-_SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(self._orders, 1):
            suffixes = grams.view(np.uint64) >> _SYMBOL_BITS * (ORDER - order)
            probs = (
                discounted_probs.get(suffixes)
                + backoff_weights.get(_ngram_context(suffixes, order)) * probs
            )
        return -np.log2(probs)


def _is_predicted(symbols: np.ndarray) -> np.ndarray:
    return (symbols != _SEPARATOR) | np.append(False, symbols[:-1] != _SEPARATOR)


def _sliding_windows(symbols: np.ndarray) -> np.ndarray:
    return np.ndarray(len(symbols) - ORDER + 1, "<i8", symbols, strides=symbols.strides)


def _ngram_context(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & (1 << _SYMBOL_BITS * (order - 1)) - 1
