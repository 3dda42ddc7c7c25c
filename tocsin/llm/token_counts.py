"""Count SentencePiece tokens without materializing them, using dynamic programming over a trie.

The best segmentation of a prefix doesn't depend on what follows it. A block's distinct pre-tokens are therefore stored
in a trie, each node's forward score and token count are computed once, and counts are read from the terminal nodes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tocsin.llm.arrays import lengths_to_offsets, segment_sums
from tocsin.llm.pieces import (
    BLOCK_BYTES,
    BREAK_SYMBOL,
    NO_PIECE,
    Lattice,
    PieceModel,
    fallback_lengths,
)
from tocsin.llm.texts import to_code_points, map_text_blocks

_ALPHABET_SIZE = BREAK_SYMBOL + 1


def count_tokens(text: Column | str, model: PieceModel) -> Column:
    """Return the exact token count of a text of any length, or 0 if it is null or empty. Requires no shuffle."""
    return map_text_blocks(partial(count_block, model), "bigint", text, BLOCK_BYTES)


def count_block(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Return the token count of each text in a block."""
    pre_tokens, text_offsets = model.pre_tokens(texts)
    trie, level_offsets, terminals = build_prefix_trie(pre_tokens.dictionary)
    backpointers = model.forward(trie, level_offsets[1:])
    counts = np.where(trie.last_piece == NO_PIECE, fallback_lengths(trie.symbol), 1)
    for level in map(slice, level_offsets[1:-1], level_offsets[2:]):
        counts[level] += counts[backpointers[level]]
    terminal_counts = counts[terminals]
    return pa.array(
        segment_sums(terminal_counts[pre_tokens.indices.to_numpy()], text_offsets)
    )


def build_prefix_trie(words: pa.Array) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return a level-ordered trie of non-empty words, its level offsets, and each word's terminal node."""
    code_points, offsets = to_code_points(words)
    nodes = np.zeros(len(words), np.int64)
    active_words = np.arange(len(words))
    levels, node_count = [np.array([BREAK_SYMBOL])], 1
    while active_words.size > 1:
        positions = offsets[active_words] + len(levels) - 1
        level, children = np.unique(
            nodes[active_words] * _ALPHABET_SIZE + code_points[positions],
            return_inverse=True,
        )
        nodes[active_words] = node_count + children
        levels.append(level)
        node_count += len(level)
        active_words = active_words[positions + 1 < offsets[active_words + 1]]
    widths = [len(level) for level in levels]
    # At most one word remains, so its suffix forms a chain with no branches.
    for word in active_words:
        suffix = code_points[offsets[word] + len(levels) - 1 : offsets[word + 1]]
        chain = np.append(nodes[word], node_count + np.arange(len(suffix)))
        levels.append(chain[:-1] * _ALPHABET_SIZE + suffix)
        nodes[word], widths = chain[-1], widths + [1] * len(suffix)
    parents, symbols = np.divmod(np.concatenate(levels), _ALPHABET_SIZE)
    return (
        Lattice(
            symbols, parents, np.zeros(len(symbols)), np.full(len(symbols), NO_PIECE)
        ),
        lengths_to_offsets(widths),
        nodes,
    )
