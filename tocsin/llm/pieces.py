"""A SentencePiece vocabulary and the Viterbi forward pass that scores segmentations of a text.

A unigram model selects the segmentation with the highest total piece score. A BPE model selects the one produced by
its merges, which is the only segmentation where every adjacent pair is unchanged when re-encoded in isolation. One
forward pass therefore handles both model types: for BPE it skips transitions between all other pairs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

from tocsin.llm.arrays import GOLDEN_RATIO_64, SortedHashMap
from tocsin.llm.texts import to_byte_buffer, wrap_texts, from_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# Use large blocks, since each distinct pre-token is processed once per block.
BLOCK_BYTES = 1 << 22

# Sentinel placed before every pre-token. It is outside the Unicode range, so no piece contains it.
BREAK_SYMBOL = 0x110000
NO_PIECE = -1

_SYMBOL_BITS = 21
_MEMO_BITS = 20

# Steps with at most this many boundaries aren't worth vectorising. Very long pre-tokens produce many such steps.
_NARROW_STEP = 4


class _MergeOrder:
    """Determines which pieces of a BPE vocabulary can be adjacent in an encoding."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self.reachable: dict[str, int] = {}
        self._size = len(scores)
        self._history_at = np.zeros(self._size, np.int64)
        piece_scores = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        history, pair_scores = [], {}
        for piece, piece_id in ids.items():
            self._history_at[piece_id] = len(history)
            symbols = list(piece)
            while True:
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-np.inf)
                history.append((ids[symbols[0]], ids[symbols[-1]], best_score))
                if best_score == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair_scores[
                        ids[piece[:split]] * self._size + ids[piece[split:]]
                    ] = scores[piece_id]
        self._first, self._last, self._next_merge = map(np.array, zip(*history))
        pairs = np.fromiter(pair_scores, np.int64)
        self._pair_scores = SortedHashMap(
            pairs, np.fromiter(pair_scores.values(), float), -np.inf
        )

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right piece can follow its left piece. Any piece can follow ``NO_PIECE``."""
        pairs = (left + 1) * self._size + right
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._memo[slots]
        if (misses := np.flatnonzero(entries >> 1 != pairs)).size:
            entries[misses] = self._memo[slots[misses]] = pairs[
                misses
            ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges that build both pieces and check that no merge across their boundary takes priority."""
        is_separate = np.ones(len(left), bool)
        pending = np.flatnonzero(left != NO_PIECE)
        left = self._history_at[left[pending]]
        right = self._history_at[right[pending]]
        while pending.size:
            cross_score = self._pair_scores.get(
                self._last[left] * self._size + self._first[right]
            )
            left_score = self._next_merge[left]
            right_score = self._next_merge[right]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            pending = pending[active]
        return is_separate


@dataclass
class Lattice:
    """Symbol boundaries, each with its preceding symbol, its previous boundary and the best path ending there."""

    symbol: np.ndarray
    previous: np.ndarray
    score: np.ndarray
    last_piece: np.ndarray


class PieceModel:
    """A unigram or BPE model with byte fallback and no text normalisation.

    Other models are rejected because they can't round-trip text losslessly. For the same reason U+2581, which
    SentencePiece uses as its space marker, is treated as an unknown character.
    """

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if (
            normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not trainer.byte_fallback
        ):
            raise ValueError(
                "the model must keep text as it is, and fall back to bytes"
            )
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "the model must be a unigram or BPE model whose pieces start with their space"
            )

        ids, piece_bytes = {}, []
        self.byte_ids = np.zeros(256, np.int32)
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
                ids[piece] = piece_id
                piece_bytes.append(piece.encode())
            elif entry.type == piece_types.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                self.byte_ids[byte] = piece_id
                piece_bytes.append(bytes([byte]))
            elif entry.type in (piece_types.CONTROL, piece_types.UNKNOWN):
                piece_bytes.append(
                    trainer.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
            else:
                raise ValueError(
                    f"piece {entry.piece!r} is user-defined or unused, which isn't supported"
                )
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a piece must be a piece itself")

        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.leading_space = normalizer.add_dummy_prefix
        # The extra last entry is the length of NO_PIECE.
        self.lengths = np.ones(len(piece_bytes) + 1, np.int64)
        self.lengths[list(ids.values())] = [len(piece) for piece in ids]
        self._scores = np.array([entry.score for entry in model.pieces])
        self._merges = (
            _MergeOrder(ids, self._scores.tolist())
            if trainer.model_type == trainer.BPE
            else None
        )
        self._children, self._piece_at = _build_reversed_trie(
            self._merges.reachable if self._merges else ids
        )
        self._separable = _build_separable_byte_table(ids)

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries no piece can span. Return the pre-tokens and each text's offset into them."""
        if self.leading_space:
            texts = pc.if_else(pc.equal(texts, ""), texts, wrap_texts(texts, " ", ""))
        data, offsets = to_byte_buffer(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return from_bytes(data, splits).dictionary_encode(), np.searchsorted(
            splits, offsets
        )

    def forward(self, lattice: Lattice, steps: np.ndarray) -> np.ndarray:
        """Find the best path to every boundary from ``steps[0]`` on, and return each boundary's backpointer.

        Boundaries between consecutive ``steps`` depend only on earlier steps and are processed as a batch. Step widths
        must be non-increasing. A boundary where no piece ends follows an unknown symbol. All paths pass through it,
        so the score resets there.
        """
        source, target, piece = self._edges(lattice, np.arange(steps[0], steps[-1]))
        score = lattice.score
        last_piece = lattice.last_piece
        backpointers = lattice.previous.copy()
        score[steps[0] :], last_piece[steps[0] :] = 0, NO_PIECE
        score[target] = -np.inf
        batch_offsets = np.searchsorted(
            target, steps[: np.count_nonzero(np.diff(steps) > _NARROW_STEP) + 1]
        ).tolist()
        for low, high in pairwise(batch_offsets):
            edges = slice(low, high)
            if self._merges:
                edges = low + np.flatnonzero(
                    self._merges.allows(last_piece[source[edges]], piece[edges])
                )
            starts = source[edges]
            ends = target[edges]
            pieces = piece[edges]
            totals = score[starts] + self._scores[pieces]
            np.maximum.at(score, ends, totals)
            is_best = totals == score[ends]
            last_piece[ends[is_best]], backpointers[ends[is_best]] = (
                pieces[is_best],
                starts[is_best],
            )

        can_follow = cache(
            lambda *pair: not self._merges
            or self._merges.allows(*np.array(pair)[:, None])[0]
        )
        score, last_piece, backpointers, piece_scores = map(
            memoryview, (score, last_piece, backpointers, self._scores)
        )
        for start, end, piece_id in zip(
            *(
                memoryview(column[batch_offsets[-1] :])
                for column in (source, target, piece)
            )
        ):
            if (
                can_follow(last_piece[start], piece_id)
                and (total := score[start] + piece_scores[piece_id]) >= score[end]
            ):
                score[end], last_piece[end], backpointers[end] = total, piece_id, start
        return np.asarray(backpointers)

    def _edges(
        self, lattice: Lattice, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece ending at these boundaries, sorted by end and then length."""
        matches = [(ends[:0],) * 3]
        starts = ends
        nodes = np.zeros_like(ends)
        while ends.size:
            nodes = self._children.get(nodes << _SYMBOL_BITS | lattice.symbol[starts])
            active = np.flatnonzero(nodes > 0)
            starts = lattice.previous[starts[active]]
            ends = ends[active]
            nodes = nodes[active]
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces != NO_PIECE)
            matches.append((starts[terminal], ends[terminal], pieces[terminal]))
        starts, ends, pieces = map(np.concatenate, zip(*matches))
        order = np.argsort(ends, kind="stable")
        return starts[order], ends[order], pieces[order]


def fallback_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the number of byte fallback tokens each symbol needs if no piece covers it."""
    return np.where(
        symbols == BREAK_SYMBOL,
        0,
        1 + np.searchsorted([0x80, 0x800, 0x10000], symbols, "right"),
    )


def _build_reversed_trie(ids: dict[str, int]) -> tuple[SortedHashMap, np.ndarray]:
    """Build a trie of reversed pieces. Return the (node, symbol) to child map and the piece id at each node."""
    children, piece_by_node = {}, {}
    for piece, piece_id in ids.items():
        node = 0
        for character in reversed(piece):
            node = children.setdefault(
                node << _SYMBOL_BITS | ord(character), len(children) + 1
            )
        piece_by_node[node] = piece_id
    pieces = np.array(
        [piece_by_node.get(node, NO_PIECE) for node in range(len(children) + 1)]
    )
    return (
        SortedHashMap(
            np.fromiter(children, np.int64), np.fromiter(children.values(), np.int64), 0
        ),
        pieces,
    )


def _build_separable_byte_table(ids: dict[str, int]) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split: never adjacent within a character or a piece."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
        separable[pair] = False
    return separable.ravel()
