"""SentencePiece encoding (streaming Viterbi) and decoding.

The search consumes symbols as a stream. Only boundaries within the maximum piece length of the latest symbol can
still be extended. When their backpointer paths converge on one boundary, the token ids up to that point are final:
they are committed and the window advances. Many streams run in lockstep so that NumPy can vectorize each step, and
pre-tokens are deduplicated within a block before encoding. No shuffle is required.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.llm.arrays import lengths_to_offsets, slice_by_weight
from tocsin.llm.pieces import (
    BLOCK_BYTES,
    BREAK_SYMBOL,
    NO_PIECE,
    Lattice,
    PieceModel,
    fallback_lengths,
)
from tocsin.llm.texts import (
    to_byte_buffer,
    to_code_points,
    to_list_array,
    map_text_blocks,
)

_MAX_STREAMS = 4096
_MIN_STREAM_SYMBOLS = 64

# Symbols per read, for each stream and across all streams. Whichever gives the larger read applies.
_READ_SIZE_PER_STREAM = 32
_TOTAL_READ_SIZE = 2048

# Sentinel for a symbol that does not end a piece.
_INSIDE_PIECE = -2


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode a text of any length as token ids, without truncation or BOS/EOS tokens.

    Null and empty texts produce no ids. If two segmentations tie on score, the one with the longer last piece is used.
    """
    return map_text_blocks(
        partial(encode_block, model), "array<int>", text, BLOCK_BYTES
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null array decodes to an empty string, and null ids and control ids are skipped.

    Out-of-vocabulary ids and byte ids that form invalid UTF-8 become U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_block(model, id_lists)

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_with_round_trip_check(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of the ``ids`` from :func:`encode` and ``round_trip``, true if they decode back to the text."""

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = encode_block(model, texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decode_block(model, ids), texts)], ["ids", "round_trip"]
        )

    return map_text_blocks(
        encode_and_check,
        "struct<ids: array<int>, round_trip: boolean>",
        text,
        BLOCK_BYTES,
    )


def encode_block(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each text in a block as a list of token ids."""
    pre_tokens, text_offsets = model.pre_tokens(texts)
    code_points, offsets = to_code_points(pre_tokens.dictionary)
    symbols = np.insert(code_points, offsets[:-1], BREAK_SYMBOL)
    bounds = offsets + np.arange(len(offsets))
    best_pieces = _find_best_pieces(model, symbols, bounds)

    is_unknown = (best_pieces == NO_PIECE) & (symbols != BREAK_SYMBOL)
    id_counts = (best_pieces >= 0).astype(np.int64)
    id_counts[is_unknown] = fallback_lengths(symbols[is_unknown])
    ids = np.repeat(best_pieces, id_counts)
    ids[ids == NO_PIECE] = model.byte_ids[
        np.frombuffer(str(symbols[is_unknown], "utf-32-le").encode(), np.uint8)
    ]

    encoded_pre_tokens = to_list_array(ids, lengths_to_offsets(id_counts)[bounds]).take(
        pre_tokens.indices
    )
    return to_list_array(
        encoded_pre_tokens.values, encoded_pre_tokens.offsets.to_numpy()[text_offsets]
    )


def decode_block(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids in a block to text."""
    vocab_size = len(model.spellings)
    piece_texts = pa.concat_arrays(
        [model.spellings, pa.array(["\N{REPLACEMENT CHARACTER}"], model.spellings.type)]
    )
    lengths, texts = pc.list_value_length(id_lists).fill_null(0).to_numpy(), []
    for chunk in slice_by_weight(lengths, BLOCK_BYTES // 4):
        ids = id_lists[chunk].flatten()
        out_of_range = pc.or_(pc.less(ids, 0), pc.greater(ids, vocab_size))
        data, offsets = to_byte_buffer(
            piece_texts.take(pc.if_else(out_of_range, vocab_size, ids))
        )
        texts += [
            str(part, "utf-8", "replace")
            for part in np.split(data, offsets[np.cumsum(lengths[chunk])[:-1]])
        ]
    return pa.array(
        [text.removeprefix(" " * model.leading_space) for text in texts], pa.string()
    )


class ViterbiWindow:
    """Uncommitted Viterbi state for a batch of streams, with one row per position and one column per stream.

    The window covers the maximum piece length, the latest read, and any range where surviving paths still diverge.
    """

    def __init__(self, model: PieceModel, num_streams: int):
        self._model = model
        self._reach = int(model.lengths.max())
        self._first_position = 0
        self._symbol = np.full((1, num_streams), BREAK_SYMBOL)
        self._score = np.zeros((1, num_streams))
        self._last_piece = np.full((1, num_streams), NO_PIECE)
        self.committed = np.zeros(num_streams, np.int64)

    def __len__(self) -> int:
        return len(self._symbol)

    def read(self, symbols: np.ndarray) -> None:
        """Append rows of symbols and extend the best paths with a forward pass."""
        num_rows, num_streams = self._symbol.shape
        self._symbol = np.concatenate([self._symbol, symbols])
        self._score = np.concatenate([self._score, np.empty(symbols.shape)])
        self._last_piece = np.concatenate(
            [self._last_piece, np.empty(symbols.shape, np.int64)]
        )
        previous = np.arange(self._symbol.size) - num_streams
        lattice = Lattice(
            self._symbol.ravel(),
            previous,
            self._score.ravel(),
            self._last_piece.ravel(),
        )
        self._model.forward(lattice, np.arange(num_rows, len(self) + 1) * num_streams)

    def commit(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Commit the newly finalized pieces and return their streams, end positions and ids."""
        converged_rows = self._convergence()
        streams = np.arange(len(converged_rows))
        rows = converged_rows
        results = [(streams[:0],) * 3]
        while (
            is_uncommitted := rows + self._first_position > self.committed[streams]
        ).any():
            streams = streams[is_uncommitted]
            rows = rows[is_uncommitted]
            pieces = self._last_piece[rows, streams]
            results.append((streams, rows + self._first_position, pieces))
            rows = rows - self._model.lengths[pieces]
        self.committed = converged_rows + self._first_position
        return tuple(map(np.concatenate, zip(*results)))

    def retain(self, stream_mask: np.ndarray) -> None:
        """Keep only the streams selected by the mask, and drop the positions that all of them have committed."""
        self.committed = self.committed[stream_mask]
        num_dropped = int(self.committed.min()) - self._first_position
        self._first_position += num_dropped
        self._symbol, self._score, self._last_piece = (
            np.ascontiguousarray(rows[num_dropped:, stream_mask])
            for rows in (self._symbol, self._score, self._last_piece)
        )

    def _convergence(self) -> np.ndarray:
        """Return, for each stream, the latest row shared by the backpointer paths of all extendable boundaries."""
        streams = np.arange(len(self.committed))
        heads = np.tile(
            np.arange(max(len(self) - self._reach, 0), len(self))[:, None], len(streams)
        )
        while (is_ahead := heads > heads.min(axis=0)).any():
            heads -= is_ahead * self._model.lengths[self._last_piece[heads, streams]]
        return heads[0]


def _find_best_pieces(
    model: PieceModel, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the piece on the best path that ends at each symbol. Streams are split only at ``bounds``."""
    best_pieces = np.full(len(symbols), _INSIDE_PIECE, np.int32)
    if not symbols.size:
        return best_pieces
    stride = max(len(symbols) // _MAX_STREAMS, _MIN_STREAM_SYMBOLS)
    starts = np.unique(
        bounds[np.searchsorted(bounds, np.arange(0, len(symbols), stride), "right") - 1]
    )
    lengths = np.diff(starts, append=len(symbols))
    window = ViterbiWindow(model, len(starts))
    positions = np.zeros((1, 1), np.int64)
    while True:
        positions = (
            positions[-1]
            + 1
            + np.arange(max(_READ_SIZE_PER_STREAM, _TOTAL_READ_SIZE // len(starts)))[
                :, None
            ]
        )
        window.read(
            np.where(
                positions < lengths,
                symbols.take(starts + positions, mode="clip"),
                BREAK_SYMBOL,
            )
        )
        streams, ends, pieces = window.commit()
        in_bounds = ends < lengths[streams]
        best_pieces[(starts[streams] + ends)[in_bounds]] = pieces[in_bounds]
        is_active = window.committed < lengths - 1
        if not is_active.any():
            return best_pieces
        window.retain(is_active)
        starts = starts[is_active]
        lengths = lengths[is_active]
