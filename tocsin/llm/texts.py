"""Helpers for passing text from Spark to NumPy in size-limited blocks, as bytes, code points or words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.llm.arrays import hash_segments, mix64, lengths_to_offsets, slice_by_weight

BLOCK_BYTES = 1 << 20


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF, returning one result per text.

    Each block holds up to ``block_bytes`` of texts, or a single oversized text. Nulls are replaced with empty strings
    and invalid UTF-8 bytes with U+FFFD.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_blocks(texts, block_bytes))

    return F.arrow_udf(process_batches, result_type)(
        F.coalesce(F.make_valid_utf8(text), F.lit(""))
    )


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield blocks of consecutive texts totalling at most ``max_bytes``. An oversized text gets its own block."""
    return (
        texts[chunk]
        for chunk in slice_by_weight(pc.binary_length(texts).to_numpy() + 1, max_bytes)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset."""
    utf32_bytes = str(to_byte_buffer(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to every text."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def parts(block: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split a single-text block into chunks of at most ``max_bytes``, after whitespace where possible.

    Other blocks are yielded unchanged.
    """
    if len(block) != 1:
        yield block
        return
    data, _ = to_byte_buffer(block)
    while len(data) > max_bytes:
        after_space = np.flatnonzero(is_space(data[:max_bytes])) + 1
        split_at = (
            after_space[-1]
            if after_space.size
            else np.flatnonzero(data[: max_bytes + 1] >> 6 != 2)[-1]
        )
        yield from_bytes(data, np.array([0, split_at]))
        data = data[split_at:]
    yield from_bytes(data, np.array([0, len(data)]))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


class TokenizedWords(NamedTuple):
    """The byte range and hash of each word, and each text's offset into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def tokenize_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedWords:
    """Split texts on ASCII whitespace and hash every word eight bytes at a time."""
    in_word = np.pad(~is_space(data), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])

    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = uint64_view[
        np.repeat(starts - 8 * chunk_offsets[:-1], chunk_counts)
        + 8 * np.arange(chunk_offsets[-1])
    ]
    chunks[chunk_offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    hashes = mix64(
        hash_segments(chunks, chunk_offsets[:-1], chunk_counts)
        + lengths.view(np.uint64)
    )
    return TokenizedWords(starts, ends, hashes, np.searchsorted(starts, offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
