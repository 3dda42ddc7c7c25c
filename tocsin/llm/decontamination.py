"""Benchmark decontamination: find and remove passages that a training corpus shares with a benchmark.

Each task groups its texts into shards of a few megabytes, builds a word-level FM-index per shard, and searches it
for every benchmark window (word n-gram). Words are compared by bytes, never by hash, and texts are never shuffled.

The benchmark is sent to the tasks in size-bounded blocks, and the corpus is scanned once per block. Searching for a
full block costs several times as much as indexing a shard, so caching the indexes between blocks would not pay off.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.evaluation import with_pushdown_barrier
from tocsin.llm.addresses import AddressedTable, unique_column_name
from tocsin.llm.arrays import (
    CACHE_BLOCK_SIZE,
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_by_weight,
)
from tocsin.llm.fm_index import END_MARKER, FMIndex
from tocsin.llm.texts import to_byte_buffer, from_bytes, to_list_array, map_text_blocks
from tocsin.scratch import materialize

SHARD_BYTES = 4 << 20

# Lowercases ASCII letters and maps word separators (all non-alphanumeric ASCII bytes) to 0.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# Spans are stored as sorted arrays of starts and stops. Each bound has a word offset and a byte offset.
_SPAN_BOUNDS_SCHEMA = "array<struct<word: int, byte: int>>"
_MATCHES_SCHEMA = f"struct<words: bigint, starts: {_SPAN_BOUNDS_SCHEMA}, stops: {_SPAN_BOUNDS_SCHEMA}, items: array<string>>"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove from each ``text`` every run of ``window`` consecutive words found in a benchmark item's ``text``.

    Texts are searched in full. An item shorter than ``window`` is a single window, and an item with no words has
    none. A word is a run of ASCII digits, ASCII letters (case-insensitive) and non-ASCII characters.

    Adds four columns: ``n_words`` (word count), ``n_hit`` (number of words removed), ``removed_spans`` (byte offsets
    into the original text) and ``items`` (distinct ``item_id`` values of the matched items, sorted as strings).
    Overlapping or adjacent matches are merged into one span.

    A null text has no words and stays null. Matches of an item with a null id are removed but not listed. Duplicate
    items count once, duplicate documents get the same result, and an empty benchmark removes nothing. A text larger
    than the shard size gets its own shard. Other columns pass through unless they share a name with an added column.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def search(block: DataFrame) -> Column:
        return map_text_blocks(
            partial(search_shard, BenchmarkWindows.of(block.toArrow(), window)),
            _MATCHES_SCHEMA,
            "text",
            SHARD_BYTES,
        )

    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    matches_col = unique_column_name(docs, "_found")
    if earlier_blocks:
        table = AddressedTable.of(docs)
        block_results = (
            with_pushdown_barrier(table.select("text"), "found", search(block)).drop(
                "text"
            )
            for block in earlier_blocks
        )
        hits = reduce(
            DataFrame.union,
            (materialize(df.filter("size(found.starts) > 0")) for df in block_results),
        )
        hits_by_row = hits.groupBy("row").agg(F.collect_list("found").alias("parts"))
        rows = table.annotate(
            hits_by_row,
            lambda annotation: {
                matches_col: F.coalesce(annotation["parts"], F.array())
            },
        )
        rows = _merge_block_matches(
            with_pushdown_barrier(
                rows, matches_col, F.array_prepend(matches_col, search(last_block))
            ),
            matches_col,
        )
    else:
        rows = with_pushdown_barrier(docs, matches_col, search(last_block))

    matches = F.col(matches_col)
    starts = matches["starts"]
    stops = matches["stops"]
    span_lengths = F.zip_with(
        starts["word"], stops["word"], lambda start, stop: stop - start
    )
    output_columns = {
        "text": F.when(
            F.size(starts) > 0, _remove_spans(starts["byte"], stops["byte"])
        ).otherwise(F.col("text")),
        "n_words": matches["words"],
        "n_hit": F.aggregate(
            span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        ),
        "removed_spans": F.arrays_zip(
            starts["byte"].alias("start"), stops["byte"].alias("stop")
        ),
        "items": matches["items"],
    }
    return rows.withColumns(output_columns).drop(matches_col)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct ``(item, text)`` rows into blocks of at most ``block_bytes`` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.make_valid_utf8("text").alias("text"),
    )
    items, num_blocks = materialize(items.filter("text <> ''").distinct()), 1
    item_bytes = F.octet_length(F.concat_ws("", "item", "text"))
    while True:
        block_id = F.pmod(F.xxhash64("item", "text"), F.lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        if (max_size := block_sizes.agg(F.max("load")).first()[0] or 0) <= block_bytes:
            return [items.filter(block_id == i) for i in range(num_blocks)]
        num_blocks = num_blocks * max_size // block_bytes + 1


def _merge_block_matches(rows: DataFrame, name: str) -> DataFrame:
    """Merge the per-block matches in column ``name``. Once sorted, a span ends where ``starts[i + 1] > stops[i]``."""
    sorted_fields = (
        F.array_sort(F.flatten(F.col(name)[field])).alias(field)
        for field in ("starts", "stops", "items")
    )
    rows = with_pushdown_barrier(
        rows, name, F.struct(F.col(name)[0]["words"].alias("words"), *sorted_fields)
    )
    starts, stops = f"{name}.starts", f"{name}.stops"
    merge_expr = f"""struct(
        {name}.words,
        filter({starts}, (edge, at) -> nvl(edge.word > get({stops}, at - 1).word, true)) as starts,
        filter({stops}, (edge, at) -> nvl(edge.word < get({starts}, at + 1).word, true)) as stops,
        array_distinct({name}.items) as items)"""
    return with_pushdown_barrier(rows, name, F.expr(merge_expr))


def _remove_spans(starts: Column, stops: Column) -> Column:
    """Return ``text`` with the given byte ranges removed."""

    def concat_gaps(data: Column) -> Column:
        gaps = F.array_prepend(stops, 0), F.array_append(starts, F.length(data))
        return F.concat_ws(
            "",
            F.zip_with(
                *gaps,
                lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
            ),
        )

    # Bind the bytes to a lambda variable to avoid recomputing them for every gap.
    return F.transform(F.array(F.make_valid_utf8("text").cast("binary")), concat_gaps)[
        0
    ]


class _TokenizedTexts(NamedTuple):
    """A tokenized batch of texts: each word's vocabulary id and byte range, and each text's word offset."""

    numbers: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    data, offsets = to_byte_buffer(texts)
    normalized = data.tobytes().translate(_WORD_TRANSLATION_TABLE)
    in_word = np.pad(np.frombuffer(normalized, np.uint8) != 0, 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    stops = np.flatnonzero(is_boundary & in_word[:-1])
    words = from_bytes(
        np.frombuffer(normalized.translate(None, b"\0"), np.uint8),
        lengths_to_offsets(stops - starts),
    )
    encoded = words.dictionary_encode()
    return _TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        starts,
        stops,
        np.searchsorted(starts, offsets),
    )


@dataclass(frozen=True)
class BenchmarkWindows:
    """The sliding windows of a benchmark block, in groups of consecutive windows that share about half their words.

    For each group, ``starts`` holds the offset of its first window in ``words``, ``sizes`` the number of windows,
    ``lengths`` the window length, and ``items`` the index of its item in ``names``.
    """

    words: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window: int) -> BenchmarkWindows:
        block = block.sort_by("item")
        group_size = window // 2 + 1
        words = _tokenize(block["text"].combine_chunks())
        encoded_items = (
            block["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        word_counts = np.diff(words.offsets)
        window_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
        group_counts = -(-window_counts // group_size)
        item_idx = owners(group_counts)
        group_offsets = concat_ranges(0, group_counts) * group_size
        starts = words.offsets[item_idx] + group_offsets
        sizes = np.minimum(window_counts[item_idx] - group_offsets, group_size)
        group_fields = np.int32(
            [starts, sizes, np.minimum(word_counts, window)[item_idx]]
        )
        return cls(
            words.numbers,
            words.vocabulary,
            *group_fields,
            encoded_items.indices.to_numpy()[item_idx],
            encoded_items.dictionary,
        )

    def found_in(self, index: FMIndex, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the suffix array range start, occurrence count, length and item of each window found in the index.

        The phrase shared by all windows of a group is searched first, as a prefilter that eliminates most groups.
        """
        symbols = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(END_MARKER - 1)
            .to_numpy()
            + 1
        )[self.words]
        groups = np.flatnonzero(
            index.search(
                symbols, self.starts + self.sizes - 1, self.lengths - self.sizes + 1
            )[1]
        )
        starts, groups = concat_ranges(
            self.starts[groups], self.sizes[groups]
        ), np.repeat(groups, self.sizes[groups])
        range_starts, counts = index.search(symbols, starts, self.lengths[groups])
        return tuple(
            values[counts > 0]
            for values in (
                range_starts,
                counts,
                self.lengths[groups],
                self.items[groups],
            )
        )


def search_shard(windows: BenchmarkWindows, texts: pa.Array) -> pa.Array:
    """Index a shard and return each text's word count, merged match spans and matched benchmark items."""
    words = _tokenize(texts)
    index = FMIndex(np.insert(words.numbers + 1, words.offsets[1:], END_MARKER))
    range_starts, counts, lengths, items = windows.found_in(index, words.vocabulary)

    # Deduplicate identical windows so that each phrase is located once, however many items contain it.
    keys = range_starts << 32 | lengths
    order = np.argsort(keys)
    phrase_offsets = lengths_to_offsets(np.unique(keys, return_counts=True)[1])
    range_starts, counts, lengths = (
        values[order[phrase_offsets[:-1]]] for values in (range_starts, counts, lengths)
    )

    text_starts = words.offsets + np.arange(len(texts) + 1)
    match_stops = np.zeros(text_starts[-1], np.int64)
    match_keys = [np.zeros(0, np.int64)]
    for chunk in slice_by_weight(counts, 8 * CACHE_BLOCK_SIZE):
        phrases, positions = chunk.start + owners(counts[chunk]), index.locate(
            concat_ranges(range_starts[chunk], counts[chunk])
        )
        np.maximum.at(match_stops, positions, positions + lengths[phrases])
        match_keys.append(
            np.unique(
                np.searchsorted(text_starts, positions, "right") - 1 << 32 | phrases
            )
        )

    starts, stops = _merge_spans(match_stops)
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    span_offsets = np.searchsorted(starts, text_starts)

    def build_span_bounds(positions: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
        word = positions - text_starts[text_idx]
        byte = byte_offsets - to_byte_buffer(texts)[1][text_idx]
        return to_list_array(
            pa.record_batch(
                {"word": np.int32(word), "byte": np.int32(byte)}
            ).to_struct_array(),
            span_offsets,
        )

    fields = {
        "words": np.diff(words.offsets),
        "starts": build_span_bounds(starts, words.starts[starts - text_idx]),
        "stops": build_span_bounds(stops, words.stops[stops - text_idx - 1]),
        "items": _matched_item_names(
            np.concatenate(match_keys),
            len(texts),
            items[order],
            phrase_offsets,
            windows.names,
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _merge_spans(match_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the merged spans, given the stop of the longest match at each position."""
    starts = np.flatnonzero(match_stops)
    stops = np.maximum.accumulate(match_stops[starts])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def _matched_item_names(
    match_keys: np.ndarray,
    texts: int,
    items: np.ndarray,
    phrase_offsets: np.ndarray,
    names: pa.Array,
) -> pa.Array:
    """Return the names of the benchmark items matched by each text.

    ``match_keys`` are packed as ``text << 32 | phrase``. ``phrase_offsets`` holds each phrase's offset in ``items``.
    """
    match_keys = np.sort(match_keys)
    bounds = np.searchsorted(match_keys >> 32, np.arange(texts + 1))
    phrases = match_keys & 0xFFFFFFFF
    item_counts = np.zeros(texts, np.int64)
    name_indices = [np.zeros(0, np.int32)]
    for text_idx in np.flatnonzero(np.diff(bounds)):
        phrase_ids = phrases[bounds[text_idx] : bounds[text_idx + 1]]
        matched = np.unique(
            items[
                concat_ranges(
                    phrase_offsets[phrase_ids],
                    phrase_offsets[phrase_ids + 1] - phrase_offsets[phrase_ids],
                )
            ]
        )
        name_indices.append(matched[matched < len(names) - names.null_count])
        item_counts[text_idx] = len(name_indices[-1])
    return to_list_array(
        names.take(np.concatenate(name_indices)), lengths_to_offsets(item_counts)
    )
