"""Passage-level deduplication using a sliding window of sentences.

Each span of a few consecutive sentences is hashed, and the hashes are matched across the corpus. The first occurrence
of a span is kept; the sentences covered by later occurrences are removed. Only hashes and positions are shuffled.

If sentences are very long or unpunctuated, a duplicated passage may contain no such span. Only in that case are word
n-grams used instead. They are selected by content, so every duplicate yields the same fingerprints (Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.addresses import AddressedTable
from tocsin.llm.arrays import (
    CACHE_BLOCK_SIZE,
    hash_segments,
    owners,
    concat_ranges,
    slice_by_weight,
)
from tocsin.llm.texts import (
    TokenizedWords,
    to_byte_buffer,
    tokenize_words,
    to_list_array,
    map_text_blocks,
)
from tocsin.scratch import materialize

_SENTENCE_ENDS = list(b".!?")
_CLOSERS = list(b"\"')]")

_SPANS_SCHEMA = "array<struct<hash: bigint, check: int, from_sentence: int, to_sentence: int, from_byte: int, to_byte: int>>"


@dataclass(frozen=True)
class SpanRule:
    """Minimum span size: either ``sentences`` sentences and ``least_words`` words, or ``enough_words`` words.

    This excludes a few short phrases that recur by chance, but includes a single very long sentence. Only the shortest
    span starting at each sentence and the shortest ending at it are hashed, because these cover every longer span.

    A passage longer than ``enough_words`` words that contains no such span falls back to an n-gram of
    ``stretch_words`` words. Set it to None to disable the fallback and remove only whole sentences.
    """

    sentences: int = 3
    least_words: int = 20
    enough_words: int = 50
    stretch_words: int | None = 32

    def __post_init__(self):
        if (
            self.sentences < 1
            or self.stretch_words is not None
            and not 1 <= self.stretch_words <= self.enough_words
        ):
            raise ValueError(
                "a span needs a sentence, and a stretch between one word and enough_words"
            )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the spans of each text, each with a 96-bit hash of its words and its sentence and byte ranges."""
        data, offsets = to_byte_buffer(texts)
        words = tokenize_words(data, offsets)
        bounds = _find_sentence_offsets(data, words)
        text_bounds = np.searchsorted(bounds, words.offsets)
        word_to_sentence = owners(np.diff(bounds))
        sentence_to_text = owners(np.diff(text_bounds))

        extractors = (
            [self._sentence_runs, self._stretches]
            if self.stretch_words
            else [self._sentence_runs]
        )
        spans = np.concatenate(
            [extract(words, bounds, sentence_to_text) for extract in extractors], axis=1
        )
        starts, stops, hashes, checksums = spans[:, np.argsort(spans[0], kind="stable")]
        text_idx = sentence_to_text[word_to_sentence[starts]]
        word_starts = np.append(words.starts, len(data))
        int32_fields = {
            "check": checksums,
            "from_sentence": word_to_sentence[starts] - text_bounds[text_idx],
            "to_sentence": word_to_sentence[stops - 1] + 1 - text_bounds[text_idx],
            "from_byte": word_starts[starts] - offsets[text_idx],
            "to_byte": np.minimum(word_starts[stops], offsets[text_idx + 1])
            - offsets[text_idx],
        }
        fields = {"hash": hashes} | {
            name: values.astype(np.int32) for name, values in int32_fields.items()
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(starts, words.offsets),
        )

    def _sentence_runs(
        self, words: TokenizedWords, bounds: np.ndarray, sentence_to_text: np.ndarray
    ) -> np.ndarray:
        """Return the whole-sentence spans as four rows: start word offsets, stop word offsets and two hashes."""
        starts, stops = self._ranges(bounds)
        within_text = sentence_to_text[starts] == sentence_to_text[stops - 1]
        starts = starts[within_text]
        stops = stops[within_text]
        sentence_hashes = hash_segments(words.hashes, bounds[:-1], np.diff(bounds))
        return np.stack(
            [
                bounds[starts],
                bounds[stops],
                *_hash_spans(sentence_hashes, starts, stops),
            ]
        )

    def _stretches(
        self, words: TokenizedWords, bounds: np.ndarray, sentence_to_text: np.ndarray
    ) -> np.ndarray:
        """Select the minimum-hash n-gram of each passage that has no span between its inner sentence boundaries."""
        next_span_ends = bounds.take(
            np.append(self._stops(bounds), len(bounds))[1:], mode="clip"
        )
        start_limits = (
            np.minimum(next_span_ends, words.offsets[sentence_to_text + 1])
            - self.enough_words
        )
        passage_starts = concat_ranges(
            bounds[:-1], np.clip(start_limits - bounds[:-1], 0, np.diff(bounds))
        )

        prefix_sums = np.cumulative_sum(words.hashes, include_initial=True)
        rolling_hashes = (
            prefix_sums[self.stretch_words :] - prefix_sums[: -self.stretch_words]
        )
        window_size = self.enough_words + 2 - self.stretch_words
        is_selected = np.zeros(len(rolling_hashes), bool)
        for chunk in slice_by_weight(
            np.full(len(passage_starts), window_size), CACHE_BLOCK_SIZE
        ):
            is_selected[
                passage_starts[chunk]
                + sliding_window_view(rolling_hashes, window_size)[
                    passage_starts[chunk]
                ].argmin(axis=1)
            ] = True
        starts = np.flatnonzero(is_selected)
        stops = starts + self.stretch_words
        return np.stack([starts, stops, *_hash_spans(words.hashes, starts, stops)])

    def _ranges(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct sentence ranges of the shortest spans, given the sentences' word offsets."""
        n_sentences = len(bounds) - 1
        starts = np.concatenate(
            [np.arange(n_sentences), n_sentences - self._stops(-bounds[::-1])]
        )
        stops = np.concatenate(
            [self._stops(bounds), n_sentences - np.arange(n_sentences)]
        )
        packed_ranges = np.sort(
            (starts * len(bounds) + stops)[(starts >= 0) & (stops <= n_sentences)]
        )
        return np.divmod(
            packed_ranges[np.diff(packed_ranges, prepend=-1) > 0], len(bounds)
        )

    def _stops(self, bounds: np.ndarray) -> np.ndarray:
        """Return the stop index of the shortest span starting at each sentence; out of range if there is none."""
        stops = np.arange(len(bounds) - 1) + self.sentences
        stops = np.maximum(
            stops, np.searchsorted(bounds, bounds[:-1] + self.least_words)
        )
        return np.minimum(
            stops, np.searchsorted(bounds, bounds[:-1] + self.enough_words)
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from each ``text`` the sentences covered by a span that occurs earlier in the same or another text.

    A sentence ends at a line break or at a word ending in '.', '!' or '?', optionally followed by a closing quote or
    bracket. Spans match if their sentences have the same words, ignoring whitespace. The first occurrence is the one
    with the lowest ``doc_id``, nulls last; among duplicate rows, one is treated as first. No later duplicate of a
    passage longer than ``rule.enough_words`` words is left intact, regardless of where it starts and ends.

    All rows are preserved, and null texts remain null. Adds ``removed_sentences``, the number of fully or partially
    removed sentences, and ``removed_ranges``, the removed UTF-8 byte ranges of the original text. Existing columns with
    these names are overwritten; others pass through. Texts may be any length, and empty input yields empty output.
    """
    table = AddressedTable.of(docs)
    spans = materialize(
        table.select(
            "doc_id", F.inline(map_text_blocks(rule.spans, _SPANS_SCHEMA, "text"))
        )
    )
    ranges_to_remove = (
        find_duplicate_spans(spans)
        .groupBy("row")
        .agg(_merge_ranges("byte"), _merge_ranges("sentence"))
    )

    def build_output_columns(ranges: Column) -> dict[str, Column]:
        n_removed = F.aggregate(
            ranges["sentence"],
            F.lit(0),
            lambda acc, span: acc + span["stop"] - span["start"],
        )
        return {
            "text": F.when(ranges.isNull(), F.col("text")).otherwise(
                _remove_byte_ranges(F.col("text"), ranges["byte"])
            ),
            "removed_sentences": F.coalesce(n_removed, F.lit(0)),
            "removed_ranges": F.coalesce(ranges["byte"], F.array()),
        }

    return table.annotate(ranges_to_remove, build_output_columns)


def find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return all but the first span for each ``(hash, check)`` key, dropping the key columns.

    Each task marks the duplicates within its partition before the single shuffle. This avoids skew: however common a
    span is, only one occurrence per task is shuffled under its key.
    """
    sort_keys = F.asc_nulls_last("doc_id"), "row", "from_byte"
    marked = spans.sortWithinPartitions("hash", "check", *sort_keys).mapInArrow(
        settle_repeats, spans.schema
    )
    ranked = marked.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("hash", "check").orderBy(*sort_keys)),
    )
    return ranked.filter(F.isnull("check") | (F.col("place") > 1)).drop(
        "hash", "check", "place"
    )


def settle_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark each span that duplicates the previous one with a null ``check``, and replace its hash with its ``row``."""
    previous_key = None
    for batch in filter(len, batches):
        hashes, checksums, row_ids = (
            batch[name].to_numpy() for name in ("hash", "check", "row")
        )
        is_duplicate = np.append(
            (hashes[0], checksums[0]) == previous_key,
            (np.diff(hashes) == 0) & (np.diff(checksums) == 0),
        )
        previous_key = hashes[-1], checksums[-1]
        keys = {
            "hash": np.where(is_duplicate, row_ids, hashes),
            "check": pa.array(checksums, mask=is_duplicate),
        }
        yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | keys)


def _hash_spans(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[np.ndarray]:
    return [
        hash_segments(values, starts, stops - starts, seed).view(np.int64)
        for seed in (0, 1)
    ]


def _find_sentence_offsets(data: np.ndarray, words: TokenizedWords) -> np.ndarray:
    """Return the sentence boundaries as word offsets."""
    has_closer = np.isin(data[words.ends - 1], _CLOSERS) & (
        words.ends - words.starts > 1
    )
    is_boundary = np.append(
        True, np.isin(data[words.ends - 1 - has_closer], _SENTENCE_ENDS)
    )
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    is_boundary[words.offsets] = True
    return np.flatnonzero(is_boundary)


def _merge_ranges(unit: str) -> Column:
    """Merge ranges into disjoint ones. Starts and stops are sorted separately; a start past the prior stop is a gap."""
    starts, stops = (
        f"array_sort(collect_list({prefix}_{unit}))" for prefix in ("from", "to")
    )
    merged_starts = "filter(ends.starts, (start, place) -> place = 0 or start > get(ends.stops, place - 1))"
    merged_stops = "filter(ends.stops, (stop, place) -> nvl(stop < get(ends.starts, place + 1), true))"
    merged = f"zip_with({merged_starts}, {merged_stops}, (start, stop) -> struct(start, stop))"
    return F.expr(
        f"transform(array(struct({starts} as starts, {stops} as stops)), ends -> {merged})[0] as {unit}"
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove the given byte ranges from a text. The ranges must be sorted and disjoint."""

    def concat_remaining(text_bytes: Column) -> Column:
        starts = F.array_prepend(ranges["stop"], 0)
        stops = F.array_append(ranges["start"], F.length(text_bytes))
        segments = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substr(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(segments, "")

    return F.transform(
        F.array(F.make_valid_utf8(text).cast("binary")), concat_remaining
    )[0]
