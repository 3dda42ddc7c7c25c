"""Group spelling variants under their canonical form, using an inverted index of variable-length grams.

Two words are neighbours if their edit distance is 1. No edit affects both a word's first and last gram, so
neighbours share one of those two posting lists. Within a list, candidate pairs are pruned by a count filter on each
word's gram bitmap: a candidate may lack no more of a word's grams than its affected-gram bound allows. The remaining
pairs are verified code point by code point.

Oversized posting lists are re-indexed by the grams outside their words' common prefix and suffix. This avoids skewed
tasks without losing any pairs, even if a third of all words share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.arrays import (
    CACHE_BLOCK_SIZE,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_by_weight,
)
from tocsin.llm.groups import SaltedGroups
from tocsin.llm.texts import to_code_points
from tocsin.llm.variable_grams import LONGEST, GramDictionary
from tocsin.scratch import materialize

# A posting list holds words of ``length`` or ``length - 1`` code points. It only emits pairs whose first mismatch is
# at a position in ``[low, high)``, so every pair is found in exactly one list.
_POSTING_LIST_KEYS = ["list", "length", "low", "high"]

# ``head`` and ``tail`` are the lengths of a list's common prefix and suffix. ``grams`` is the gram bitmap of the rest.
_POSTING_SCHEMA = "word string, n bigint, list bigint, length int, low int, high int, head int, tail int, grams bigint, affected int"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class GramIndexConfig:
    """Performance settings for the neighbour search. None of them affects the result.

    The dictionary keeps at most ``max_grams`` grams, each occurring at least ``least_uses`` times. Posting lists
    longer than ``list_limit`` are split.
    """

    least_uses: int = 16
    max_grams: int = 1 << 18
    list_limit: int = 512

    def neighbours(self, words: DataFrame) -> DataFrame:
        """Return ``n_near``, the ``best`` neighbour and ``best_n`` for each distinct ``(word, n)`` with neighbours."""
        index_words = partial(
            _build_postings, GramDictionary.of(words, self.least_uses, self.max_grams)
        )
        pending = words.selectExpr(
            "word", "n", "explode(array(length(word), length(word) + 1)) as length"
        )
        pending = pending.selectExpr(
            "*", "0L as list", "0 as low", "length as high", "0 as head", "0 as tail"
        )
        indexed = []
        while True:
            postings = materialize(pending.mapInArrow(index_words, _POSTING_SCHEMA))
            lists = SaltedGroups(postings, ["list"], "word")
            sizes = lists.summarize(
                members=F.count("*"), rest=F.min(F.expr("length - head - tail"))
            )
            oversized = materialize(
                sizes.filter(f"members > {self.list_limit} and rest > 1").select(
                    "list", "salts"
                )
            )
            if oversized.isEmpty():
                break
            indexed.append(lists.join(oversized, "anti"))
            pending = lists.join(oversized, "semi")

        members = F.expr(
            "sort_array(collect_list(struct(-n as rank, word, grams, affected))) as members"
        )
        grouped = (
            reduce(DataFrame.unionByName, indexed, postings)
            .groupBy(*_POSTING_LIST_KEYS)
            .agg(members)
            .filter("size(members) > 1")
        )
        matches = grouped.mapInArrow(
            _match_within_posting_lists,
            "word string, near bigint, rank bigint, other string",
        ).groupBy("word")
        matches = matches.agg(
            F.sum("near").alias("n_near"),
            F.min(F.struct("rank", "other")).alias("best"),
        )
        return matches.selectExpr(
            "word", "n_near", "best.other as best", "-best.rank as best_n"
        )


def extract_letter_runs(text: Column | str) -> Column:
    """Extract all runs of ASCII and Latin-1 letters, lowercasing only A to Z. Null input returns null."""
    return F.regexp_extract_all(
        F.translate(text, _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), 0
    )


def count_words(
    occurrences: DataFrame, *, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Count rows per ``word`` as ``n``, dropping nulls and words under ``min_length`` code points or ``min_count``."""
    grouped = (
        occurrences.select("word")
        .filter(F.length("word") >= min_length)
        .groupBy("word")
    )
    return grouped.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def group_variants(
    words: DataFrame, index: GramIndexConfig = GramIndexConfig(), *, dominance: int = 2
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for every ``word`` with its count ``n``.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. The most frequent one,
    with ties broken by code point order, is the word's canonical ``form`` if it is at least ``dominance`` times as
    frequent; otherwise ``form`` and ``form_n`` are null. Following forms transitively gives the ``root``. A word
    without a form is its own root.

    Words may have any length. Rows with a null or empty word, or without a positive count, are dropped, and the
    counts of duplicate words are summed. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    valid_words = words.select("word", F.col("n").cast("long")).filter(
        "word <> '' and n > 0"
    )
    words = materialize(
        valid_words.groupBy(F.make_valid_utf8("word").alias("word")).agg(
            F.sum("n").alias("n")
        )
    )
    is_variant = f"best_n div {dominance} >= n"
    forms = materialize(
        words.join(index.neighbours(words), "word", "left").selectExpr(
            "word",
            f"if({is_variant}, best, null) as form",
            "n",
            "nvl(n_near, 0) as n_near",
            f"if({is_variant}, best_n, null) as form_n",
        )
    )
    with_roots = forms.join(
        _resolve_roots(forms.selectExpr("word", "form as root").dropna()),
        "word",
        "left",
    )
    return with_roots.selectExpr(
        "word", "form", "nvl(root, word) as root", "n", "n_near", "form_n"
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(word, root)`` chains by pointer doubling. Counts at least double per edge, so six passes suffice."""
    while True:
        by_root = SaltedGroups(edges, ["root"], "word")
        next_hops = materialize(
            by_root.summarize().join(edges.toDF("root", "further"), "root")
        )
        if next_hops.isEmpty():
            return edges
        edges = materialize(
            by_root.join(next_hops, "left").selectExpr(
                "word", "nvl(further, root) as root"
            )
        )


def _build_postings(
    dictionary: GramDictionary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each word by its first and last gram, after stripping its list's common prefix and suffix."""
    for batch in batches:
        code_points, offsets = to_code_points(batch["word"])
        columns = {
            name: batch[name].to_numpy()
            for name in (*_POSTING_LIST_KEYS, "head", "tail")
        }
        widths = np.diff(offsets) - columns["head"] - columns["tail"]
        halves = np.minimum(
            (columns["length"] - columns["head"] - columns["tail"]) // 2, LONGEST
        )
        for width, half in set(zip(widths.tolist(), halves.tolist())):
            rows = np.flatnonzero((widths == width) & (halves == half))
            posting = {name: values[rows] for name, values in columns.items()}
            rest = code_points[
                (offsets[rows] + posting["head"])[:, None] + np.arange(width)
            ]
            for updates in _children(dictionary, posting, rest, half):
                fields = (
                    {"word": batch["word"].take(rows), "n": batch["n"].take(rows)}
                    | posting
                    | updates
                )
                yield pa.record_batch(fields).filter(fields["low"] < fields["high"])


def _children(
    dictionary: GramDictionary, posting: dict, rest: np.ndarray, half: int
) -> Iterator[dict]:
    """Yield the column updates for the child postings of equal-length words.

    Grams span at most ``half`` code points, so no edit affects both the first and the last gram.
    """
    rows = np.arange(len(rest))
    split_position = posting["head"] + half
    if not half:
        yield {
            "grams": np.zeros(len(rows), np.int64),
            "affected": np.zeros(len(rows), np.int32),
        }
        return
    lengths, hashes, keep_mask, max_affected = dictionary.decompose(rest, half)
    bitmaps = np.bitwise_or.reduce(keep_mask.astype(np.uint64) << (hashes & 63), axis=1)
    parent_hash = mix64(
        posting["list"].view(np.uint64) + posting["length"].astype(np.uint64)
    )
    last_gram_start = rest.shape[1] - 1 - keep_mask[:, ::-1].argmax(axis=1)
    sides = [
        (parent_hash, 0, "head", {"low": np.maximum(posting["low"], split_position)}),
        (
            ~parent_hash,
            last_gram_start,
            "tail",
            {"high": np.minimum(posting["high"], split_position)},
        ),
    ]
    for seed, start, affix_column, mismatch_bounds in sides:
        yield mismatch_bounds | {
            "list": mix64(seed + hashes[rows, start]).view(np.int64),
            affix_column: np.int32(posting[affix_column] + lengths[rows, start]),
            "grams": bitmaps.view(np.int64),
            "affected": np.int32(max_affected),
        }


def _match_within_posting_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count and best neighbour per posting list. Individual pairs are never shuffled."""
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths):
            lists = batch.filter(lengths == length)
            ranks, words, _, _ = lists["members"].flatten().flatten()
            counts = np.zeros(len(words), np.int64)
            best = np.full(len(words), len(words))
            for left, right in _near_pairs(lists, length):
                np.add.at(counts, np.append(left, right), 1)
                np.minimum.at(best, np.append(left, right), np.append(right, left))
            matched = np.flatnonzero(counts)
            fields = {
                "near": counts[matched],
                "rank": ranks.take(best[matched]),
                "other": words.take(best[matched]),
            }
            yield pa.record_batch({"word": words.take(matched)} | fields)


def _near_pairs(
    lists: pa.RecordBatch, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the neighbour pairs assigned to posting lists of one ``length``, as indices into the flattened members."""
    sizes = lists["members"].value_lengths().to_numpy()
    _, words, grams, affected = lists["members"].flatten().flatten()
    grams, affected, (points, offsets) = (
        grams.to_numpy().view(np.uint64),
        affected.to_numpy(),
        to_code_points(words),
    )
    low, high = (np.repeat(lists[name].to_numpy(), sizes) for name in ("low", "high"))
    is_short = np.diff(offsets) < length
    forward = points.take(offsets[:-1, None] + np.arange(length), mode="clip")
    backward = points.take(offsets[1:, None] - 1 - np.arange(length), mode="clip")
    forward[is_short, -1] = backward[is_short, -1] = -1

    min_overlap = np.bitwise_count(grams) - affected
    indices = np.arange(len(words))
    pair_counts = np.repeat(lengths_to_offsets(sizes)[1:], sizes) - indices - 1
    for chunk in slice_by_weight(pair_counts * length, 16 * CACHE_BLOCK_SIZE):
        left, right = chunk.start + owners(pair_counts[chunk]), concat_ranges(
            indices[chunk] + 1, pair_counts[chunk]
        )
        overlap = np.bitwise_count(grams[left] & grams[right])
        mask = (overlap >= np.maximum(min_overlap[left], min_overlap[right])) & ~(
            is_short[left] & is_short[right]
        )
        left, right = left[mask], right[mask]
        prefix, suffix = (
            (side.take(left, 0) != side.take(right, 0)).argmax(axis=1)
            for side in (forward, backward)
        )
        is_match = (
            (prefix + suffix >= length - 1)
            & (low[left] <= prefix)
            & (prefix < high[left])
        )
        yield left[is_match], right[is_match]
