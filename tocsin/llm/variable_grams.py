"""Variable-length grams (Li, Wang and Yang, "VGRAM: Improving Performance of Approximate Queries on String
Collections Using Variable-Length Grams").

A dictionary holds all grams of two code points, plus frequent longer ones. Words are decomposed by longest match, so
common substrings produce longer, more selective grams, which keeps an inverted index's posting lists short.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.arrays import SortedHashMap, mix64

SHORTEST, LONGEST = 2, 6

_CODE_POINT_BITS = 21


class GramDecomposition(NamedTuple):
    """Gram decomposition of equal-length words. ``lengths`` and ``hashes`` describe the longest gram starting at each
    position, and ``kept`` is false where an earlier gram covers it. ``affected`` is an upper bound on the number of a
    word's retained grams that one edit can invalidate.
    """

    lengths: np.ndarray
    hashes: np.ndarray
    kept: np.ndarray
    affected: np.ndarray


class GramDictionary:
    """A trie of grams. It must be closed under substrings, as any frequency-pruned dictionary is."""

    def __init__(self, grams: Iterable[str]):
        nodes, edges = {}, []
        for gram in sorted(grams, key=len):
            parent = (
                nodes[gram[:-1]]
                if len(gram) > SHORTEST + 1
                else ord(gram[0]) + 1 << _CODE_POINT_BITS | ord(gram[1])
            )
            edges.append(parent << _CODE_POINT_BITS | ord(gram[-1]))
            nodes[gram] = len(edges)
        self._children = SortedHashMap(
            np.array(edges, np.int64), np.arange(1, len(edges) + 1), 0
        )

    @classmethod
    def of(cls, words: DataFrame, min_count: int, max_grams: int) -> GramDictionary:
        """Build a dictionary of the top ``max_grams`` grams in ``word`` that occur at least ``min_count`` times."""
        longest_grams = F.regexp_extract_all(
            "word", F.lit(f"(?s)(?=(.{{{SHORTEST + 1},{LONGEST}}})).")
        )
        leaves = (
            words.select(F.explode(longest_grams).alias("leaf")).groupBy("leaf").count()
        )
        prefixes_expr = f"explode(transform(sequence({SHORTEST + 1}, length(leaf)), size -> left(leaf, size))) as gram"
        grams = (
            leaves.selectExpr(prefixes_expr, "count")
            .groupBy("gram")
            .agg(F.sum("count").alias("uses"))
        )
        frequent = grams.filter(F.col("uses") >= min_count).orderBy(
            F.desc("uses"), F.length("gram"), "gram"
        )
        return cls(frequent.limit(max_grams).toArrow()["gram"].to_pylist())

    def decompose(self, code_points: np.ndarray, max_length: int) -> GramDecomposition:
        """Decompose rows of code points into grams no longer than ``max_length``."""
        width = code_points.shape[1]
        nodes = code_points.astype(np.int64) + 1
        lengths = np.ones(code_points.shape, np.int64)
        rows, starts = np.nonzero(lengths)
        for length in range(SHORTEST, max_length + 1):
            in_bounds = starts + length <= width
            rows, starts = rows[in_bounds], starts[in_bounds]
            children = (
                nodes[rows, starts] << _CODE_POINT_BITS
                | code_points[rows, starts + length - 1]
            )
            if length > SHORTEST:
                children = self._children.get(children)
                rows, starts, children = (
                    values[children > 0] for values in (rows, starts, children)
                )
            nodes[rows, starts], lengths[rows, starts] = children, length
        keep_mask = np.diff(lengths + np.arange(width), axis=1, prepend=0) > 0
        hashes = mix64((nodes << 3 | lengths).view(np.uint64))
        return GramDecomposition(
            lengths,
            hashes,
            keep_mask,
            _max_affected_grams(lengths, keep_mask, max_length),
        )


def _max_affected_grams(
    lengths: np.ndarray, keep_mask: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the maximum number of retained grams that a single edit can affect in each word.

    An edit affects the grams that cover it. It can also affect an adjacent gram shorter than ``max_length``, which
    may be subsumed by a longer one. An insertion affects no more grams than an adjacent substitution.
    """
    (word_count, width), (rows, starts) = keep_mask.shape, np.nonzero(keep_mask)
    can_extend = lengths[keep_mask] < max_length
    deltas = np.zeros((word_count, width + 2), np.int64)
    np.add.at(deltas, (rows, np.maximum(starts - can_extend, 0)), 1)
    np.add.at(deltas, (rows, starts + lengths[keep_mask] + can_extend), -1)
    return deltas.cumsum(axis=1).max(axis=1)
