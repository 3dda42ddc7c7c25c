"""Candidate generation for set similarity using the Chosen Path similarity join.

Each set is embedded as 128 MinHash tokens. A bucket is split on the tokens sampled by its path, so two sets land in
the same child when they share a sampled token. Enough tokens are sampled that a pair at the threshold is expected to
collide in one child. Small buckets are compared by brute force, and dense buckets (mostly similar members) are not
split further. Independent runs are added until a pair at the threshold is found with the target probability, even at
the maximum depth any run reached. See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join".

Splitting never collects a bucket in one partition, so even a token shared by a third of all sets causes no task skew.
The first run starts on its own and the dense groups it finds are frozen: later runs only add new members to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.evaluation import empty_df
from tocsin.llm.addresses import AddressedTable
from tocsin.llm.arrays import (
    CACHE_BLOCK_SIZE,
    union_sets,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_by_weight,
)
from tocsin.llm.groups import SaltedGroups
from tocsin.scratch import materialize

NUM_MINHASHES = 128

# Precompute first-level splits for as many runs as this depth needs, so most inputs avoid a second scan of the tokens.
_PRECOMPUTED_DEPTH = 4

# Stop splitting when mean similarity reaches this fraction of the threshold, estimated from about this many members.
_DENSE_FRACTION = 0.75
_DENSITY_SAMPLE_SIZE = 64

# Probability that the sketch filter rejects a pair that meets the threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-7


def compute_minhashes(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute MinHash tokens and compact sketches (two bits per token) for non-empty sets of hashes."""
    multipliers = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | 1
    min_hashes = np.empty((NUM_MINHASHES, len(offsets) - 1), np.uint64)
    for block in slice_by_weight(np.diff(offsets), CACHE_BLOCK_SIZE):
        values = elements[offsets[block.start] : offsets[block.stop]]
        starts = offsets[block] - offsets[block.start]
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row[block]
            )
    tokens = mix64(min_hashes.T).astype(np.int32, order="C")
    return tokens, np.packbits(np.hstack([tokens & 1, tokens & 2]), axis=1)


@dataclass(frozen=True)
class ChosenPath:
    """Similarity join settings. ``recall`` is the minimum probability of finding a pair at or above ``threshold``."""

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_limit: int = 1000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall <= 1 - 10 * _SKETCH_FALSE_NEGATIVE_RATE
            and self.bucket_limit >= 2
        ):
            raise ValueError(
                f"{self} needs a threshold up to 1, a recall up to 0.999999 and buckets of two or more"
            )

    def candidate_groups(
        self, signatures: AddressedTable, sets: DataFrame
    ) -> DataFrame:
        """Return ``(group, set_id)`` rows in which similar sets share a group.

        Each ``set_id`` in ``sets`` is the address of the row in ``signatures`` holding its ``tokens`` and ``sketch``.
        """
        splits = _BucketSplits(self, signatures, sets)
        runs = range(0)
        depth = 1
        while (required_runs := self.runs_needed(depth)) > runs.stop or splits.loose:
            if required_runs > runs.stop:
                splits.start(runs := range(runs.stop, required_runs if runs else 1))
                depth = max(depth, 1 + bool(splits.loose))
            else:
                depth = max(depth, splits.descend())
        members = reduce(DataFrame.union, splits.small).join(splits.sketches, "set_id")
        buckets = members.groupBy("path").agg(
            F.collect_list(F.struct("set_id", "sketch")).alias("members")
        )
        matches = buckets.drop("path").mapInArrow(
            partial(_brute_force_buckets, self.threshold), "group bigint, set_id bigint"
        )
        return reduce(DataFrame.union, splits.dense, matches).distinct()

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs that achieves the recall for a pair at the threshold colliding down to ``depth``."""
        match_fractions = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        pmf = _binomial_pmf(self.threshold)
        min_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        survival_prob = np.ones(NUM_MINHASHES + 1)
        for _ in range(depth):
            miss_prob = 1 - match_fractions * survival_prob
            survival_prob = 1 - miss_prob**min_draws * (
                1 - extra_draw_prob + extra_draw_prob * miss_prob
            )
        max_miss_rate = 1 - self.recall - _SKETCH_FALSE_NEGATIVE_RATE
        if pmf[0] >= max_miss_rate:
            raise ValueError(
                f"{NUM_MINHASHES} tokens can't reach a recall of {self.recall} at {self.threshold}"
            )
        return next(
            runs
            for runs in count(1)
            if pmf @ (1 - survival_prob) ** runs <= max_miss_rate
        )


class _BucketSplits:
    """Buckets accumulated across runs, stored as lists of DataFrames.

    ``small`` holds ``(path, set_id)`` for buckets to compare by brute force, and ``loose`` for buckets to split further.
    ``dense`` holds ``(group, set_id)``. Only paths and ids are shuffled. The full token table is scanned only when
    starting runs and once per call to :meth:`descend`.
    """

    def __init__(self, config: ChosenPath, signatures: AddressedTable, sets: DataFrame):
        self._join = config
        self._embedded = signatures
        self._sets = sets
        self.sketches = signatures.select("sketch").toDF("set_id", "sketch")
        self.small, self.loose, self.dense = [], [], []
        self._prepared, self._first_paths = range(0), None
        self._settled = empty_df(sets.sparkSession, "set_id bigint, group bigint")

    def start(self, runs: range) -> None:
        """Perform the first-level split for the given runs. Dense groups from the first run are then frozen."""
        if runs.stop > self._prepared.stop:
            self._prepared = range(
                runs.start, max(runs.stop, self._join.runs_needed(_PRECOMPUTED_DEPTH))
            )
            paths = F.transform(
                F.lit(list(self._prepared)).cast("array<bigint>"), self._children
            )
            tokens = self._embedded.noted(
                self._sets.selectExpr("set_id as row"), "tokens"
            )
            self._first_paths = materialize(
                tokens.select(F.col("row").alias("set_id"), paths.alias("paths"))
            )
        paths = F.flatten(
            F.slice("paths", runs.start - self._prepared.start + 1, len(runs))
        )
        self._sort_out(
            self._first_paths.withColumn("paths", paths).join(
                self._settled, "set_id", "left"
            )
        )
        if runs.start == 0 and self.dense:
            self._settled = materialize(
                self.dense[0].groupBy("set_id").agg(F.min("group").alias("group"))
            )

    def descend(self) -> int:
        """Split the large, sparse buckets in ``loose`` until none remain, and return the depth reached."""
        tokens, depth = self._embedded, 1
        while self.loose:
            members, self.loose, depth = (
                reduce(DataFrame.union, self.loose),
                [],
                depth + 1,
            )
            set_paths = members.groupBy(F.col("set_id").alias("row"), "group").agg(
                F.collect_list("path").alias("paths")
            )
            tokens = AddressedTable(
                materialize(tokens.noted(set_paths, "tokens"), keep_order=True), "row"
            )
            paths = F.flatten(F.transform("paths", self._children))
            self._sort_out(
                tokens.select(paths, "group").toDF("set_id", "paths", "group")
            )
        return depth

    def _children(self, path: Column) -> Column:
        """Extend ``path`` with the set's ``tokens`` at the positions it samples, giving 1 / threshold children on average."""

        def build_child_path(draw: Column) -> Column:
            position = F.pmod(F.xxhash64(path, draw), F.lit(NUM_MINHASHES)).cast("int")
            return F.xxhash64(path, draw, F.get("tokens", position))

        fan_out = F.floor(
            1 / self._join.threshold
            + F.pmod(F.xxhash64(path), F.lit(1 << 30)) / (1 << 30)
        )
        return F.transform(F.sequence(F.lit(1), fan_out), build_child_path)

    def _sort_out(self, set_paths: DataFrame) -> None:
        """Classify the buckets of ``(set_id, paths)`` as small, dense or loose. ``group`` is a set's frozen group, or null.

        A dense bucket is merged into the group with the lowest id among its members. No rows are emitted for sets
        already in that group, and a bucket containing only such sets is dropped.
        """
        buckets = SaltedGroups(
            materialize(set_paths.withColumn("path", F.explode("paths")).drop("paths")),
            ["path"],
            "set_id",
        )
        is_single_group = F.expr("count(group) = count(*) and min(group) = max(group)")
        sizes = buckets.summarize(
            members=F.count("*"), least_group=F.min("group"), is_settled=is_single_group
        )
        sizes = materialize(
            sizes.filter("members > 1 and not is_settled").drop("is_settled")
        )

        is_small = F.col("members") <= self._join.bucket_limit
        is_new = F.expr("not group <=> nvl(least_group, path)")
        is_sampled = (
            F.pmod(F.xxhash64("path", "set_id"), "members") < _DENSITY_SAMPLE_SIZE
        )
        members = materialize(
            buckets.join(sizes).filter(is_small | is_new | is_sampled)
        )
        self.small.append(members.filter(is_small).select("path", "set_id"))
        if sizes.filter(~is_small).isEmpty():
            return
        sample = (
            members.filter(~is_small & is_sampled)
            .select("path", "set_id")
            .join(self.sketches, "set_id")
        )
        threshold = self._join.threshold
        dense = materialize(
            sample.groupBy("path").applyInArrow(
                lambda bucket: _detect_dense_bucket(threshold, bucket), "path long"
            )
        )
        if not dense.isEmpty():
            new_members = SaltedGroups(
                members.filter(~is_small & is_new), ["path"], "set_id"
            ).join(dense, "semi")
            self.dense.append(
                materialize(
                    new_members.selectExpr("nvl(least_group, path) as group", "set_id")
                )
            )
        if not (
            sparse := materialize(sizes.filter(~is_small).join(dense, "path", "anti"))
        ).isEmpty():
            self.loose.append(buckets.join(sparse, "semi"))


def _detect_dense_bucket(threshold: float, sample: pa.Table) -> pa.Table:
    """Return a large bucket's path if splitting wouldn't shrink it. Sampling affects only the search strategy."""
    order = np.argsort(mix64(sample["set_id"].to_numpy().view(np.uint64)))
    mismatches = _count_sketch_mismatches(
        _unpack_sketches(sample["sketch"]), order[1:], order[:-1]
    )
    is_dense = mismatches.sum() < (
        1 - _DENSE_FRACTION * threshold
    ) * 3 / 4 * NUM_MINHASHES * len(mismatches)
    return sample.select(["path"])[: int(is_dense)]


def _unpack_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.frombuffer(b"".join(sketches.to_pylist()), np.uint64)
        .reshape(-1, 2, NUM_MINHASHES // 64)
        .T.copy()
    )


def _count_sketch_mismatches(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count mismatched tokens for each pair of sketches. Two-bit sketches detect 3/4 of true mismatches on average."""
    return sum(
        np.bitwise_count(low[left] ^ low[right] | high[left] ^ high[right])
        for low, high in words
    )


def _brute_force_buckets(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all sketch pairs within each small bucket and group matching sets into connected components.

    A group's id is a hash of its members, so runs that find the same group assign it the same id.
    """
    max_mismatches = np.searchsorted(
        np.cumsum(_binomial_pmf((1 - threshold) * 3 / 4)),
        1 - _SKETCH_FALSE_NEGATIVE_RATE,
    )
    for batch in batches:
        sizes, (ids, sketches) = (
            batch["members"].value_lengths().to_numpy(),
            batch["members"].flatten().flatten(),
        )
        words, ids, positions = (
            _unpack_sketches(sketches),
            ids.to_numpy(),
            np.arange(len(ids)),
        )
        roots = positions.copy()
        pair_counts = np.repeat(lengths_to_offsets(sizes)[1:], sizes) - positions - 1
        for block in slice_by_weight(pair_counts, CACHE_BLOCK_SIZE):
            left = block.start + owners(pair_counts[block])
            right = concat_ranges(positions[block] + 1, pair_counts[block])
            mismatches = _count_sketch_mismatches(words, left, right)
            union_sets(
                roots,
                left[mismatches <= max_mismatches],
                right[mismatches <= max_mismatches],
            )
        group_ids = np.zeros(len(ids), np.int64)
        np.add.at(group_ids, roots, mix64(ids.view(np.uint64)).view(np.int64))
        has_match = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"group": group_ids[roots[has_match]], "set_id": ids[has_match]}
        )


def _binomial_pmf(prob: float) -> np.ndarray:
    """Return the binomial PMF for ``NUM_MINHASHES`` trials with success probability ``prob``."""
    successes = np.arange(NUM_MINHASHES + 1)
    return (
        np.array([math.comb(NUM_MINHASHES, k) for k in successes], float)
        * prob**successes
        * (1 - prob) ** (NUM_MINHASHES - successes)
    )
