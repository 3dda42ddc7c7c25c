"""Exact k-nearest-neighbor search over binary codes using incremental multi-index hashing.

Each code is split into m 16-bit segments, with one hash table per segment. The tables are probed in turn with an
increasing radius. Each table probed extends the fully searched Hamming distance by one, because an unseen code must
lie outside the probed radius in every table. A query finishes once its k-th best verified match is within that
distance (Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing").

Spark hash-partitions the codes into shards, each of which is shuffled and indexed once. Queries are sent to every
shard in packed blocks, and the per-shard top-k results are merged. Intermediate candidates are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_weight
from tocsin.scratch import materialize

SEGMENT_BITS = 16

_PROBES_PER_STEP = 1 << 18
_CANDIDATES_PER_STEP = 1 << 19

# A match is packed into one integer that sorts by distance, then by the item's position in its shard.
_POSITION_BITS = 32
_NO_MATCH = np.iinfo(np.int64).max


def binarize_vector(vector: Column, dimensions: int) -> Column:
    """Convert a vector to a segmented binary code with one bit per dimension, set if the component is positive.

    Null, NaN and missing components produce a 0 bit. A null vector returns null.
    """

    def pack_segment(start: Column) -> Column:
        def append_bit(acc: Column, offset: Column) -> Column:
            component = F.get(vector, start + offset)
            return 2 * acc + F.when((component > 0) & ~F.isnan(component), 1).otherwise(
                0
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1)), F.lit(0), append_bit
        )

    segment_starts = F.sequence(
        F.lit(0), F.lit(max(dimensions - 1, 0)), F.lit(SEGMENT_BITS)
    )
    return F.when(vector.isNotNull(), F.transform(segment_starts, pack_segment))


def find_nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 500_000,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return ``(query_id, rank, neighbor_id, distance)`` for each query's ``k`` nearest items by Hamming distance.

    Both inputs need an integer ``id`` and a ``code``; other columns are ignored. All codes must have the same number
    of segments. Ties are broken by lowest id, and a query that is also an item matches itself. Rows with a null id
    or code are dropped, and duplicate rows count once. An id with several codes uses the smallest. If either input
    is empty, the result is empty.
    """
    queries = materialize(_deduplicate_codes(queries))
    # Only the k lowest ids per code can appear in the results. Spark applies this limit before the shuffle.
    rank_in_code = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    items = materialize(
        _deduplicate_codes(items)
        .withColumn("copy", rank_in_code)
        .filter(F.col("copy") <= k)
        .drop("copy")
    )

    num_shards = items.count() // shard_rows + 1
    num_cores = items.sparkSession.sparkContext.defaultParallelism
    # Replicate shards only when there are fewer shards than cores. Queries are split across the replicas.
    num_replicas = max(num_cores // num_shards, 1)
    num_blocks = max(queries.count() // block_rows + 1, num_replicas)

    def assign_to_shards(
        df: DataFrame, num_buckets: int, shards_expr: str, is_query: bool
    ) -> DataFrame:
        packed = df.groupBy(F.pmod(F.hash("id"), F.lit(num_buckets)).alias("lot"))
        packed = packed.agg(F.collect_list(F.struct("id", "code")).alias("members"))
        return packed.select(
            F.explode(F.expr(shards_expr)).alias("shard"),
            F.lit(is_query).alias("asks"),
            "members",
        )

    item_shards = f"sequence(lot % {num_shards} * {num_replicas}, (lot % {num_shards} + 1) * {num_replicas} - 1)"
    query_shards = f"sequence(lot % {num_replicas}, {num_shards * num_replicas - 1}, {num_replicas})"
    combined = assign_to_shards(
        items, num_shards * num_replicas, item_shards, is_query=False
    ).union(assign_to_shards(queries, num_blocks, query_shards, is_query=True))
    partitioned = combined.repartition(
        num_shards * num_replicas, "shard"
    ).sortWithinPartitions("shard", "asks")
    matches = partitioned.mapInArrow(
        partial(_search_shards, k), "query_id bigint, neighbor_id bigint, distance int"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "neighbor_id", "distance"
    ).filter(F.col("rank") <= k)


class MultiIndex:
    """One hash table per segment, mapping segment values to codes. Each code is a row of 16-bit segments."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._members = [np.argsort(values, kind="stable") for values in codes.T]
        self._buckets = [
            lengths_to_offsets(np.bincount(values, minlength=1 << SEGMENT_BITS))
            for values in codes.T
        ]
        self.verified = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and distances of each query's ``k`` nearest codes, or of all codes if fewer exist."""
        top_k = np.full((len(queries), min(k, len(self._codes))), _NO_MATCH)
        segment_values = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
        active = np.arange(len(queries))
        searched_distance = -1
        while active.size:
            radius, segment = divmod(searched_distance + 1, queries.shape[1])
            flip_masks = segment_values[np.bitwise_count(segment_values) == radius]
            for chunk in slice_by_weight(
                np.full(len(active), len(flip_masks)), _PROBES_PER_STEP
            ):
                query_idx = active[chunk]
                top_k[query_idx] = self._probe(
                    queries[query_idx], top_k[query_idx], segment, flip_masks
                )
            searched_distance += 1
            active = active[top_k[active, -1] >> _POSITION_BITS > searched_distance]
        return top_k & (1 << _POSITION_BITS) - 1, top_k >> _POSITION_BITS

    def _probe(
        self,
        queries: np.ndarray,
        top_k: np.ndarray,
        segment: int,
        flip_masks: np.ndarray,
    ) -> np.ndarray:
        """Update the top-k matches with the codes whose segment differs from the query's by one of ``flip_masks``."""
        keys = (queries[:, segment, None] ^ flip_masks).ravel().astype(np.int64)
        starts = self._buckets[segment][keys]
        sizes = self._buckets[segment][keys + 1] - starts
        for chunk in slice_by_weight(sizes, _CANDIDATES_PER_STEP):
            query_idx = np.repeat(
                np.arange(chunk.start, chunk.stop) // len(flip_masks), sizes[chunk]
            )
            positions = self._members[segment][
                concat_ranges(starts[chunk], sizes[chunk])
            ]
            differences = queries.take(query_idx, axis=0) ^ self._codes.take(
                positions, axis=0
            )
            matches = (
                np.bitwise_count(differences).sum(axis=1, dtype=np.int64)
                << _POSITION_BITS
                | positions
            )
            self.verified += len(positions)
            is_better = matches < top_k[query_idx, -1]
            top_k = _merge_top_k(top_k, query_idx[is_better], matches[is_better])
        return top_k


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Merge new matches into each query's top-k row, dropping duplicates."""
    num_queries, k = top_k.shape
    query_idx = np.append(np.arange(top_k.size) // k, query_idx)
    matches = np.append(top_k, matches)
    order = np.lexsort((matches, query_idx))
    query_idx = query_idx[order]
    matches = matches[order]
    keep_mask = np.append(
        True, (query_idx[1:] != query_idx[:-1]) | (matches[1:] != matches[:-1])
    ) | (matches == _NO_MATCH)
    return matches[keep_mask][
        np.searchsorted(query_idx[keep_mask], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    return (
        df.select(F.col("id").cast("long"), "code")
        .dropna()
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _search_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's items, then search the index with the query blocks that follow them."""

    def unpack_members(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        ids, codes = members.sort(by="id").flatten()
        return ids.to_numpy(), codes.flatten().to_numpy().astype(np.uint16).reshape(
            len(ids), -1
        )

    rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
    indexed_shard = None
    for (shard, is_query), buckets in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        buckets = (members.values for _, _, members in buckets)
        if not is_query:
            item_ids, codes = unpack_members(pa.concat_arrays(list(buckets)))
            indexed_shard, index = shard, MultiIndex(codes)
        elif shard == indexed_shard:
            for query_ids, codes in map(unpack_members, buckets):
                positions, distances = index.search(codes, k)
                neighbors = {
                    "neighbor_id": item_ids[positions.ravel()],
                    "distance": distances.ravel().astype(np.int32),
                }
                yield pa.record_batch(
                    {"query_id": np.repeat(query_ids, positions.shape[1])} | neighbors
                )
