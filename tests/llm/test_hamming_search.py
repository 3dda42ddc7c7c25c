import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from tocsin.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbors,
    binarize_vector,
)

SCHEMA = "id long, code array<int>"


def hamming_distances(queries, codes):
    return np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)


@pytest.mark.parametrize(
    "count, segments, k",
    [(1, 1, 3), (7, 4, 10), (3000, 1, 5), (3000, 4, 10), (500, 7, 1)],
)
def test_index_search_matches_brute_force(count, segments, k):
    rng = np.random.default_rng(count)
    codes = rng.integers(0, 1 << 16, (count, segments)).astype(np.uint16)
    codes[::3] = codes[0]
    queries = np.concatenate([codes[:20], ~codes[:3]])
    indices, distances = MultiIndex(codes).search(queries, k)
    assert (
        indices.tolist()
        == np.argsort(hamming_distances(queries, codes), kind="stable")[:, :k].tolist()
    )
    assert (
        distances.tolist() == np.sort(hamming_distances(queries, codes))[:, :k].tolist()
    )


def test_search_terminates_early_when_neighbors_are_close():
    rng = np.random.default_rng(0)
    centers = rng.integers(0, 1 << 16, (2000, 4))
    codes = (
        np.repeat(centers, 10, axis=0) ^ 1 << rng.integers(0, 16, (20_000, 4))
    ).astype(np.uint16)
    index = MultiIndex(codes)
    index.search(codes[:100], 10)
    assert index.verified < 0.01 * 100 * len(codes)


def test_sharded_and_blocked_search_matches_brute_force(spark):
    codes = np.random.default_rng(1).integers(0, 1 << 16, (900, 2))
    codes[::3] = codes[0]
    rows = [(item_id, code) for item_id, code in enumerate(codes.tolist())]
    items_df = spark.createDataFrame(
        [*rows, rows[100], (None, [0, 0]), (1000, None)], SCHEMA
    )
    items_df = items_df.withColumns(
        {
            name: F.lit("extra")
            for name in ("shard", "block", "rank", "distance", "copy")
        }
    )
    neighbors_df = find_nearest_neighbors(
        items_df.filter("id % 100 = 0"), items_df, 4, shard_rows=200, block_rows=4
    )
    expected = [
        (100 * query_index, rank, item_id, distances[item_id])
        for query_index, distances in enumerate(hamming_distances(codes[::100], codes))
        for rank, item_id in enumerate(np.argsort(distances, kind="stable")[:4], 1)
    ]
    assert to_sorted_tuples(neighbors_df) == expected


def test_empty_queries_or_items_return_no_rows(spark):
    single_row_df = spark.createDataFrame([(0, [5])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        to_sorted_tuples(find_nearest_neighbors(single_row_df, empty_df))
        == to_sorted_tuples(find_nearest_neighbors(empty_df, single_row_df))
        == []
    )


def test_binarize_vector_handles_edge_cases(spark):
    vectors = [
        (0, [1.0, -1.0, 0.0, None, float("nan"), float("inf")]),
        (1, [1.0] * 17),
        (2, []),
        (3, None),
    ]
    vectors_df = spark.createDataFrame(vectors, "id long, vector array<float>")
    codes = to_sorted_tuples(
        vectors_df.select("id", binarize_vector(F.col("vector"), 17))
    )
    assert codes == [
        (0, [0b100001 << 10, 0]),
        (1, [0xFFFF, 0x8000]),
        (2, [0, 0]),
        (3, None),
    ]
