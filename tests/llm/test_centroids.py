import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import COLLIDING_COLUMNS, assert_extra_columns_preserved
from tests.support import make_df, rows_of, to_sorted_tuples
from tocsin.llm import centroids as clustering
from tocsin.llm.centroids import PivotTable, cluster_vectors, quantize

EXTRA_COLUMNS = [*COLLIDING_COLUMNS, "_point", "_reach", "_nearest", "cluster"]


def make_vectors_df(spark, rows, element_type="bigint"):
    schema = ", ".join(
        [
            f"id bigint, vector array<{element_type}>",
            *(f"{name} string" for name in EXTRA_COLUMNS),
        ]
    )
    return make_df(
        spark,
        schema,
        [
            {"id": key, "vector": vector} | dict(zip(EXTRA_COLUMNS, EXTRA_COLUMNS))
            for key, vector in rows
        ],
    )


def nearest(point, centroids):
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_k_means(points, k, rounds):
    centroids = points[:k]
    for _ in range(rounds):
        clusters = [
            [point for point in points if nearest(point, centroids)[1] == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(coords) // len(cluster) for coords in zip(*cluster)] or old
            for cluster, old in zip(clusters, centroids)
        ]
    return centroids, [nearest(point, centroids) for point in points]


@pytest.mark.parametrize(
    "count, spread, k, rounds",
    [(400, 3, 9, 3), (300, 10**8, 5, 2), (3, 5, 16, 1), (50, 0, 4, 1), (0, 1, 4, 1)],
)
def test_matches_reference_k_means_with_ties_duplicates_and_empty_clusters(
    spark, count, spread, k, rounds
):
    rng = random.Random(count)
    points = [[rng.randint(-spread, spread) for _ in range(3)] for _ in range(count)]
    vectors_df = make_vectors_df(spark, enumerate(points)).repartition(3)
    result = cluster_vectors(
        vectors_df, F.col("vector"), 3, F.col("id"), k=k, rounds=rounds, pivots=3
    )
    centroids, assignments = reference_k_means(points, k, rounds)
    rows = sorted(rows_of(result.rows), key=lambda row: row["id"])
    assert result.centroids.tolist() == centroids
    assert [(row["distance"], row["cluster"]) for row in rows] == assignments
    assert_extra_columns_preserved(rows)
    assert all(row["_point"] == "_point" for row in rows)


def test_invalid_vectors_are_dropped_and_null_ids_sort_last_for_seeding(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (8, [0.5, 0.0]),
        (8, [-0.01, 0.26]),
    ]
    vector = quantize(F.col("vector"), 4)
    result = cluster_vectors(
        make_vectors_df(spark, rows, "float"), vector, 2, F.col("id"), k=2, rounds=0
    )
    assert result.centroids.tolist() == [[-1, 1], [2, 0]]
    assert to_sorted_tuples(result.rows, "id", "cluster", "distance") == [
        (None, 1, 34**2 + 36**2),
        (8, 0, 0),
        (8, 1, 0),
    ]


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(
            make_vectors_df(spark, [(1, [-(2**62)])]),
            F.col("vector"),
            1,
            F.col("id"),
            k=1,
            rounds=1,
        )


def test_pivot_bounds_prune_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (64, 8))
    points = centroids[rng.integers(64, size=2000)] + rng.integers(-50, 50, (2000, 8))
    table = PivotTable(centroids[:8], centroids)
    clusters, distances = table.nearest(points, table.reach_of(points))
    distance_matrix = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (clusters == distance_matrix.argmin(axis=1)).all() and (
        distances == distance_matrix.min(axis=1)
    ).all()
    assert table.measured < distance_matrix.size / 20


def test_clustering_is_exact_with_one_large_component_and_stops_on_convergence(
    spark, monkeypatch
):
    points = [[x, *[1] * 63] for x in (15 * 10**8, -15 * 10**8, -7, -2)]
    calls = []
    original_means = clustering._means
    monkeypatch.setattr(
        clustering, "_means", lambda *args: calls.append(1) or original_means(*args)
    )
    result = cluster_vectors(
        make_vectors_df(spark, enumerate(points)),
        F.col("vector"),
        64,
        F.col("id"),
        k=2,
        rounds=50,
    )
    centroids, assignments = reference_k_means(points, 2, 50)
    assert result.centroids.tolist() == centroids and len(calls) == 2
    assert [
        row[1:] for row in to_sorted_tuples(result.rows, "id", "distance", "cluster")
    ] == assignments


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(1, 4),
    st.integers(1, 20),
    st.sampled_from([1, 10**7 + 1]),
)
def test_pivot_bounds_never_prune_nearest_centroid_even_with_ties(
    seed, dimensions, k, scale
):
    points = np.random.default_rng(seed).integers(-3, 4, (60, dimensions)) * scale
    table = PivotTable(points[-3:], points[:k])
    clusters, distances = table.nearest(points, table.reach_of(points))
    assert list(zip(distances, clusters)) == [
        nearest(point, points[:k].tolist()) for point in points.tolist()
    ]
