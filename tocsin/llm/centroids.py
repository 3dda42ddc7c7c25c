"""Exact k-means on integer vectors, using a LAESA pivot table to prune distance computations.

Each vector's distances to a few fixed pivots are computed once and stored. By the triangle inequality, the difference
between a vector's and a centroid's distances to any pivot is a lower bound on the distance between them. Each
iteration visits centroids in order of that bound and stops when it exceeds the best exact distance (Micó, Oncina and
Vidal, "A new version of the nearest-neighbour approximating and eliminating search algorithm").

Vectors are never shuffled. Each iteration is a single scan in which every task emits one partial sum per centroid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.evaluation import with_pushdown_barrier
from tocsin.llm.addresses import unique_column_name
from tocsin.llm.arrays import CACHE_BLOCK_SIZE, slice_by_weight
from tocsin.llm.texts import to_list_array
from tocsin.scratch import materialize

# Number of vectors to select pivots from. Pivot selection affects performance, never the result.
_PIVOT_CANDIDATES = 64

# Pivot distances are rounded square roots. Bounds are lowered by this relative tolerance, which far exceeds that error.
_ROUNDING_TOLERANCE = 1e-12


def quantize(vector: Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` with each component cast to double. Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, one per row of the array, and the input ``rows`` with ``cluster`` and ``distance``."""

    centroids: np.ndarray
    rows: DataFrame


def cluster_vectors(
    rows: DataFrame,
    vector: Column,
    dimensions: int,
    seed_order: Column,
    *,
    k: int,
    rounds: int,
    pivots: int = 8,
) -> ClusteringResult:
    """Cluster rows by their integer ``vector``, dropping any whose vector has nulls or a length other than ``dimensions``.

    Centroids are initialized to the first ``k`` vectors by ``seed_order``, with nulls last and ties broken by vector.
    Fewer than ``k`` vectors yield fewer centroids, and an empty input yields none. Each iteration assigns every vector
    to its nearest centroid by squared distance, breaking ties by lowest index, then sets each non-empty cluster's
    centroid to the floor of its mean. Duplicate rows are counted individually. Other columns pass through unless named
    ``cluster`` or ``distance``. Iteration stops early once the centroids converge, skipping the remaining scans.

    Raises ``ValueError`` if a vector's norm is large enough that a squared distance could overflow 64 bits.
    """
    if min(k, pivots, dimensions) < 1 or rounds < 0:
        raise ValueError(
            "clustering needs at least one centroid, pivot and dimension, and no negative rounds"
        )
    point_col, pivot_distances_col, nearest_col = (
        unique_column_name(rows, name) for name in ("_point", "_reach", "_nearest")
    )
    valid_rows = with_pushdown_barrier(rows, point_col, vector.cast("array<bigint>"))
    valid_rows = valid_rows.filter(
        f"array_size({point_col}) = {dimensions} and forall({point_col}, x -> x is not null)"
    )
    seed_points = (
        valid_rows.orderBy(seed_order.asc_nulls_last(), point_col)
        .limit(max(k, _PIVOT_CANDIDATES))
        .select(point_col)
    )
    seed_points = _to_validated_points(
        seed_points.toArrow()[point_col].combine_chunks(), dimensions
    )
    table = PivotTable(
        _select_farthest_first_pivots(seed_points, pivots), seed_points[:k]
    )

    @F.arrow_udf("array<double>")
    def compute_pivot_distances(points: pa.Array) -> pa.Array:
        return _to_list_array(table.reach_of(_to_validated_points(points, dimensions)))

    stored = materialize(
        valid_rows.withColumn(pivot_distances_col, compute_pivot_distances(point_col))
    )
    for _ in range(rounds):
        means = _means(stored.select(point_col, pivot_distances_col), table)
        if np.array_equal(means, table.centroids):
            break
        table = PivotTable(table.pivots, means)

    @F.arrow_udf("cluster int, distance bigint")
    def assign_clusters(points: pa.Array, pivot_distances: pa.Array) -> pa.Array:
        clusters, distances = table.nearest(
            _to_validated_points(points, dimensions),
            _to_matrix(pivot_distances, len(table.pivots)),
        )
        return pa.record_batch(
            {"cluster": clusters.astype(np.int32), "distance": distances}
        ).to_struct_array()

    assigned = stored.withColumn(
        nearest_col, assign_clusters(point_col, pivot_distances_col)
    )
    assigned = assigned.withColumns(
        {name: F.col(nearest_col)[name] for name in ("cluster", "distance")}
    )
    return ClusteringResult(
        table.centroids, assigned.drop(point_col, pivot_distances_col, nearest_col)
    )


class PivotTable:
    """Distances from one iteration's centroids to the fixed pivots. ``measured`` counts exact distance computations."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        self.pivots = pivots
        self.centroids = centroids
        self.measured = 0
        self._reach = self.reach_of(centroids)

    def reach_of(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each pivot."""
        squares = np.empty((len(points), len(self.pivots)))
        for column, pivot in zip(squares.T, self.pivots):
            column[:] = _squared_distances(points, pivot)
        return np.sqrt(squares)

    def nearest(
        self, points: np.ndarray, pivot_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance, using precomputed ``pivot_distances``."""
        clusters, distances = np.empty((2, len(points)), np.int64)
        for block in slice_by_weight(
            np.full(len(points), len(self.centroids)), 8 * CACHE_BLOCK_SIZE
        ):
            clusters[block], distances[block] = self._eliminate(
                points[block], self._lower_bounds(pivot_distances[block])
            )
        return clusters, distances

    def _lower_bounds(self, pivot_distances: np.ndarray) -> np.ndarray:
        bounds, diffs = np.zeros((2, len(pivot_distances), len(self.centroids)))
        for point_distances, centroid_distances in zip(
            pivot_distances.T[:, :, None], self._reach.T.copy()
        ):
            np.maximum(
                bounds,
                np.abs(
                    np.subtract(point_distances, centroid_distances, out=diffs),
                    out=diffs,
                ),
                out=bounds,
            )
        return bounds - _ROUNDING_TOLERANCE * (
            pivot_distances.max(axis=1, keepdims=True) + self._reach.max()
        )

    def _eliminate(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune by the exact distance to the centroid with the lowest bound, then sort and search the rest by bound."""
        clusters = bounds.argmin(axis=1)
        distances = _squared_distances(points, self.centroids[clusters])
        self.measured += len(points)
        bounds[np.arange(len(points)), clusters] = np.inf
        is_candidate = bounds <= np.sqrt(distances)[:, None]
        counts = is_candidate.sum(axis=1)
        mask = np.arange(counts.max()) < counts[:, None]
        candidates = np.zeros(mask.shape, np.int64)
        candidate_bounds = np.full(mask.shape, np.inf)
        candidates[mask], candidate_bounds[mask] = (
            np.flatnonzero(is_candidate) % bounds.shape[1],
            bounds[is_candidate],
        )

        active = np.arange(len(points))
        for positions in np.argsort(candidate_bounds, axis=1).T:
            active = active[
                candidate_bounds[active, positions[active]]
                <= np.sqrt(distances[active])
            ]
            if not active.size:
                break
            centroid_ids = candidates[active, positions[active]]
            best = distances[active]
            exact = _squared_distances(points[active], self.centroids[centroid_ids])
            self.measured += len(exact)
            is_better = (exact < best) | (exact == best) & (
                centroid_ids < clusters[active]
            )
            clusters[active[is_better]], distances[active[is_better]] = (
                centroid_ids[is_better],
                exact[is_better],
            )
        return clusters, distances


def _means(stored: DataFrame, table: PivotTable) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids. Global sums use decimals to avoid overflow."""
    partial_sums = stored.mapInArrow(
        partial(_partial_cluster_sums, table),
        "cluster bigint, members bigint, sums array<bigint>",
    )
    components = partial_sums.select(
        "cluster", "members", F.posexplode("sums").alias("place", "part")
    )
    aggregates = F.sum("members").alias("members"), F.sum(
        F.col("part").cast("decimal(38,0)")
    ).alias("total")
    totals = components.groupBy("cluster", "place").agg(*aggregates)
    means = totals.selectExpr(
        "cluster", "place", "(total - pmod(total, members)) div members as mean"
    ).toArrow()
    centroids = table.centroids.copy()
    centroids[means["cluster"].to_numpy(), means["place"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return centroids


def _partial_cluster_sums(
    table: PivotTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(table.centroids), np.int64)
    sums = np.zeros_like(table.centroids)
    for batch in batches:
        points = _to_validated_points(batch.column(0), sums.shape[1])
        clusters, _ = table.nearest(
            points, _to_matrix(batch.column(1), len(table.pivots))
        )
        counts += np.bincount(clusters, minlength=len(counts))
        np.add.at(sums, clusters, points)
    non_empty = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cluster": non_empty,
            "members": counts[non_empty],
            "sums": _to_list_array(sums[non_empty]),
        }
    )


def _select_farthest_first_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, since well-separated pivots give the tightest bounds."""
    selected = []
    min_distances = np.full(len(candidates), np.iinfo(np.int64).max)
    while len(selected) < count and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _squared_distances(candidates, candidates[selected[-1]])
        )
    return candidates[selected]


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def _to_validated_points(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix, rejecting norms that could overflow a squared distance.

    Apart from rounding, a mean's norm is at most the largest input norm, so no distance exceeds twice the limit.
    """
    points = _to_matrix(vectors, dimensions)
    max_norm = math.isqrt(np.iinfo(np.int64).max) // 2 - dimensions
    if np.linalg.norm(points, axis=1).max(initial=0) > max_norm:
        raise ValueError(
            f"vectors longer than {max_norm} would overflow squared distances; quantize with a smaller scale"
        )
    return points


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
