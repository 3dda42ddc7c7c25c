"""NumPy implementation of isolation forests (Liu, Ting and Zhou, 2008) for bounded inputs within a single task.

Each tree splits its sample at random until every point is isolated. Outliers are isolated after few splits. A point's
score is ``2 ** -(mean depth / average path length)``: near 1 for outliers, and 0.5 or less for inliers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NUM_TREES = 100
TREE_SAMPLE_SIZE = 256
SEED = 42

# Expected fraction of anomalous points.
CONTAMINATION = 0.05

# Forest scores are estimates accurate to about two decimals. Rounding to six loses nothing and leaves at most a
# million distinct scores, so an exact percentile needs bounded memory regardless of the row count.
SCORE_DECIMALS = 6

# Points or windows processed per chunk; small enough for the working arrays to stay in the CPU cache.
_CHUNK_SIZE = 512


class Forest(NamedTuple):
    """All trees in one heap: roots are ``NUM_TREES`` to ``2 * NUM_TREES - 1``, and ``n`` has children ``2n, 2n + 1``.

    A point goes right if its ``feature`` exceeds the node's threshold, ``cut``. Leaves have an infinite threshold, so
    every point reaches the bottom level, where ``depth`` holds its leaf's depth normalized by the average path length.
    """

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the mean number of random splits needed to isolate one of ``size`` points."""
    size = np.asarray(size, dtype=float)
    n = np.maximum(size, 2)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + np.euler_gamma - (n - 1) / n), size - 1
    )


def deduplicate_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows, and each input row's index into them."""
    order = np.lexsort(points.T)
    sorted_points = points[order]
    is_first = np.ones(len(points), dtype=bool)
    is_first[1:] = (sorted_points[1:] != sorted_points[:-1]).any(axis=1)
    inverse = np.empty(len(points), dtype=np.intp)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_points[is_first], inverse


def _draw_samples(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Draw each tree's sample, returned as parallel arrays of tree index, point index and draw count.

    Points are repeated by their counts and shuffled once into a circular buffer, from which each tree takes a window.
    Each window is a uniform sample without replacement, and together they use all occurrences about equally often.
    """
    shuffled = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([shuffled, shuffled[:size]]), size
    )
    samples = np.sort(
        windows[np.arange(NUM_TREES) * len(shuffled) // NUM_TREES].astype(np.int32),
        axis=1,
    )
    starts = np.flatnonzero(np.diff(samples, axis=1, prepend=-1))
    return (
        starts // size,
        samples.ravel()[starts].astype(np.intp),
        np.diff(starts, append=samples.size),
    )


def _pack_ranks(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit-pack each point's per-feature ranks. Return the words, and each feature's word index and bit mask.

    The bits that differ between a node's points then show directly which features still vary in that node.
    """
    words = [np.zeros(len(points), dtype=np.int64)]
    word_indices = []
    masks = []
    shift = 0
    for column in points.T:
        values, ranks = np.unique(column, return_inverse=True)
        width = (len(values) - 1).bit_length()
        if shift + width > 63:
            words = [*words, np.zeros_like(words[0])]
            shift = 0
        words[-1] |= ranks << shift
        word_indices.append(len(words) - 1)
        masks.append([(2**width - 1) << shift])
        shift += width
    return np.array(words), np.array(word_indices), np.array(masks)


def fit_forest(points: np.ndarray, counts: np.ndarray) -> Forest:
    """Fit all trees at once, level by level, on distinct points weighted by their occurrence ``counts``."""
    rng = np.random.default_rng(SEED)
    sample_size = int(min(counts.sum(), TREE_SAMPLE_SIZE))
    height = max(sample_size - 1, 1).bit_length()
    leaf_offset = NUM_TREES << height
    feature = np.zeros(leaf_offset, dtype=np.intp)
    cut = np.full(leaf_offset, np.inf)
    depth = np.zeros(leaf_offset)
    avg_path_lengths = average_path_length(np.arange(sample_size + 1))
    words, word_indices, masks = _pack_ranks(points)

    # One entry per tree and sampled point that hasn't reached its leaf, kept sorted by node.
    tree, point, weight = _draw_samples(counts, sample_size, rng)
    node = (tree + NUM_TREES).astype(np.min_scalar_type(2 * leaf_offset))
    for level in range(height + 1):
        starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        nodes = node[starts].astype(np.intp)
        sizes = np.diff(starts, append=len(node))
        # Treat every node as a leaf until its left child overwrites the entry.
        depth[(nodes << (height - level)) - leaf_offset] = (
            level + avg_path_lengths[np.add.reduceat(weight, starts)]
        )
        splittable = sizes > 1
        if level == height or not splittable.any():
            break
        active = np.flatnonzero(np.repeat(splittable, sizes))
        nodes = nodes[splittable]
        sizes = sizes[splittable]
        point = point[active]
        starts = np.cumsum(sizes) - sizes
        ranks = words.take(point, axis=1)
        diff_bits = np.bitwise_or.reduceat(
            ranks, starts, axis=1
        ) ^ np.bitwise_and.reduceat(ranks, starts, axis=1)
        varying_cumsum = np.cumsum(
            diff_bits[word_indices] & masks != 0, axis=0, dtype=np.int16
        )
        feature_draws = (rng.random(len(nodes)) * varying_cumsum[-1]).astype(np.int16)
        feature[nodes] = split_features = (varying_cumsum <= feature_draws).sum(axis=0)

        values = points.take(point * points.shape[1] + np.repeat(split_features, sizes))
        low = np.minimum.reduceat(values, starts)
        high = np.maximum.reduceat(values, starts)
        cut[nodes] = thresholds = low + rng.random(len(nodes)) * (high - low)
        node = 2 * node[active] + (values > np.repeat(thresholds, sizes))
        order = np.argsort(node, kind="stable")
        node = node[order]
        point = point[order]
        weight = weight[active[order]]
    return Forest(
        feature,
        cut,
        depth / avg_path_lengths[-1] if sample_size > 1 else np.ones(leaf_offset),
    )


def score_points(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Return the anomaly score of each point."""
    leaf_offset = len(forest.depth)
    mean_depth = np.empty(len(points))
    for start in range(0, len(points), _CHUNK_SIZE):
        chunk = points[start : start + _CHUNK_SIZE]
        values = chunk.ravel()
        row_starts = np.arange(len(chunk)) * chunk.shape[1]
        node = np.arange(NUM_TREES, 2 * NUM_TREES)[:, None]
        while node[0, 0] < leaf_offset:
            node = 2 * node + (
                values[row_starts + forest.feature[node]] > forest.cut[node]
            )
        mean_depth[start : start + _CHUNK_SIZE] = forest.depth[node - leaf_offset].mean(
            axis=0
        )
    return np.round(2.0**-mean_depth, SCORE_DECIMALS)


def _compute_expected_depths(values: np.ndarray) -> np.ndarray:
    """Compute the expected depth of every entry of ``values``, whose columns are sorted one-dimensional samples.

    A gap between neighbours lies on a point's path if it is split before any gap between it and the point, which
    happens with probability ``gap / distance from the point to the gap's far end``. Equal values are never
    separated and share one leaf.
    """
    gaps = np.diff(values, axis=0)
    splits_above = np.zeros_like(values)
    splits_below = np.zeros_like(values)
    tie_counts = np.ones(values.shape, dtype=np.int16)
    for offset in range(1, len(values)):
        distance = values[offset:] - values[:-offset]
        tied = distance == 0
        if tied.any():
            tie_counts[offset:] += tied
            tie_counts[:-offset] += tied
            distance += tied
        splits_above[:-offset] += gaps[offset - 1 :] / distance
        splits_below[offset:] += gaps[: len(distance)] / distance
    return (
        splits_above
        + splits_below
        + average_path_length(np.arange(len(values) + 1))[tie_counts]
    )


def score_windows(
    windows: np.ndarray, contamination: float = CONTAMINATION
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of at least two values, return its last value's score and the cutoff over all its scores.

    In one dimension the mean over all possible trees has a closed form, so this is deterministic and fits no trees.
    """
    scores = np.empty(len(windows))
    cutoffs = np.empty(len(windows))
    for start in range(0, len(windows), _CHUNK_SIZE):
        rows = slice(start, start + _CHUNK_SIZE)
        # Scaling by a power of two is exact, and keeps differences of huge values from overflowing.
        chunk = np.ldexp(
            windows[rows],
            -np.frexp(np.abs(windows[rows]).max(axis=1, keepdims=True))[1],
        )
        depths = _compute_expected_depths(
            np.ascontiguousarray(np.sort(chunk, axis=1).T)
        ).T
        all_scores = np.round(
            2.0 ** (-depths / average_path_length(windows.shape[1])), SCORE_DECIMALS
        )
        scores[rows] = all_scores[
            np.arange(len(chunk)), (chunk < chunk[:, -1:]).sum(axis=1)
        ]
        cutoffs[rows] = np.quantile(all_scores, 1 - contamination, axis=1)
    return scores, cutoffs
