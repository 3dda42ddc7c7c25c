"""Reference isolation forest that builds each tree recursively, used to validate the optimized implementations."""

import math
import random
from collections import Counter


def average_path_length(size):
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def _accumulate_path_lengths(sample, points, depth, max_depth, totals, rng):
    splittable_axes = [
        (axis, min(values), max(values))
        for axis, values in enumerate(zip(*sample))
        if min(values) < max(values)
    ]
    if depth == max_depth or not splittable_axes:
        for point in points:
            totals[point] += depth + average_path_length(len(sample))
        return
    axis, low, high = rng.choice(splittable_axes)
    threshold = rng.uniform(low, high)
    for is_right in (False, True):
        subsets = (
            [point for point in group if (point[axis] > threshold) == is_right]
            for group in (sample, points)
        )
        _accumulate_path_lengths(*subsets, depth + 1, max_depth, totals, rng)


def reference_anomaly_scores(points, trees=300):
    """Return the anomaly score of each point. Points must be tuples."""
    rng = random.Random(1)
    totals = Counter()
    sample_size = min(len(points), 256)
    for _ in range(trees):
        _accumulate_path_lengths(
            rng.sample(points, sample_size),
            set(points),
            0,
            math.ceil(math.log2(sample_size)),
            totals,
            rng,
        )
    return [
        2 ** (-totals[point] / trees / average_path_length(sample_size))
        for point in points
    ]
