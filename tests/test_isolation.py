import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.plain_forest import reference_anomaly_scores
from tocsin.operators.isolation import (
    deduplicate_points,
    fit_forest,
    score_points,
    score_windows,
)


def compute_forest_scores(rows):
    points, inverse_indices = deduplicate_points(np.array(rows, dtype=float))
    return score_points(fit_forest(points, np.bincount(inverse_indices)), points)[
        inverse_indices
    ]


@pytest.mark.parametrize("size", [2, 3, 40, 256, 900])
def test_forest_scores_match_reference(size):
    rng = np.random.default_rng(size)
    columns = [
        rng.geometric(0.1, size),
        rng.random(size) < 0.1,
        np.full(size, 7),
        rng.integers(1, 4, size),
    ]
    rows = list(map(tuple, np.column_stack(columns).tolist()))
    assert (
        np.abs(compute_forest_scores(rows) - reference_anomaly_scores(rows)).mean()
        < 0.015
    )


def test_forest_scores_match_reference_with_many_high_cardinality_features():
    rows = list(map(tuple, np.random.default_rng(0).lognormal(size=(300, 12)).tolist()))
    assert (
        np.abs(compute_forest_scores(rows) - reference_anomaly_scores(rows)).mean()
        < 0.015
    )


@pytest.mark.parametrize("size", [1, 2, 50, 1000])
def test_identical_points_get_neutral_score(size):
    assert set(compute_forest_scores([(3, 1)] * size)) == {0.5}


@pytest.mark.parametrize("size", [16, 33, 60])
@pytest.mark.parametrize("decimals", [0, 3])
def test_closed_form_scores_match_reference(size, decimals):
    values = np.round(np.random.default_rng(size).lognormal(1, 0.7, size), decimals)
    rotated_windows = np.array([np.roll(values, -index - 1) for index in range(size)])
    scores, cutoffs = score_windows(rotated_windows)
    assert (
        np.abs(scores - reference_anomaly_scores([(value,) for value in values])).mean()
        < 0.02
    )
    assert cutoffs == pytest.approx(np.percentile(scores, 95))


@settings(deadline=None, database=None)
@given(
    st.lists(st.floats(-1e6, 1e6), min_size=15, max_size=59), st.sampled_from([-1, 1])
)
def test_extreme_outlier_is_always_flagged(history, direction):
    bound = max(history) if direction > 0 else min(history)
    (score,), (cutoff,) = score_windows(
        np.array([[*history, bound + direction * (10 * np.ptp(history) + 1)]])
    )
    assert 0 < cutoff < score <= 1


def test_scores_are_numerically_stable_for_constant_and_extreme_windows():
    scores, cutoffs = score_windows(
        np.array([[4.2] * 20, [0.0] * 20, [1.7e308, -1.7e308] * 10])
    )
    assert list(scores[:2]) == [0.5, 0.5] and np.array_equal(scores, cutoffs)
