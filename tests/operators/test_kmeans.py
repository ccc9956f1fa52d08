import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from sylvamix.operators.centers import Centers, silhouette_scores
from sylvamix.runtime import create_small_dataframe
from tests.support import brute_force


def make_collinear_points_frame(spark, values, padding=0):
    rows = enumerate([value] + [0.0] * padding for value in values)
    return create_small_dataframe(spark, rows, "id int, features array<double>")


def grid_point_arrays(n_rows):
    return arrays(float, (n_rows, 3), elements=st.integers(-2, 2).map(float))


@settings(derandomize=True, database=None, deadline=None)
@given(grid_point_arrays(30), grid_point_arrays(6), st.sampled_from([0, 1e4, 3e9]))
def test_nearest_center_is_exact_for_ties_far_from_origin(points, centers, offset):
    indices, distances = Centers.numbered(centers + offset).nearest(points + offset)

    expected_indices, expected_distances = brute_force.nearest(points, centers)
    assert indices.tolist() == expected_indices.tolist()
    assert distances == pytest.approx(expected_distances)


def test_larger_norm_center_at_search_bound_wins_tie():
    centers = Centers.numbered([[1e9], [7], [-1], [8]])

    assert centers.nearest_slots(np.array([[3.0], [2.9]])).tolist() == [1, 2]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([0, 1], [(0, 2, 0)]), ([0, 0, 10], [(0, 2, 1), (1, 1, 0)])],
)
def test_silhouette_is_zero_for_singleton_or_single_cluster(spark, values, expected):
    scores_df = silhouette_scores(
        make_collinear_points_frame(spark, values), Centers.numbered([[0], [10], [99]])
    )

    assert sorted(scores_df.collect()) == expected
