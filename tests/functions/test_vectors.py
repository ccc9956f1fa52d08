import pytest
from pyspark.sql.functions import lit

from sylvamix.functions import vectors
from tests.support.expressions import evaluate

VECTOR_TYPE = "array<double>"


def test_select_elements_preserves_requested_order(spark):
    selected = evaluate(
        spark,
        lambda v: vectors.select_elements(v, [3, 0, 1, 9]),
        [[5, 6, 7, 8]],
        VECTOR_TYPE,
    )

    assert selected == [[8, 5, 6]]


def test_decode_one_hot_returns_first_active_index_in_block(spark):
    blocks = [[1, 0, 0, 1, 0], [0, 0, 1, 1, 0], [1, 0, 0, 0, 1], [0, 2, 0, 0, 0]]

    codes = evaluate(
        spark, lambda v: vectors.decode_one_hot(v, range(1, 4)), blocks, VECTOR_TYPE
    )

    assert codes == [2, 1, -1, -1]


def test_distance_is_euclidean_and_requires_equal_dimensions(spark):
    def distance_to_point(vector):
        return vectors.euclidean_distance(vector, lit([3.0, 4.0]))

    assert evaluate(spark, distance_to_point, [[0, 0], [3, 4], None], VECTOR_TYPE) == [
        5,
        0,
        None,
    ]
    with pytest.raises(Exception, match="unequal width"):
        evaluate(spark, distance_to_point, [[0]], VECTOR_TYPE)


def test_scales_to_unit_length(spark):
    assert evaluate(spark, vectors.scaled_to_unit_length, [[3, -4]], VECTOR_TYPE) == [
        [0.6, -0.8]
    ]


def test_format_cluster_line_round_trips_floats(spark):
    vector = [0.1 + 0.2, 693375640.0, 1e-7]

    (line,) = evaluate(
        spark, lambda v: vectors.format_cluster_line(lit(4), v), [vector], VECTOR_TYPE
    )

    assert [float(field) for field in line.split(",")] == [4, *vector]
