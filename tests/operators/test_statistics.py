import numpy as np
import pytest

from sylvamix.operators import statistics
from sylvamix.runtime import create_small_dataframe
from tests.support.compare import assert_same_rows


def vectors(spark, *rows):
    return create_small_dataframe(spark, zip(rows), "features array<double>")


def test_feature_moments_returns_raw_sums_and_population_stddev(spark):
    moments_df = statistics.feature_moments(
        vectors(spark, [1, 5], [3, 5]).repartition(2)
    )

    assert_same_rows(moments_df, [(0, 2, 4, 10, 2, 1), (1, 2, 10, 50, 5, 0)])


def test_stddev_is_numerically_stable_for_large_values(spark):
    (row,) = statistics.feature_moments(vectors(spark, [3e9 + 1], [3e9 + 2])).collect()

    assert row.stddev == 0.5


def test_constant_feature_is_centered_but_not_scaled(spark):
    scaler = statistics.Scaler.fit(vectors(spark, *[[1, 0.1], [3, 0.1]] * 5))
    restored = statistics.Scaler.from_moments(scaler.to_table(spark))

    rows = restored.standardize(vectors(spark, [1, 0.1], [3, 4.1])).collect()

    assert [row.features for row in rows] == [
        [pytest.approx(-1), 0],
        pytest.approx([1, 4]),
    ]


def test_pooled_moments_match_full_dataset_moments(spark):
    values = 1e9 + np.random.default_rng(0).normal(size=30)
    rows = [(i % 4, "varied", value) for i, value in enumerate(values)]
    rows += [(i % 4, "stuck", 0.1) for i in range(7)]
    df = create_small_dataframe(spark, rows, "part int, key string, value double")

    partial_moments_df = statistics.partial_moments(df, "value", ["part", "key"])
    constant, varying = sorted(
        statistics.pool_moments(partial_moments_df, ["key"]).collect()
    )

    assert (constant.n, constant.mean, constant.variance) == (7, 0.1, 0)
    assert (varying.n, varying.variance) == (30, pytest.approx(values.var()))
