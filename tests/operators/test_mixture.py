import math

import numpy as np
import pytest
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector
from pyspark.mllib import clustering as mllib

from sylvamix.operators import em
from sylvamix.operators.batches import distinct_points, repeated_sums
from sylvamix.operators.grouped_em import fit_per_key
from sylvamix.operators.mixture import Mixture
from sylvamix.runtime import create_small_dataframe
from tests.support import brute_force
from tests.support.compare import assert_same_rows


def vectors(spark, rows):
    return create_small_dataframe(spark, zip(rows), "features array<double>")


def from_mllib(model):
    means, covariances = zip(
        *((g.mu.toArray(), g.sigma.toArray()) for g in model.gaussians)
    )
    return Mixture(np.array(model.weights), np.array(means), np.array(covariances))


def test_init_uses_group_proportion_mean_and_population_variance(spark):
    rows = [([120], 0), ([122], 0), ([8], 1), ([10], 1), ([12], 1)]
    df = create_small_dataframe(spark, rows, "features array<double>, group int")

    with repeated_sums(distinct_points(df, ["group"])) as points:
        initial_mixture = em.init_from_groups(points, n_groups=2, width=1)
        assert em.init_from_groups(points, n_groups=3, width=1) is None

    assert initial_mixture.univariate() == [(0.4, 121, 1), (0.6, 10, 8 / 3)]


@pytest.mark.parametrize("spikes", [[], [900.0]])
def test_fit_from_initial_matches_mllib(spark, spikes):
    rng = np.random.default_rng(0)
    values = [*rng.normal(120, 9, 60), *rng.normal(60, 25, 40), *spikes]
    rdd = spark.sparkContext.parallelize([[value] for value in values], 1)
    initial_model = mllib.GaussianMixture.train(rdd, 2, maxIterations=1, seed=1)
    mllib_model = mllib.GaussianMixture.train(
        rdd, 2, convergenceTol=1e-4, initialModel=initial_model
    )

    with repeated_sums(distinct_points(vectors(spark, zip(values)))) as points:
        actual = em.fit_from_initial(
            points, from_mllib(initial_model), em.EmSettings()
        ).mixture

    # MLlib computes variance by subtracting the squared mean, giving an error of 2e-10 at 900.
    expected = pytest.approx(
        np.array(from_mllib(mllib_model).univariate()), rel=1e-6, abs=1e-9
    )
    assert np.array(actual.univariate()) == expected


def test_predictions_and_probabilities_match_spark_ml(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 2)) @ [[1, 0.5], [0, 1]]
    points += 3 * rng.integers(2, size=(200, 1))
    df = vectors(spark, points.tolist()).withColumn(
        "vector", array_to_vector("features")
    )
    estimator = GaussianMixture(
        featuresCol="vector", probabilityCol="shares", maxIter=5, seed=1
    )
    model = estimator.fit(df)
    means = np.array([gaussian.mean.toArray() for gaussian in model.gaussians])
    covariances = np.array([gaussian.cov.toArray() for gaussian in model.gaussians])
    mixture = Mixture(np.array(model.weights), means, covariances)

    rows = mixture.assign(model.transform(df)).collect()

    assert [row.component_id for row in rows] == [row.prediction for row in rows]
    assert [row.probability for row in rows] == pytest.approx(
        [max(row.shares) for row in rows]
    )


def test_outlier_scores_are_finite_and_ties_resolve_to_lowest_id(spark):
    mixture = Mixture(
        np.full(2, 0.5), np.array([[-1.0], [1.0]]), np.ones((2, 1, 1)), ids=(4, 9)
    )
    restored = Mixture.from_table(mixture.to_table(spark))

    tied, outlier = restored.assign(vectors(spark, [[0], [1001]])).collect()

    assert (tied.component_id, tied.probability) == (4, 0.5)
    assert (outlier.component_id, outlier.probability) == (9, 1)
    assert outlier.log_density == pytest.approx(
        -500_000 + math.log(0.5 / math.sqrt(2 * math.pi))
    )


def test_assign_handles_singular_covariance(spark):
    mixture = Mixture(np.full(2, 0.5), np.array([[0.0, 0], [5, 5]]), np.ones((2, 2, 2)))

    rows = mixture.assign(vectors(spark, [[1, 1], [4, 4]])).collect()

    assert [row.component_id for row in rows] == [0, 1]


def test_skewed_keys_are_fitted_independently(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for key, size in enumerate([2, 3, 40, 50, 60, 700]):
        groups = np.arange(size) % 2
        values = np.where(
            groups, rng.normal(30, 20, size), rng.normal(60, key % 3 * 5, size)
        )
        rows += [
            (key, value, group)
            for value, group in zip(values.tolist(), groups.tolist())
        ]
        history = brute_force.em_history(
            values[:, None], brute_force.init_components_from_groups(values, groups)
        )
        for component, (weight, mean, cov) in enumerate(history[-1][0]):
            expected.append((key, component, size, weight, mean.item(), cov.item()))
    rows += [(None, 1.0, 0), (None, 2.0, 1), (99, 1.0, 0)]
    df = create_small_dataframe(
        spark, rows, "machine bigint, torque double, failed int"
    )

    fitted_df = fit_per_key(df, "machine", "torque", "failed", 2, em.EmSettings())

    assert_same_rows(fitted_df, expected, tolerance=1e-7)
