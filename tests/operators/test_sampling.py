import pytest
from pyspark.sql.functions import col

from sylvamix.operators.sampling import in_sample, random_fold, random_split
from tests.support.brute_force import is_within_binomial_tolerance

N_ROWS = 100_000


def matches_distribution(spark, sampling_expr, expected):
    counts = dict(spark.range(N_ROWS).groupBy(sampling_expr).count().collect())
    return counts.keys() == expected.keys() and all(
        is_within_binomial_tolerance(counts[value], N_ROWS, fraction)
        for value, fraction in expected.items()
    )


def test_splits_folds_and_samples_match_expected_proportions(spark):
    subset = random_split("id", {"a": 3, "never": 0, "b": 1}, seed=1)

    assert matches_distribution(spark, subset, {"a": 0.75, "b": 0.25})
    assert matches_distribution(
        spark, random_fold("id", 4, seed=1), dict.fromkeys(range(4), 0.25)
    )
    assert matches_distribution(
        spark, in_sample("id", 0.05, seed=1), {True: 0.05, False: 0.95}
    )


def test_different_seeds_produce_independent_samples(spark):
    in_both_samples = in_sample("id", 0.5, seed=1) & in_sample(col("id"), 0.5, seed=2)

    assert matches_distribution(spark, in_both_samples, {True: 0.25, False: 0.75})


def test_rejects_invalid_weights_and_fractions(spark):
    with pytest.raises(ValueError, match="weights"):
        random_split("id", {"a": -1, "b": 2}, seed=1)
    with pytest.raises(ValueError, match="fraction"):
        in_sample("id", 5, seed=1)
