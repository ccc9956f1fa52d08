"""Deterministic random splits and samples based on row keys.

They need no shuffle and are reproducible across reruns and task retries.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, sequence, transform, when

from sylvamix.functions.columns import ColumnOrName, deterministic_uniform

# The probability of a higher count is about 1e-15.
MAX_BOOTSTRAP_COUNT = 16


def random_split(key: ColumnOrName, weights: Mapping[str, float], seed: int) -> Column:
    """Assign each row a split name, with probability proportional to `weights`."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"split weights must be non-negative and not all zero: {weights}"
        )
    random_value = deterministic_uniform(seed, key) * total_weight
    *split_bounds, (last_split, _) = zip(weights, accumulate(weights.values()))
    return coalesce(
        *(when(random_value < bound, name) for name, bound in split_bounds),
        lit(last_split),
    )


def random_fold(key: ColumnOrName, n_folds: int, seed: int) -> Column:
    """Assign each row to one of `n_folds` equally likely folds, numbered from 0."""
    return floor(deterministic_uniform(seed, key) * n_folds).cast("int")


def in_sample(key: ColumnOrName, fraction: float, seed: int) -> Column:
    """Return a Bernoulli sampling predicate that keeps each row with probability `fraction`."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"a sampling fraction must lie between 0 and 1, not {fraction}"
        )
    return deterministic_uniform(seed, key) < fraction


def in_bounded_sample(
    df: DataFrame, key: str, max_rows: int | None
) -> tuple[Column, int]:
    """Return a predicate that samples exactly `max_rows` rows of `df`, and the sample size.

    All rows are selected if `max_rows` is None or at least the row count. The sample does not
    depend on partitioning or row order.
    """
    n_rows = df.count()
    random_value = deterministic_uniform(0, lit("sample"), key)
    if max_rows is None or n_rows <= max_rows:
        return lit(True), n_rows
    candidates_df = df.select(random_value.alias("draw")).filter(
        col("draw") * n_rows < 1.1 * max_rows + 1000
    )
    return (
        random_value
        <= lit(
            candidates_df.orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
        ),
        max_rows,
    )


def bootstrap_counts(key: ColumnOrName, n_samples: int, seed: int) -> Column:
    """Return an array of a row's counts in each of `n_samples` independent bootstrap samples.

    Each sample is as large as the table on average, so counts follow a Poisson(1) distribution.
    """

    def poisson_inverse_cdf(random_value: Column) -> Column:
        probabilities = (
            math.exp(-1) / math.factorial(n) for n in range(MAX_BOOTSTRAP_COUNT)
        )
        cases = (
            when(random_value < bound, n)
            for n, bound in enumerate(accumulate(probabilities))
        )
        return coalesce(*cases, lit(MAX_BOOTSTRAP_COUNT))

    sample_ids = sequence(lit(1), lit(n_samples))
    return transform(
        transform(sample_ids, lambda i: deterministic_uniform(seed, key, i)),
        poisson_inverse_cdf,
    )
