"""Fit one univariate mixture per key (e.g. per machine), for any number of keys of any size.

Rows are first aggregated into a histogram per key. Small histograms, the vast majority, are fitted
within tasks in batches of thousands. Large histograms are never collected: they stay distributed
and are fitted with one pass per iteration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
)

from sylvamix.operators import em
from sylvamix.operators.batches import repeated_sums, to_ragged
from sylvamix.operators.joins import Lookup
from sylvamix.operators.mixture import Mixture
from sylvamix.runtime import collect_bounded, materialize, create_small_dataframe

MAX_POINTS_IN_TASK = 100_000
POINTS_PER_BATCH = 2**16
LARGE_KEYS_PER_FIT = 10_000

RESULT_SCHEMA = "key bigint, component int, n_rows bigint, weight double, mean double, variance double"
RESULT_COLUMNS = [column.split()[0] for column in RESULT_SCHEMA.split(", ")]


def fit_per_key(
    rows: DataFrame,
    key: str,
    value: str,
    group: str,
    n_groups: int,
    settings: em.EmSettings,
) -> DataFrame:
    """Fit a mixture per integer `key` and return one row per key and `component`.

    Each row has the key's `n_rows` and the component's `weight`, `mean` and `variance`.
    Component g is initialized from the key's rows whose `group` is g. Null keys and keys missing
    any group are dropped. Each key converges independently, based on its own log-likelihood.
    """
    histograms_df = materialize(
        rows.filter(col(key).isNotNull())
        .select(col(key).cast("bigint"), col(value).cast("double"), group)
        .toDF("key", "value", "group")
        .groupBy("key", "value", "group")
        .agg(count("*").alias("n"))
    )
    lengths_df = histograms_df.groupBy("key").agg(count("*").alias("length"))
    large_key_lookup = Lookup.of(
        lengths_df.filter(col("length") > MAX_POINTS_IN_TASK), "key"
    )
    small_df = large_key_lookup.attach(histograms_df, "left").filter(
        col("length").isNull()
    )
    results = [_fit_small_keys(small_df, n_groups, settings)]
    large_keys = (row["key"] for row in large_key_lookup.table.toLocalIterator())
    while keys := list(islice(large_keys, LARGE_KEYS_PER_FIT)):
        results.append(_fit_large_keys(histograms_df, keys, n_groups, settings))
    return reduce(DataFrame.union, results).withColumnRenamed("key", key)


def _fit_large_keys(
    histograms_df: DataFrame, keys: list[int], n_groups: int, settings: em.EmSettings
) -> DataFrame:
    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        batch = batch.sort_by("key")
        key_ranges = np.unique(
            batch["key"].to_numpy(), return_index=True, return_counts=True
        )
        for key, start, length in zip(*key_ranges):
            yield int(key), batch.slice(start, length)

    spark = histograms_df.sparkSession
    filtered_df = histograms_df.join(
        broadcast(create_small_dataframe(spark, zip(keys), "key bigint")), "key"
    )
    points_df = filtered_df.withColumn("features", array("value")).sortWithinPartitions(
        "key"
    )
    with repeated_sums(points_df) as sum_points:
        initial_mixtures = em.init_all_from_groups(
            sum_points, n_groups, 1, keys, split_by_key
        )
        fits = {key: em.Fit(mixture) for key, mixture in initial_mixtures.items()}
        fits = em.run_to_completion(sum_points, fits, settings, split_by_key)
    row_counts = dict(
        collect_bounded(filtered_df.groupBy("key").agg(F.sum("n")), len(keys), "keys")
    )
    components = [
        (key, component, row_counts[key], *parameters)
        for key, fit in fits.items()
        for component, parameters in enumerate(fit.mixture.univariate())
    ]
    return materialize(create_small_dataframe(spark, components, RESULT_SCHEMA))


def _fit_small_keys(
    histograms_df: DataFrame, n_groups: int, settings: em.EmSettings
) -> DataFrame:
    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket in _batch_by_length(batch):
                values, groups, counts = (
                    _to_padded_matrix(bucket[name]) for name in ("value", "group", "n")
                )
                fitted = _fit_padded_batch(values, groups, counts, n_groups, settings)
                columns = [
                    bucket["key"].to_numpy().repeat(n_groups),
                    np.tile(np.arange(n_groups, dtype=np.int32), len(bucket)),
                    counts.sum(axis=1).repeat(n_groups),
                    fitted.weights.ravel(),
                    fitted.means.ravel(),
                    fitted.covariances.ravel(),
                ]
                yield pa.record_batch(columns, RESULT_COLUMNS)

    return (
        histograms_df.groupBy("key")
        .agg(sort_array(collect_list(struct("value", "group", "n"))).alias("points"))
        .select("key", "points.value", "points.group", "points.n")
        .filter(size(array_distinct("group")) == n_groups)
        .mapInArrow(fit_batches, RESULT_SCHEMA)
    )


def _batch_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Batch keys whose histogram lengths are within a factor of two, to limit padding."""
    log_lengths = np.ceil(np.log2(batch["n"].value_lengths().to_numpy())).astype(int)
    for log_length in np.unique(log_lengths):
        bucket_indices = np.flatnonzero(log_lengths == log_length)
        batch_size = max(POINTS_PER_BATCH >> log_length, 1)
        for start in range(0, len(bucket_indices), batch_size):
            yield batch.take(bucket_indices[start : start + batch_size])


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    values, offsets = to_ragged(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _fit_padded_batch(
    values: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    settings: em.EmSettings,
) -> Mixture:
    """Fit one mixture per row of `values`. Padding has a count of 0, so it has no effect."""
    points = values[:, None, :]
    weights = (groups[:, None, :] == np.arange(n_groups)[:, None]) * counts[:, None, :]
    mixtures = em.zero_mean_mixture(len(values), n_groups, 1)
    for _ in range(2):
        mixtures = em.m_step(mixtures, em.weighted_moments(mixtures, points, weights))

    active = np.arange(len(values))
    prev_log_likelihoods = np.inf
    for _ in range(settings.max_iterations):
        current = Mixture(
            mixtures.weights[active],
            mixtures.means[active],
            mixtures.covariances[active],
        )
        moments, log_likelihoods = em.e_step(current, points[active], counts[active])
        updated = em.m_step(current, moments, settings.ridge)
        mixtures.weights[active] = updated.weights
        mixtures.means[active] = updated.means
        mixtures.covariances[active] = updated.covariances
        not_converged = (
            np.abs(log_likelihoods - prev_log_likelihoods) > settings.tolerance
        )
        active = active[not_converged]
        prev_log_likelihoods = log_likelihoods[not_converged]
        if not len(active):
            break
    return mixtures
