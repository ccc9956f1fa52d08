"""Unsupervised mixtures, fitted with random initialization instead of pass/fail labels."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from sylvamix.datasets import readings
from sylvamix.functions.vectors import format_vector_assignment
from sylvamix.operators import em
from sylvamix.operators.batches import distinct_points, repeated_sums, total_weight
from sylvamix.operators.mixture import MIXTURE_SCHEMA, Mixture, with_component
from sylvamix.operators.records import is_ok, keep_valid_records
from sylvamix.operators.sampling import in_sample
from sylvamix.runtime import DEFAULT_SEED, create_small_dataframe
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths


def reading_holdout_mixture(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    k: int = 2,
    held_out: float = 0.2,
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a mixture on all five fields of the training set, and label the holdout set with it.

    The held-out readings are written to `assignments` as `([v0,v1,v2,v3,v4],component)`, and the
    components are reported. Duplicates of a reading stay on the same side of the split.
    """
    output = Output(spark, out, "reading_holdout_mixture")
    valid_df = keep_valid_records(
        readings.read_vectors(spark, data), ["reading_id"], ["features"], output
    )
    is_held_out = in_sample("reading_id", held_out, seed)
    mixture = _fit_all_fields(
        valid_df.filter(~is_held_out), k, max_iterations, tolerance, seed
    )
    output.report("components", mixture.components() if mixture else [])
    output_line = format_vector_assignment("features", "component").alias("out_line")
    assignments = with_component(valid_df.filter(is_held_out), mixture)
    return output.text(
        "assignments",
        assignments.select("reading_id", "component", output_line),
        "out_line",
    )


def reading_mixture_components(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    k: int = 2,
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a mixture on all five fields, save it as `mixture`, and return the saved parameters.

    One row per component and covariance matrix entry. Component 0 has the highest mean value.
    """
    valid_df = readings.read_vectors(spark, data).filter(is_ok())
    mixture = _fit_all_fields(valid_df, k, max_iterations, tolerance, seed)
    mixture_df = (
        mixture.to_table(spark)
        if mixture
        else create_small_dataframe(spark, [], MIXTURE_SCHEMA)
    )
    saved_df = Output(spark, out, "reading_mixture_components").table(
        "mixture", mixture_df
    )
    return (
        saved_df.select("*", posexplode("cov").alias("row_pos", "row"))
        .select("*", posexplode("row").alias("col_pos", "cell"))
        .select(
            col("component_id").cast("int").alias("component"),
            "row_pos",
            "col_pos",
            "weight",
            get("mean", "row_pos").alias("mean"),
            col("cell").alias("cov"),
        )
    )


def reading_mixture_size_choice(
    spark: SparkSession,
    data: InputPaths,
    *,
    ks: tuple[int, ...] = (1, 2, 3, 4, 5, 6),
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the number of components for the reading values by Bayesian information criterion.

    One row per k and component, ordered by mean. The k with the lowest `bic` is marked `chosen`.
    """
    values = distinct_points(readings.read_values(spark, data).filter(is_ok()))
    with repeated_sums(values) as points:
        settings = em.EmSettings(max_iterations, tolerance)
        mixtures = em.fit_with_random_starts(points, 1, sorted(ks), settings, seed)
        log_likelihoods = em.log_likelihoods(points, mixtures)
        n_rows = total_weight(points)
    # 3k - 1 free parameters: a mean, variance and weight per component, with weights summing to 1.
    bics = {
        k: (3 * k - 1) * math.log(n_rows) - 2 * log_likelihoods[k] for k in mixtures
    }
    rows = [
        (
            k,
            component_id,
            n_rows,
            *parameters,
            log_likelihoods[k],
            bics[k],
            k == min(bics, key=bics.get),
        )
        for k, mixture in mixtures.items()
        for component_id, parameters in enumerate(mixture.ordered().univariate())
    ]
    return create_small_dataframe(
        spark,
        rows,
        "k int, component int, n_rows bigint, weight double, mean double, variance double, "
        "log_likelihood double, bic double, chosen boolean",
    )


def _fit_all_fields(
    df: DataFrame, k: int, max_iterations: int, tolerance: float, seed: int
) -> Mixture | None:
    """Fit a mixture with `k` components on all numeric fields.

    The three status fields are collinear, so a ridge term is needed to keep covariances invertible.
    """
    settings = em.EmSettings(max_iterations, tolerance, ridge=em.MIN_VARIANCE)
    with repeated_sums(distinct_points(df)) as points:
        mixtures = em.fit_with_random_starts(
            points, len(readings.NUMERIC_FIELDS), [k], settings, seed
        )
    return mixtures[k].ordered(descending=True) if mixtures else None
