"""Score readings with the stored bivariate mixture, and refit it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sylvamix.datasets import readings
from sylvamix.functions.columns import rounded_sort_key
from sylvamix.operators import em
from sylvamix.operators.batches import distinct_points, repeated_sums, total_weight
from sylvamix.operators.ranking import lowest_percent
from sylvamix.operators.records import is_ok
from sylvamix.runtime import materialize
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths


def nominal_mixture_assignment(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each reading's most likely stored component, posterior probability and log-density."""
    return readings.deduplicate_readings(
        _score_readings(spark, data), "component_id", "probability", "log_density"
    )


def reading_unlikely_tail(
    spark: SparkSession, data: InputPaths, *, percent: int = 1
) -> DataFrame:
    """Flag exactly the bottom `percent` of readings by log-density under the stored mixture."""
    scored_df = _score_readings(spark, data).withColumn(
        "value", col("features")[readings.VALUE]
    )
    deduplicated_df = materialize(
        readings.deduplicate_readings(scored_df, "machine_id", "value", "log_density")
    )
    return lowest_percent(
        deduplicated_df, rounded_sort_key("log_density", 9), "reading_id", percent
    )


def nominal_mixture_refit(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
    ridge: float = em.MIN_VARIANCE,
) -> DataFrame:
    """Refit the stored mixture to the observed readings, with full covariance matrices.

    The result is saved as `mixture`, a drop-in replacement for `nominal_mixture`.
    """
    mixture = readings.read_nominal_mixture(spark, data)
    valid_df = readings.read_vectors(spark, data, readings.NOMINAL_FIELDS).filter(
        is_ok()
    )
    with repeated_sums(distinct_points(valid_df)) as points:
        if total_weight(points):
            settings = em.EmSettings(max_iterations, tolerance, ridge)
            mixture_df = em.fit_from_initial(
                points, mixture, settings
            ).mixture.to_table(spark)
        else:
            mixture_df = mixture.to_table(spark).limit(0)
    saved_df = Output(spark, out, "nominal_mixture_refit").table("mixture", mixture_df)
    mean, cov = col("mean"), col("cov")
    return saved_df.select(
        "component_id",
        "weight",
        mean[0].alias("mean_0"),
        mean[1].alias("mean_1"),
        cov[0][0].alias("variance_0"),
        cov[1][1].alias("variance_1"),
        cov[0][1].alias("covariance"),
    )


def _score_readings(spark: SparkSession, data: InputPaths) -> DataFrame:
    readings_df = readings.read_vectors(spark, data, readings.NOMINAL_FIELDS)
    return readings.read_nominal_mixture(spark, data).assign(readings_df)
