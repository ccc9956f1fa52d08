"""K-means clustering jobs for network connections.

Fitted centers are saved as `centers`, with the `connection_centers` schema and set name 'fitted'.
Jobs that standardize features also save the means and standard deviations as `scaling`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, lit, row_number

from sylvamix.datasets import connections
from sylvamix.functions.columns import deterministic_uniform
from sylvamix.functions.vectors import format_cluster_line
from sylvamix.operators.batches import distinct_points, repeated_sums
from sylvamix.operators.centers import Centers
from sylvamix.operators.kmeans import (
    MAX_ITERATIONS,
    TOLERANCE,
    KMeansSettings,
    PointSet,
)
from sylvamix.operators.lloyd import Progress, refine
from sylvamix.operators.metrics import cluster_label_counts
from sylvamix.operators.one_hot import OneHotSpace
from sylvamix.operators.sampling import in_sample
from sylvamix.runtime import DEFAULT_SEED
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths


def connection_cluster_label_counts(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    k: int = 2,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the raw features and count known labels per cluster, sorted by cluster and label."""
    output = Output(spark, out, "connection_cluster_label_counts")
    df = connections.validate_connections(spark, data, output, "label")
    centers = _fit_centers(
        df, k, KMeansSettings(max_iterations, tolerance, seed), output
    )
    output.report("centers", centers.matrix.tolist())
    return (
        cluster_label_counts(_assign_clusters(df, centers), "cluster_no")
        .withColumn("label_total", F.sum("n").over(Window.partitionBy("label")))
        .orderBy("cluster_no", "label")
    )


def connection_cluster_sample_export(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    k: int = 100,
    fraction: float = 0.05,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster all connections and export a random `sample` of `cluster,features...` lines to plot."""
    output = Output(spark, out, "connection_cluster_sample_export")
    df = connections.validate_connections(spark, data, output)
    centers = _fit_centers(
        df, k, KMeansSettings(max_iterations, tolerance, seed), output
    )
    sample = _assign_clusters(df.filter(in_sample("conn_id", fraction, seed)), centers)
    line = format_cluster_line("cluster_no", "features").alias("out_line")
    return output.text(
        "sample", sample.select("conn_id", "cluster_no", line), "out_line"
    )


def connection_anomalies(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    k: int = 100,
    top: int = 100,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster standardized connections and return the `top` farthest from their nearest center."""
    output = Output(spark, out, "connection_anomalies")
    df = connections.standardize(
        connections.validate_connections(spark, data, output, "label"), output
    )
    settings = KMeansSettings(max_iterations, tolerance, seed, standardized=True)
    centers = _fit_centers(df, k, settings, output)
    sort_keys = [desc("distance"), "conn_id"]
    return (
        centers.assign(df)
        .orderBy(*sort_keys)
        .limit(top)
        .withColumn("place", row_number().over(Window.orderBy(*sort_keys)))
        .join(broadcast(centers.to_table(spark, connections.FITTED_SET)), "center_id")
        .select("conn_id", "place", "label", "center", "distance")
    )


def connection_mixed_clusters(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    k: int = 100,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster on standardized numeric features plus one-hot encoded protocol, service and flag.

    The `categories` table maps each categorical value to its dimension in the saved centers.
    """
    output = Output(spark, out, "connection_mixed_clusters")
    categorical_cols = list(connections.TEXT_FIELDS)
    df = connections.validate_connections(
        spark, data, output, "label", *categorical_cols
    )
    encoder = OneHotSpace.fit(df, len(connections.NUMERIC_FIELDS), categorical_cols)
    df = encoder.encode(connections.standardize(df, output))
    settings = KMeansSettings(max_iterations, tolerance, seed, standardized=True)
    centers = PointSet.of(df, "conn_id").fit(k, settings, encoder.sparse_vectors())
    connections.save_centers(centers, output)
    output.table("categories", encoder.codes.table)
    return encoder.assign(df, centers).select(
        "conn_id", "label", _cluster_no(), "distance"
    )


def connection_sampled_kmeans(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    k: int = 100,
    fraction: float = 0.05,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means on a random sample of standardized connections for speed, then assign all rows.

    Training uses exactly the rows flagged `in_sample`. The row with the lowest random value is
    always included, so even a tiny input yields a center. The `sample` report records whether
    that row had to be added.
    """
    output = Output(spark, out, "connection_sampled_kmeans")
    df = connections.standardize(
        connections.validate_connections(spark, data, output), output
    )
    is_sampled = in_sample("conn_id", fraction, seed)
    random_value = deterministic_uniform(seed, "conn_id")
    n_sampled, min_value = df.agg(count_if(is_sampled), F.min(random_value)).first()
    output.report(
        "sample",
        {"drawn": n_sampled, "added": int(min_value is not None and not n_sampled)},
    )
    df = df.withColumn("in_sample", is_sampled | (random_value == lit(min_value)))
    settings = KMeansSettings(max_iterations, tolerance, seed, standardized=True)
    centers = _fit_centers(df.filter("in_sample"), k, settings, output)
    return _assign_clusters(df, centers).select(
        "conn_id", "in_sample", "cluster_no", "distance"
    )


def connection_kmeans_refinement(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    center_set: str = "watch",
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Refine a stored set of centers by running k-means on all connections.

    Each iteration is checkpointed under `iterations`, and a run with the same `out` resumes from
    the latest checkpoint. `n_rows` is the size of each cluster in the final iteration.
    """
    output = Output(spark, out, "connection_kmeans_refinement")
    journal = output.journal("iterations", center_set=center_set, tolerance=tolerance)
    if checkpoint := journal.last():
        progress = Progress.from_json(checkpoint)
    else:
        progress = Progress.start(connections.read_centers(spark, data, center_set))
    with repeated_sums(
        distinct_points(connections.read_valid_connections(spark, data))
    ) as points:
        for (step,) in refine(points, [progress], max_iterations, tolerance):
            journal.append(step.to_json())
            progress = step
    return progress.centers.coordinates(spark, progress.sizes)


def _fit_centers(
    df: DataFrame, k: int, settings: KMeansSettings, output: Output
) -> Centers:
    centers = PointSet.of(df, "conn_id").fit(k, settings)
    connections.save_centers(centers, output)
    return centers


def _assign_clusters(df: DataFrame, centers: Centers) -> DataFrame:
    return centers.assign(df).select("*", _cluster_no())


def _cluster_no() -> Column:
    return col("center_id").cast("int").alias("cluster_no")
