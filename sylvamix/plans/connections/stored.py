"""Score network traffic against stored sets of cluster centers.

Every job assigns each connection to its nearest center, breaking ties by lowest center ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from sylvamix.datasets import connections
from sylvamix.functions.columns import rounded_sort_key
from sylvamix.functions.times import day_of
from sylvamix.operators.centers import (
    assign_to_center_sets,
    drift,
    load_center_sets,
    silhouette_scores,
)
from sylvamix.operators.metrics import cluster_purity
from sylvamix.operators.ranking import approx_percentiles, top_per_group
from sylvamix.sources.tables import InputPaths, read_table


def connection_nearest_center(
    spark: SparkSession,
    data: InputPaths,
    *,
    center_set: str = "fine",
    scaling: str | None = None,
) -> DataFrame:
    """Return each connection's nearest stored center and the distance to it.

    If the centers were fitted on standardized features, pass the path of their saved `scaling`.
    """
    centers = connections.read_centers(spark, data, center_set)
    df = connections.read_valid_connections(spark, data).transform(
        connections.read_scaling(spark, scaling)
    )
    return centers.assign(df).select("conn_id", "label", "center_id", "distance")


def sensor_farthest_connections(
    spark: SparkSession, data: InputPaths, *, center_set: str = "fine", top: int = 10
) -> DataFrame:
    """Return the `top` connections farthest from their nearest center for each sensor."""
    centers = connections.read_centers(spark, data, center_set)
    with_sensor = connections.read_valid_connections(spark, data).filter(
        col("sensor_id").isNotNull()
    )
    sort_keys = [rounded_sort_key("distance", 6).desc(), "conn_id"]
    farthest = top_per_group(centers.assign(with_sensor), ["sensor_id"], sort_keys, top)
    return farthest.select("sensor_id", "place", "conn_id", "center_id", "distance")


def center_set_scores(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute the mean distance `score` and sum of squared distances `cost` of each center set.

    `n_used` is the number of centers with at least one assigned connection.
    """
    centers_df, assignments = _assign_to_stored_center_sets(spark, data)
    distance = col("distance")
    center_stats = assignments.groupBy("center_id").agg(
        count("*").alias("n"),
        F.sum(distance).alias("distance"),
        F.sum(distance * distance).alias("cost"),
    )
    return (
        centers_df.join(center_stats, "center_id", "left")
        .groupBy("set_name")
        .agg(
            count("*").cast("int").alias("n_centers"),
            count("n").cast("int").alias("n_used"),
            zeroifnull(F.sum("n")).alias("n_rows"),
            (F.sum(distance) / F.sum("n")).alias("score"),
            F.sum("cost").alias("cost"),
        )
    )


def center_label_entropy(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute each stored center's cluster size, most frequent label, purity and label entropy."""
    centers_df, assignments = _assign_to_stored_center_sets(spark, data)
    return centers_df.join(
        cluster_purity(assignments, "center_id"), "center_id", "left"
    ).fillna(0, ["n"])


def center_silhouettes(
    spark: SparkSession, data: InputPaths, *, center_set: str = "watch"
) -> DataFrame:
    """Compute each cluster's mean silhouette score over all its connections."""
    centers = connections.read_centers(spark, data, center_set)
    return silhouette_scores(connections.read_valid_connections(spark, data), centers)


def center_daily_drift(
    spark: SparkSession, data: InputPaths, *, center_set: str = "watch"
) -> DataFrame:
    """Measure daily drift in the distribution of cluster assignments to signal when to retrain."""
    centers = connections.read_centers(spark, data, center_set)
    with_timestamp = connections.read_valid_connections(spark, data).filter(
        col("captured_at").isNotNull()
    )
    with_day = with_timestamp.withColumn("capture_day", day_of("captured_at"))
    return drift(centers.assign(with_day), "capture_day")


def center_distance_percentiles(
    spark: SparkSession,
    data: InputPaths,
    *,
    center_set: str = "watch",
    percents: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate distance percentiles per cluster for use as alert thresholds."""
    centers = connections.read_centers(spark, data, center_set)
    assignments = centers.assign(connections.read_valid_connections(spark, data))
    percentiles = approx_percentiles(assignments, ["center_id"], "distance", percents)
    return percentiles.select("center_id", "percent", "n", "distance")


def _assign_to_stored_center_sets(
    spark: SparkSession, data: InputPaths
) -> tuple[DataFrame, DataFrame]:
    centers_df = read_table(spark, data, "connection_centers")
    center_sets = list(load_center_sets(centers_df).values())
    assignments = assign_to_center_sets(
        connections.read_valid_connections(spark, data), center_sets
    )
    return centers_df.select("center_id", "set_name"), assignments
