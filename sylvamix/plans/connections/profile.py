"""Load network connections and profile their labels and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from sylvamix.datasets import connections
from sylvamix.functions.vectors import euclidean_distance
from sylvamix.operators.joins import Lookup
from sylvamix.operators.records import load_records
from sylvamix.operators.statistics import (
    feature_moments,
    feature_profile,
    standardize_features,
    value_counts,
)
from sylvamix.runtime import materialize
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths

# A HyperLogLog sketch of 2^15 buckets has a standard error of 0.6%.
SKETCH_BITS = 15


def connection_load(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Parse connection lines into a typed table and quarantine invalid lines with a reason.

    Returns one row per line, with an `outcome` of 'empty', 'width', 'number' or 'ok'. Only 'ok'
    rows have a `label` and 38 `features`. With `strict`, any invalid line fails the job.
    """
    return load_records(
        connections.read_connections(spark, data),
        ["conn_id", "sensor_id", "captured_at"],
        ["label", "features"],
        Output(spark, out, "connection_load"),
        strict,
    )


def connection_label_counts(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count connections per label. `place` ranks the labels by descending frequency."""
    return value_counts(connections.read_valid_connections(spark, data), "label")


def connection_feature_moments(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute each feature's sum, sum of squares, mean and population standard deviation."""
    return feature_moments(connections.read_valid_connections(spark, data))


def connection_standardize(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Standardize each feature to a z-score `z`, so that no single feature dominates distances."""
    scaled = standardize_features(connections.read_valid_connections(spark, data))
    return scaled.select("conn_id", posexplode("features").alias("pos", "z"))


def connection_label_profile(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute the mean of each feature per label, both raw and as a z-score."""
    return feature_profile(connections.read_valid_connections(spark, data), "label")


def connection_label_spread(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Measure how tightly the connections of each label are clustered.

    Returns the mean and maximum distance to each label's centroid, using standardized features.
    """
    parsed = connections.read_valid_connections(spark, data).select(
        "conn_id", "label", "features"
    )
    scaled = standardize_features(materialize(parsed))
    mean_vector = sort_array(collect_list(struct("pos", "mean")))["mean"].alias(
        "center"
    )
    centers = Lookup.of(
        feature_moments(scaled, by=["label"]).groupBy("label").agg(mean_vector), "label"
    )
    distances = centers.attach(scaled).withColumn(
        "distance", euclidean_distance("features", "center")
    )
    return distances.groupBy("label").agg(
        count("*").alias("n"),
        avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def connection_distinct_vectors(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Estimate distinct feature vectors per label. Flood attacks have few for their row count."""
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("features"), SKETCH_BITS)
    )
    return (
        connections.read_valid_connections(spark, data)
        .groupBy("label")
        .agg(
            count("*").alias("n"),
            least(approx_distinct, count("*")).alias("n_distinct"),
        )
    )
