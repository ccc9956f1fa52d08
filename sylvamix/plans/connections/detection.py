"""Anomaly detection and principal component analysis (PCA) for network traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from sylvamix.datasets import connections
from sylvamix.operators.kmeans import (
    MAX_ITERATIONS,
    TOLERANCE,
    KMeansSettings,
    PointSet,
)
from sylvamix.operators.principal_axes import PrincipalAxes
from sylvamix.operators.ranking import upper_cutoff
from sylvamix.operators.records import validate_records, keep_valid_records
from sylvamix.runtime import DEFAULT_SEED, materialize, create_small_dataframe
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths


def connection_detector_backtest(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    test_from: str = "2025-03-22",
    normal_label: str = "benign.",
    k: int = 100,
    alarm_percent: int = 1,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train an anomaly detector on normal traffic before `test_from` and backtest on later rows.

    The detector runs k-means on standardized features and uses the lowest distance threshold
    exceeded by at most `alarm_percent` percent of training rows. It is saved as `scaling`,
    `centers` and `threshold`, then reloaded to score the test set. The `label_alerts` table holds
    the test alert rate per label. Malformed lines and lines without a timestamp are quarantined.
    """
    output = Output(spark, out, "connection_detector_backtest")
    captured_at = col("captured_at")
    validated = validate_records(
        connections.read_connections(spark, data), captured_at.isNotNull(), "time"
    )
    df = keep_valid_records(
        validated, ["conn_id"], ["captured_at", "label", "features"], output
    )
    is_test = captured_at >= lit(datetime.fromisoformat(test_from).isoformat()).cast(
        "timestamp_ntz"
    )

    normal_traffic = connections.standardize(
        df.filter(~is_test & (df.label == normal_label)), output
    )
    settings = KMeansSettings(max_iterations, tolerance, seed, standardized=True)
    centers = PointSet.of(normal_traffic, "conn_id").fit(k, settings)
    connections.save_centers(centers, output)
    train = materialize(
        centers.assign(normal_traffic).select("conn_id", "label", "distance")
    )
    threshold = upper_cutoff(train, "distance", alarm_percent)
    output.table(
        "threshold", create_small_dataframe(spark, [(threshold,)], "threshold double")
    )

    columns = ["label", "distance", "threshold", "alert"]
    test = apply_detector(df.filter(is_test), output.folder)
    test = materialize(test.select("conn_id", *columns))
    alert_rates = test.groupBy("label").agg(
        count("*").alias("n_rows"), avg(col("alert").cast("int")).alias("alert_share")
    )
    output.table("label_alerts", alert_rates)
    return (
        _with_alert(train, threshold)
        .select("conn_id", lit("train").alias("subset"), *columns)
        .union(test.select("conn_id", lit("test"), *columns))
    )


def apply_detector(df: DataFrame, model_path: str) -> DataFrame:
    """Score parsed connections with a saved detector, adding `distance`, `threshold` and `alert`."""
    spark = df.sparkSession
    input_paths = {"connection_centers": f"{model_path}/centers"}
    centers = connections.read_centers(spark, input_paths, connections.FITTED_SET)
    rescale = connections.read_scaling(spark, f"{model_path}/scaling")
    (threshold,) = spark.read.parquet(f"{model_path}/threshold").first()
    return _with_alert(centers.assign(rescale(df)), threshold)


def connection_principal_components(
    spark: SparkSession, data: InputPaths, out: str | None = None, *, n_axes: int = 3
) -> DataFrame:
    """Project standardized connections onto their top principal components for plotting.

    The `axes` report contains each component's loadings and explained variance.
    """
    output = Output(spark, out, "connection_principal_components")
    df = connections.standardize(
        connections.validate_connections(spark, data, output, "label"), output
    )
    pca = PrincipalAxes.fit(df, len(connections.NUMERIC_FIELDS), n_axes)
    output.report("axes", pca.describe())
    component_cols = (col("along")[i].alias(f"pc_{i + 1}") for i in range(n_axes))
    return df.withColumn("along", pca.coordinates()).select(
        "conn_id", "label", *component_cols
    )


def _with_alert(df: DataFrame, threshold: float | None) -> DataFrame:
    threshold_col = lit(threshold).cast("double")
    return df.withColumns(
        {"threshold": threshold_col, "alert": col("distance") > threshold_col}
    )
