"""Apply and evaluate a forest model stored as a rules table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count_if, dense_rank, desc, posexplode

from sylvamix.datasets import cover
from sylvamix.operators.forest import NO_PREDICTION
from sylvamix.operators.metrics import (
    accuracy,
    class_metrics,
    confusion_matrix,
    with_accuracy,
)
from sylvamix.operators.records import is_ok
from sylvamix.runtime import create_small_dataframe
from sylvamix.sources.tables import InputPaths


def stored_forest_votes(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Score each request by the stored forest's majority vote. Malformed requests get nulls."""
    predictions = cover.read_stored_forest(spark, data).vote(
        cover.read_requests(spark, data)
    )
    return predictions.select("request_id", "sent_at", "line", "prediction", "votes")


def stored_forest_confusion_matrix(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute the stored forest's full confusion matrix on labeled plots."""
    plots = cover.read_decoded_plots(spark, data).filter(is_ok())
    return confusion_matrix(
        cover.read_stored_forest(spark, data).vote(plots), cover.N_CLASSES
    )


def stored_tree_class_metrics(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute per-class precision and recall for each stored tree, and rank trees by accuracy.

    `place` holds the rank, with ties broken by descending `tree_id`.
    """
    forest = cover.read_stored_forest(spark, data)
    trees = create_small_dataframe(
        spark, enumerate(forest.tree_ids), "tree_no int, tree_id bigint"
    )
    predictions = posexplode(forest.tree_predictions()).alias("tree_no", "prediction")
    scored = (
        cover.read_decoded_plots(spark, data)
        .filter(is_ok())
        .select("label", predictions)
    )
    matrices = confusion_matrix(scored, cover.N_CLASSES, trees.select("tree_no"))
    per_class = class_metrics(matrices, ["tree_no"]).filter(
        col("label") != NO_PREDICTION
    )
    metrics = with_accuracy(per_class, ["tree_no"])
    rank = dense_rank().over(Window.orderBy(desc("accuracy"), desc("tree_id")))
    return (
        broadcast(trees)
        .join(metrics, "tree_no")
        .drop("tree_no")
        .withColumn("place", rank)
    )


def stored_forest_size_curve(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute the accuracy of the first n stored trees for each n, to help choose a forest size."""
    forest = cover.read_stored_forest(spark, data)
    predictions = posexplode(forest.growing_predictions()).alias(
        "last_tree", "prediction"
    )
    n_correct = count_if(col("label") == col("prediction"))
    scores = (
        cover.read_decoded_plots(spark, data)
        .filter(is_ok())
        .select("label", predictions)
        .groupBy((col("last_tree") + 1).alias("n_trees"))
        .agg(n_correct.alias("n_correct"), accuracy().alias("accuracy"))
    )
    forest_sizes = create_small_dataframe(
        spark, [(n + 1,) for n in range(len(forest.tree_ids))], "n_trees int"
    )
    return forest_sizes.join(scores, "n_trees", "left").fillna(0)
