"""Classify network connections by attack type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from sylvamix.datasets import connections
from sylvamix.operators.bagging import RandomForest
from sylvamix.operators.metrics import class_metrics, confusion_counts
from sylvamix.operators.sampling import in_sample
from sylvamix.operators.trees import (
    MAX_TRAIN_ROWS,
    ClassNames,
    FeatureLayout,
    TreeSettings,
)
from sylvamix.runtime import DEFAULT_SEED
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths


def connection_attack_forest(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    n_trees: int = 20,
    impurity: str = "entropy",
    max_depth: int = 30,
    max_bins: int = 300,
    held_out: float = 0.2,
    max_train_rows: int = MAX_TRAIN_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a random forest on connections and return held-out precision and recall per label.

    Every input label is reported with its row count `n_rows`, because overall accuracy hides
    performance on rare attacks. Training uses at most `max_train_rows` connections, sampled by ID.
    The entire held-out set is scored.
    """
    output = Output(spark, out, "connection_attack_forest")
    df = connections.validate_connections(spark, data, output, "label")
    is_held_out = in_sample("conn_id", held_out, seed)
    train = df.filter(~is_held_out)
    test = df.filter(is_held_out)
    label_encoder = ClassNames.of(train, "label")
    layout = FeatureLayout(len(connections.NUMERIC_FIELDS), len(label_encoder.names))
    examples = train.withColumn("label", label_encoder.encode("label"))
    settings = TreeSettings(impurity, max_depth, max_bins)
    estimator = RandomForest("conn_id", layout, settings, n_trees, seed=seed)
    forest = estimator.fit(examples, max_train_rows).forest()

    scored = forest.vote(test).withColumn(
        "prediction", label_encoder.decode("prediction")
    )
    label_counts = df.groupBy("label").agg(count("*").alias("n_rows"))
    return label_counts.join(
        class_metrics(confusion_counts(scored)), "label", "left"
    ).fillna(0)
