"""Learning curves: a decision tree's training and validation accuracy by training set size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    try_divide,
    when,
    xxhash64,
)

from sylvamix.operators.ensembles import Ensemble
from sylvamix.operators.sampling import in_sample
from sylvamix.operators.trees import FeatureLayout, TreeSettings
from sylvamix.runtime import DEFAULT_SEED, create_small_dataframe


def in_training_sample(key: str, percent: int, seed: int) -> Column:
    """Return whether a row is in a random `percent` of the training set. Samples are nested."""
    # Rehash the key, because the train/validation split may have used the same seed.
    return (col("subset") == "train") & in_sample(xxhash64(key), percent / 100, seed)


def learning_curve(
    examples: DataFrame,
    key: str,
    layout: FeatureLayout,
    settings: TreeSettings,
    percents: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a tree to each `percent` of the rows whose `subset` is 'train', with no row limit.

    `train_accuracy` is computed on exactly the `n_fitted` rows a tree was trained on, and
    `validation_accuracy` on all rows whose `subset` is 'validation'. Each is null if there are no
    rows to fit or score. All trees share the same passes over the data for training and scoring.
    """
    percents = sorted(set(percents))
    sample_flags = array(
        [in_training_sample(key, percent, seed) for percent in percents]
    )
    subset = col("subset")
    train = examples.filter(subset == "train")
    weights = sample_flags.cast("array<int>")
    trees = Ensemble.grow(train, weights, layout, [settings] * len(percents), seed=seed)

    scored = trees.predict(examples.filter(subset.isin("train", "validation")), key)
    per_tree = arrays_zip(lit(percents), sample_flags, "predictions")
    tree_predictions = inline(per_tree).alias("percent", "is_fitted", "prediction")
    is_fitted = col("is_fitted")
    is_correct = col("prediction") == col("label")

    def accuracy(condition: Column) -> Column:
        fraction_correct = try_divide(
            count_if(condition & is_correct), count_if(condition)
        )
        return when(bool_or(is_fitted), fraction_correct)

    scores = (
        scored.select("label", "subset", tree_predictions)
        .groupBy("percent")
        .agg(
            count_if(is_fitted).alias("n_fitted"),
            accuracy(is_fitted).alias("train_accuracy"),
            accuracy(subset == "validation").alias("validation_accuracy"),
        )
    )
    percents_df = create_small_dataframe(
        examples.sparkSession, zip(percents), "percent int"
    )
    return percents_df.join(scores, "percent", "left").fillna(0, ["n_fitted"])
