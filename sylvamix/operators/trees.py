"""Train single decision trees with `pyspark.ml` and extract their rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    raise_error,
    size,
    sort_array,
    when,
)

from sylvamix.functions.fields import is_integer_in_range
from sylvamix.operators.forest import Forest
from sylvamix.operators.sampling import in_bounded_sample
from sylvamix.runtime import (
    DEFAULT_SEED,
    repartition_deterministically,
    collect_bounded,
    materialize,
)
from sylvamix.sources.output import Output

IMPURITIES = ("gini", "entropy")
MAX_CLASSES = 2_000
MAX_DEPTH = 30
ROWS_PER_TASK = range(10_000, 250_000)

# Default cap on training rows, since a deep tree's node count grows linearly with the row count.
MAX_TRAIN_ROWS = 500_000


@dataclass(frozen=True)
class FeatureLayout:
    """Feature and class counts. `categories` maps categorical feature indices to cardinalities."""

    n_features: int
    n_classes: int
    categories: Mapping[int, int] = field(default_factory=dict)

    @property
    def most_codes(self) -> int:
        """The maximum categorical cardinality. Training needs at least this many bins and rows."""
        return max(self.categories.values(), default=1)


@dataclass(frozen=True)
class ClassNames:
    """Label encoder that maps sorted string labels to zero-based indices."""

    names: list[str]

    @classmethod
    def of(cls, examples: DataFrame, label: str) -> "ClassNames":
        """Build an encoder from the distinct values of the `label` column."""
        rows = collect_bounded(
            examples.select(label).distinct(), MAX_CLASSES, "classes"
        )
        return cls(sorted(name for (name,) in rows))

    def encode(self, label: str) -> Column:
        """Map a column of known labels to class indices."""
        return array_position(self._array(), col(label)).cast("int") - 1

    def decode(self, number: str) -> Column:
        """Map a column of class indices back to labels."""
        return get(self._array(), number)

    def _array(self) -> Column:
        return lit(self.names).cast("array<string>")


class TreeSettings(NamedTuple):
    """Decision tree hyperparameters."""

    impurity: str
    max_depth: int
    max_bins: int


@dataclass(frozen=True)
class FittedTree:
    """Wrapper around a fitted `pyspark.ml` decision tree model."""

    spark: SparkSession
    model: DecisionTreeClassificationModel

    @cached_property
    def rules(self) -> DataFrame:
        """The rules table, with `tree_id` 0, built from the saved model's node data."""
        model_path = Output.scratch(self.spark).path("tree")
        self.model.save(model_path)
        return _nodes_to_rules(
            self.spark.read.parquet(f"{model_path}/data").withColumn("tree_id", lit(0))
        )

    def forest(self) -> Forest:
        """Convert the model to a single-tree `Forest` for prediction."""
        return Forest.from_table(self.rules, self.model.numFeatures)


@dataclass(frozen=True)
class TrainingSet:
    """Prepared training data in a deterministic order, reusable across fits."""

    frame: DataFrame
    layout: FeatureLayout

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        key: str,
        layout: FeatureLayout,
        max_rows: int | None = None,
        n_fits: int = 1,
    ) -> "TrainingSet":
        """Prepare rows with a unique `key`, `features` and `label` for `n_fits` concurrent fits.

        Inputs larger than `max_rows` are downsampled to that size by hashing the key. A row that
        does not match `layout` fails the job.
        """
        is_sampled, n_rows = in_bounded_sample(examples, key, max_rows)
        if n_rows < layout.most_codes:
            raise ValueError(
                f"too few rows to train on: {n_rows}, not {layout.most_codes} or more"
            )
        repartitioned = repartition_deterministically(
            examples.filter(is_sampled), col(key), n_rows, ROWS_PER_TASK, n_fits
        )
        prepared = repartitioned.select(
            key, _features_column(layout), _label_column(layout)
        )
        return cls(materialize(prepared), layout)


def settings_grid(
    impurities: Sequence[str], depths: Sequence[int], bins: Sequence[int]
) -> list[TreeSettings]:
    """Build the hyperparameter grid, with impurity varying slowest and bins fastest."""
    return [TreeSettings(*values) for values in product(impurities, depths, bins)]


def validate_settings(settings: TreeSettings, layout: FeatureLayout) -> None:
    """Raise `ValueError` before training if the hyperparameters are invalid."""
    min_bins = max(layout.most_codes, 2)
    if settings.impurity not in IMPURITIES:
        raise ValueError(
            f"impurity must be one of {IMPURITIES}, not {settings.impurity!r}"
        )
    if not 0 <= settings.max_depth <= MAX_DEPTH:
        raise ValueError(
            f"max_depth must be 0 to {MAX_DEPTH}, not {settings.max_depth}"
        )
    if settings.max_bins < min_bins:
        raise ValueError(
            f"max_bins must be at least {min_bins}, not {settings.max_bins}"
        )


def in_training_limit(examples: DataFrame, key: str, max_rows: int | None) -> Column:
    """Return a predicate that selects up to `max_rows` training rows. Raise if there are none."""
    is_sampled, n_rows = in_bounded_sample(examples, key, max_rows)
    if not n_rows:
        raise ValueError("too few rows to train on: 0, not 1 or more")
    return is_sampled


def validated_features(layout: FeatureLayout) -> Column:
    """Return the `features` column, failing the job on any row that does not match `layout`."""
    features = col("features")
    is_valid = size(features) == layout.n_features
    for index, cardinality in layout.categories.items():
        is_valid &= is_integer_in_range(features[index], 0, cardinality - 1)
    error_message = concat(features.cast("string"), lit(f" does not fit {layout}"))
    return (
        when(is_valid, features).otherwise(raise_error(error_message)).alias("features")
    )


def fit_tree(
    training: TrainingSet, settings: TreeSettings, seed: int = DEFAULT_SEED
) -> FittedTree:
    """Train a decision tree classifier. Its nodes must fit in driver memory."""
    estimator = DecisionTreeClassifier(
        seed=seed, **_estimator_params(settings, training.layout)
    )
    return FittedTree(training.frame.sparkSession, estimator.fit(training.frame))


def _estimator_params(settings: TreeSettings, layout: FeatureLayout) -> dict:
    validate_settings(settings, layout)
    return {
        "impurity": settings.impurity,
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        # Cache each row's node ID to avoid sending the partially built trees with every task.
        "cacheNodeIds": True,
    }


def _features_column(layout: FeatureLayout) -> Column:
    """Return validated vectors with the metadata estimators use to detect categorical features."""
    ml_attr = {"num_attrs": layout.n_features}
    if layout.categories:
        numeric = [
            {"idx": i} for i in range(layout.n_features) if i not in layout.categories
        ]
        nominal = [{"idx": i, "num_vals": n} for i, n in layout.categories.items()]
        ml_attr["attrs"] = {"nominal": nominal} | (
            {"numeric": numeric} if numeric else {}
        )
    vectors = array_to_vector(validated_features(layout))
    return vectors.alias("features", metadata={"ml_attr": ml_attr})


def _label_column(layout: FeatureLayout) -> Column:
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(layout.n_classes, 2)}}
    return col("label").cast("double").alias("label", metadata=metadata)


def _nodes_to_rules(nodes: DataFrame) -> DataFrame:
    """Convert saved nodes, linked by child `id`, to rules. Each tree is numbered in one task."""

    def add_node_numbers(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        children = np.column_stack([tree["leftChild"], tree["rightChild"]])
        node_no = np.ones(len(tree), np.int64)
        level = np.array([0])
        while len(level := level[children[level, 0] >= 0]):
            node_no[children[level]] = 2 * node_no[level, None] + [0, 1]
            level = children[level].ravel()
        return tree.append_column("node_no", [node_no])

    is_leaf = col("leftChild") < 0
    split = col("split")
    is_categorical = split["numCategories"] > 0
    split_values = split["leftCategoriesOrThreshold"]
    rule_cols = {
        "feature": when(~is_leaf, split["featureIndex"]),
        "threshold": when(~is_leaf & ~is_categorical, get(split_values, 0)),
        "left_codes": when(is_categorical, sort_array(split_values.cast("array<int>"))),
        "leaf_label": when(is_leaf, col("prediction").cast("int")),
    }
    node_rules = nodes.withColumns(rule_cols).select(
        "tree_id", "id", "leftChild", "rightChild", *rule_cols
    )
    schema = f"{node_rules.schema.toDDL()}, node_no bigint"
    numbered = node_rules.groupBy("tree_id").applyInArrow(add_node_numbers, schema)
    return numbered.select(col("tree_id").cast("bigint"), "node_no", *rule_cols)
