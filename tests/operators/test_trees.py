import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array

from sylvamix.operators import forest, trees
from sylvamix.operators.forest import RULE_SCHEMA, Forest
from sylvamix.operators.metrics import accuracy
from sylvamix.operators.trees import FeatureLayout, TrainingSet, TreeSettings
from sylvamix.runtime import create_small_dataframe

LAYOUT = FeatureLayout(n_features=2, n_classes=3, categories={1: 5})
EXAMPLE_SCHEMA = "id int, features array<double>, label int"


@pytest.fixture(scope="module")
def examples(spark):
    """Return noisy examples labeled 2 for categories 1 and 3, else by a near-zero feature's sign."""
    rng = np.random.default_rng(0)
    numeric_values = rng.normal(scale=1e-5, size=400)
    categories = rng.integers(5, size=400)
    labels = np.where(np.isin(categories, [1, 3]), 2, numeric_values > 0)
    labels[::20] = 0
    rows = zip(
        range(400),
        np.column_stack([numeric_values, categories]).tolist(),
        labels.tolist(),
    )
    return create_small_dataframe(spark, rows, EXAMPLE_SCHEMA)


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.of(examples, "id", LAYOUT)


def make_stump(
    tree_id, left_label, right_label, feature, threshold=None, left_codes=None
):
    leaves = [
        (tree_id, 2, None, None, None, left_label),
        (tree_id, 3, None, None, None, right_label),
    ]
    return [*leaves, (tree_id, 1, feature, threshold, left_codes, None)]


def make_forest(spark, rules, n_features):
    return Forest.from_table(
        create_small_dataframe(spark, rules, RULE_SCHEMA), n_features
    )


def collect_votes(spark, rules, feature_vectors):
    df = create_small_dataframe(spark, zip(feature_vectors), "features array<double>")
    return [row[1:] for row in make_forest(spark, rules, 2).vote(df).collect()]


def test_votes_follow_numeric_and_categorical_splits_and_ties_resolve_to_lowest_label(
    spark,
):
    rules = make_stump(9, 4, 1, feature=0, threshold=5.0)
    rules += make_stump(-2, 4, 6, feature=1, left_codes=[0, 39])

    votes = collect_votes(spark, rules, [[5, 39], [5, 1], [5.01, 0], None])

    assert votes == [(4, 2), (4, 1), (1, 1), (None, None)]


def test_incomplete_split_routes_right_and_null_label_casts_no_vote(spark):
    null_feature_rules = make_stump(1, 0, 3, None, threshold=5.0) + make_stump(
        2, 0, 3, None, left_codes=[0]
    )

    assert collect_votes(
        spark, null_feature_rules + make_stump(3, 0, 3, feature=1), [[0, 0]]
    ) == [(3, 3)]
    assert collect_votes(spark, make_stump(1, None, 3, 0, threshold=5.0), [[0, 0]]) == [
        (None, None)
    ]


def test_rejects_missing_nodes_out_of_range_features_and_oversized_forests(
    spark, monkeypatch
):
    rules = make_stump(0, 1, 2, feature=53, threshold=0.0)
    with pytest.raises(ValueError, match="lack"):
        make_forest(spark, rules[1:], 54)
    with pytest.raises(ValueError, match="beyond"):
        make_forest(spark, rules, 12)
    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 10)
    with pytest.raises(ValueError, match="too many to send"):
        make_forest(spark, rules, 54)


def test_extracted_rules_match_spark_model_predictions(training):
    fitted = trees.fit_tree(training, TreeSettings("entropy", 8, 32), seed=1)
    estimator = DecisionTreeClassifier(
        impurity="entropy", maxDepth=8, seed=1, predictionCol="expected"
    )

    scored_df = estimator.fit(training.frame).transform(training.frame)
    comparison_df = fitted.forest().vote(scored_df, vector_to_array("features"))

    assert comparison_df.filter("prediction != expected").isEmpty()
    assert fitted.rules.filter("node_no = 1").first().left_codes in ([1, 3], [0, 2, 4])


@pytest.mark.parametrize("n_rows", [1000, 10**9])
def test_hyperparameters_are_independent_of_row_count(examples, monkeypatch, n_rows):
    monkeypatch.setattr(type(examples), "count", lambda df: n_rows)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", range(10**9, 10**10))

    fitted = trees.fit_tree(
        TrainingSet.of(examples, "id", LAYOUT), TreeSettings("gini", 4, 32)
    )

    assert (fitted.model.getMinInstancesPerNode(), fitted.model.getMinInfoGain()) == (
        1,
        0,
    )


def test_sample_has_exactly_max_rows_and_is_independent_of_partitioning(examples):
    sample, repartitioned_sample = (
        TrainingSet.of(df, "id", LAYOUT, max_rows=100).frame.collect()
        for df in (examples, examples.repartition(7))
    )

    assert len(sample) == 100 and sample == repartitioned_sample


def test_unknown_category_fails_before_training(spark):
    with pytest.raises(Exception, match="does not fit"):
        TrainingSet.of(
            create_small_dataframe(spark, [(1, [0, -1], 0)] * 5, EXAMPLE_SCHEMA),
            "id",
            LAYOUT,
        )


@pytest.mark.parametrize(
    "settings", [("variance", 3, 32), ("gini", 31, 32), ("gini", 3, 4)]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be"):
        trees.validate_settings(TreeSettings(*settings), LAYOUT)
