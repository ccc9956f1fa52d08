from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from sylvamix.operators.sampling import bootstrap_counts
from sylvamix.operators.trees import FeatureLayout, fit_tree
from sylvamix.runtime import materialize, create_small_dataframe
from tests.support.brute_force import (
    impurity,
    is_within_binomial_tolerance,
    decision_path,
)

LAYOUT = FeatureLayout(n_features=3, n_classes=3, categories={1: 5})
EXAMPLE_SCHEMA = "id int, features array<double>, label int"


@pytest.fixture(scope="module")
def rows():
    """Return training rows with label noise and many duplicates.

    Categories 1 and 3 get label 2; other rows are labeled by the sign of the first feature.
    """
    rng = np.random.default_rng(0)
    features = rng.integers([-20, 0, 0], [20, 5, 9], (600, 3)) * [1e-5, 1, 1000]
    labels = np.where(np.isin(features[:, 1], [1, 3]), 2, features[:, 0] > 0)
    labels[::9], features[400:] = rng.integers(3, size=67), features[0]
    return list(zip(range(600), features.tolist(), labels.tolist()))


@pytest.fixture(scope="module")
def examples(spark, rows):
    return materialize(create_small_dataframe(spark, rows, EXAMPLE_SCHEMA))


def collect_tree_rules(trees):
    rules_by_tree = defaultdict(dict)
    for rule in trees.nodes.toArrow().to_pylist():
        rules_by_tree[rule["tree_id"]][rule["node_no"]] = rule
    return [rules_by_tree[tree_id] for tree_id in sorted(rules_by_tree)]


def predict_label(rules, features):
    return rules[decision_path(rules, features)[-1]]["leaf_label"]


def gain(criterion, labels, left_mask):
    child_labels = labels[left_mask].tolist(), labels[~left_mask].tolist()
    costs = [
        len(subset) * impurity(criterion, subset)
        for subset in (labels.tolist(), *child_labels)
    ]
    return costs[0] - costs[1] - costs[2]


def test_bootstrap_counts_are_independent_poisson_samples(spark):
    samples = np.array(
        spark.range(20_000).select(bootstrap_counts("id", 2, 1)).collect()
    )[:, 0]

    for count, probability in enumerate(np.exp(-1) / [1, 1, 2, 6]):
        assert is_within_binomial_tolerance(
            (samples == count).sum(), samples.size, probability
        )
    assert is_within_binomial_tolerance(
        (samples == 0).all(1).sum(), len(samples), np.exp(-2)
    )
