"""The low-quality texts in this module are synthetic test data."""

import numpy as np
import pytest

from sylvamix.llm.additive_model import (
    LEAF_REGULARIZATION,
    AdditiveModel,
    BoostingParams,
)
from sylvamix.llm.quality import FEATURES, QualityClassifier, text_features
from sylvamix.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_without_clashing_columns,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed):
    words = prose(seed).split()
    return ["!!! ".join(words).upper(), " ".join(words[:2] * 30), " | ".join(words)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [(i, prose(i) if i % 4 else make_low_quality_text(i)) for i in range(600)],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(i, int(i % 4 > 0)) for i in range(400)] * 2 + [
        (None, 1),
        (400, None),
        (404, 7),
    ]
    return QualityClassifier.fit(
        docs, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )


def test_features_of_a_short_text(spark):
    (values,) = (
        documents(spark, [(1, "Go go go 12##\nGo go go.")])
        .select(text_features())
        .first()
    )

    assert dict(zip(FEATURES, values)) == pytest.approx(
        {
            "lower_case": 10 / 23,
            "upper_case": 2 / 23,
            "digits": 2 / 23,
            "white_space": 6 / 23,
            "punctuation": 1 / 23,
            "symbols": 2 / 23,
            "n_words": 7,
            "word_length": 17 / 7,
            "short_words": 6 / 7,
            "long_words": 0,
            "symbol_words": 1 / 7,
            "distinct_words": 4 / 7,
            "commonest_word": 3 / 7,
            "distinct_triples": 1,
            "commonest_triple": 1 / 5,
            "words_per_line": 3.5,
            "distinct_lines": 1,
            "finished_lines": 0.5,
        }
    )


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(n_pairs):
        model = AdditiveModel.fit(
            features[:4000], labels[:4000], BoostingParams(n_pairs=n_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[4000:]) > 0.5) == labels[4000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert (
        baseline_accuracy < 0.6
        and pairwise_accuracy > 0.95
        and model.terms[-1].features == (1, 3)
    )


def test_filters_low_quality_documents_from_holdout_set(docs, classifier):
    filtered_df = classifier.keep_good(docs.filter("doc_id >= 400"), 0.3)

    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(400, 600) if i % 4
    ]


def test_low_quality_text_after_long_clean_prefix_lowers_score(spark, classifier):
    text = prose(1, 2000) + " ".join(
        make_low_quality_text(3 * seed) for seed in range(500)
    )

    assert classifier.score(documents(spark, [(1, text)])).first().score < 0.3


def test_scores_edge_case_rows(spark, classifier):
    rows = collect_without_clashing_columns(
        classifier.score(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    )

    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert scores[901] == scores[902]


def test_save_and_load_preserves_scores(spark, docs, classifier, out):
    classifier.to_table(spark).write.parquet(out)

    loaded = QualityClassifier.from_table(spark.read.parquet(out))

    assert loaded.score(docs).collect() == classifier.score(docs).collect()


def test_fit_respects_max_train_rows(spark, docs):
    labels_df = create_small_dataframe(
        spark, [(i, 1) for i in range(600)], LABEL_SCHEMA
    )

    model = QualityClassifier.fit(docs, labels_df, max_train_rows=50).model

    assert np.log(30) < model.intercept <= np.log(51)


def test_empty_training_and_scoring_inputs(spark, docs):
    untrained = QualityClassifier.fit(
        docs, create_small_dataframe(spark, [], LABEL_SCHEMA)
    )

    assert {row.score for row in untrained.score(docs).collect()} == {0.5}
    assert untrained.score(documents(spark, [])).collect() == []


def test_lookup_tables_match_row_wise_boosting():
    rng = np.random.default_rng(0)
    features = rng.integers(6, size=(150, 2)).astype(float)
    labels = 1.0 * (features[:, 0] + rng.normal(size=150) > abs(features[:, 1] - 2) + 1)
    logits = np.full(150, np.log((labels.sum() + 1) / (151 - labels.sum())))

    def sum_gradient_stats(mask):
        probs = 1 / (1 + np.exp(-logits[mask]))
        return (labels[mask] - probs).sum(), (
            probs * (1 - probs)
        ).sum() + LEAF_REGULARIZATION

    def build_leaves(values, mask, depth):
        thresholds = sorted(set(values[mask]))[:-1]
        if not depth or not thresholds:
            return [mask]
        splits = [(mask & (values <= t), mask & (values > t)) for t in thresholds]
        best_split = max(
            splits,
            key=lambda sides: sum(g**2 / h for g, h in map(sum_gradient_stats, sides)),
        )
        return [
            leaf
            for side in best_split
            for leaf in build_leaves(values, side, depth - 1)
        ]

    for values in [*features.T] * 5:
        for leaf in build_leaves(values, np.ones(150, bool), 2):
            logits[leaf] += 0.3 * np.divide(*sum_gradient_stats(leaf))

    model = AdditiveModel.fit(
        features, labels, BoostingParams(n_cycles=5, learning_rate=0.3, n_pairs=0)
    )
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-logits)))
