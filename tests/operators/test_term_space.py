"""Test latent concepts and document clustering on a synthetic corpus of mostly rare terms."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from sylvamix.operators import joins
from sylvamix.operators.concepts import Concepts
from sylvamix.operators.document_groups import with_class_similarities, spherical_kmeans
from sylvamix.operators.term_space import TermSpace
from sylvamix.runtime import materialize, create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.plans import get_shuffle_columns, physical_plan, stored_frames

N_DOCUMENTS = 90
N_TOPICS = 3
RARE_TERMS_EACH = 750


def make_term_space(spark, matrix):
    rows = [
        (
            doc_id,
            [f"t{term:06d}" for term in np.flatnonzero(row)],
            row[row > 0].tolist(),
        )
        for doc_id, row in enumerate(matrix)
    ]
    df = create_small_dataframe(
        spark, rows, "id int, term array<string>, weight array<double>"
    )
    return TermSpace(materialize(df), len(rows), "id")


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(0)
    topics = np.eye(N_TOPICS)[np.arange(N_DOCUMENTS) % N_TOPICS].repeat(40, axis=1) * 5
    weights = np.hstack([np.eye(N_DOCUMENTS).repeat(RARE_TERMS_EACH, axis=1), topics])
    weights *= rng.exponential(size=weights.shape)
    assert weights.shape[1] > 2**16
    return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def test_concepts_fit_large_vocabulary_without_broadcast(spark, matrix, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2**20)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 50)

    concepts = Concepts.fit(make_term_space(spark, matrix), n_concepts=3)

    singular_values = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:3])
    vectors = np.array(
        concepts.term_vectors.table.toArrow().sort_by("term")["vector"].to_pylist()
    )
    assert concepts.singular_values == pytest.approx(singular_values, rel=0.01)
    assert vectors.T @ vectors == pytest.approx(np.eye(3), abs=1e-9)
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(
        singular_values, rel=0.01
    )


def test_matrix_products_avoid_document_shuffle_and_broadcast(spark):
    matrix = np.array([[1, 0, 0], [0.6, 0.8, 0], [0, 0.6, 0.8]])
    space = make_term_space(spark, matrix)
    coefficients_df = space.documents.filter("id < 2").withColumn(
        "vector", array(col("id") + 1.0)
    )

    products_df = space.project(space.combine(coefficients_df, 1), 1)

    assert "Broadcast" not in physical_plan(products_df)
    assert ["weight" in columns for columns in get_shuffle_columns(products_df)] == [
        False
    ] * 3
    actual = [vector[0] for _, vector in sorted(products_df.collect())]
    assert actual == pytest.approx(matrix @ matrix.T @ [1, 2, 0])


@pytest.mark.parametrize("n_stored", [3, 12])
def test_singular_values_are_accurate_regardless_of_stored_block_limit(
    spark, monkeypatch, n_stored
):
    monkeypatch.setattr("sylvamix.operators.concepts.MAX_BLOCKS_STORED", n_stored)
    weights = np.random.default_rng(0).exponential(size=(150, 200)) ** 4
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)

    actual = Concepts.fit(make_term_space(spark, weights), n_concepts=3).singular_values

    assert actual == pytest.approx(np.linalg.svdvals(weights)[:3], rel=0.01)


def test_gram_product_avoids_shuffling_per_document_rows(spark):
    matrix = np.array([[1, 0, 0], [0.6, 0.8, 0], [0, 0.6, 0.8]])
    space = make_term_space(spark, matrix)
    terms_df = space.vocabulary().filter("df > 1").withColumn("vector", array(lit(2.0)))

    gram_product_df = space.images(terms_df, 1)

    assert ["term" in columns for columns in get_shuffle_columns(gram_product_df)] == [
        True
    ] * 2
    actual = [vector[0] for _, vector in sorted(gram_product_df.collect())]
    assert actual == pytest.approx((matrix.T @ matrix @ [2, 2, 0])[:2])


def test_rare_terms_are_deferred_without_losing_accuracy(spark, matrix, monkeypatch):
    monkeypatch.setattr(
        "sylvamix.operators.concepts.RARE_DF_PER_ROOT", 0.3, raising=False
    )
    weights = np.hstack([matrix[:, :-120:25] * 10, matrix[:, -120:]])
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)

    with stored_frames(spark) as materialized_dfs:
        concepts = Concepts.fit(make_term_space(spark, weights), n_concepts=3)

    row_counts = [df.count() for df in materialized_dfs if "vector" in df.columns]
    assert row_counts[0] == 120 and row_counts.count(weights.shape[1]) == 3
    singular_values = np.linalg.svdvals(weights)[:3]
    vectors = np.array(
        concepts.term_vectors.table.toArrow().sort_by("term")["vector"].to_pylist()
    )
    assert concepts.singular_values == pytest.approx(singular_values, rel=0.001)
    assert vectors.T @ vectors == pytest.approx(np.eye(3), abs=1e-9)
    assert np.linalg.norm(weights @ vectors, axis=0) == pytest.approx(
        singular_values, rel=0.001
    )


def test_finds_concept_with_only_rare_terms(spark, monkeypatch):
    monkeypatch.setattr(
        "sylvamix.operators.concepts.RARE_DF_PER_ROOT", 0.5, raising=False
    )
    weights = np.zeros((306, 331))
    weights[:300, :330] = np.hstack([np.eye(30).repeat(10, axis=0), 3 * np.eye(300)])
    weights[300:, 330] = 1
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)

    actual = Concepts.fit(make_term_space(spark, weights), n_concepts=1).singular_values

    assert actual == pytest.approx([6**0.5], rel=0.01)


def test_documents_are_assigned_to_nearest_center_over_all_terms(spark, matrix):
    rows = spherical_kmeans(
        make_term_space(spark, matrix), k=9, max_iterations=20, seed=1
    ).collect()

    clusters = np.array([cluster for _, cluster in sorted(rows)])
    sums = np.eye(9)[clusters].T @ matrix
    assert (
        (matrix @ sums.T / np.linalg.norm(sums, axis=1)).argmax(axis=1) == clusters
    ).all()
    assert len(Counter(zip(clusters, np.arange(N_DOCUMENTS) % N_TOPICS))) == 9


def test_identical_documents_form_single_cluster(spark):
    space = make_term_space(spark, np.array([[0.6, 0.8]] * 3))

    assert_same_rows(spherical_kmeans(space, 12, 20, seed=1), [(0, 0), (1, 0), (2, 0)])


def test_class_similarities_are_mean_cosines_with_and_without_self(spark):
    space = make_term_space(spark, np.array([[1, 0], [0.6, 0.8], [0, 1], [0.8, 0.6]]))
    labels_df = create_small_dataframe(
        spark, [(0, 0), (1, 0), (2, 1), (3, None), (4, 1)], "id int, label int"
    )

    similarities_df = with_class_similarities(space, labels_df, n_classes=2).drop(
        "label"
    )

    expected = [
        (0, [0.8, 0], [0.6, 0]),
        (1, [0.8, 0.4], [0.6, 0.4]),
        (2, [0.4, 0.5], [0.4, 0]),
        (3, [0.88, 0.3], [0.88, 0.3]),
        (4, [0, 0], [0, 0]),
    ]
    assert_same_rows(similarities_df, expected)
