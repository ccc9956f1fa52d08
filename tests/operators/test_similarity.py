import numpy as np
import pytest

from sylvamix.operators import neighbors, similarity
from sylvamix.runtime import create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.plans import (
    get_shuffle_columns,
    physical_plan,
    measure_shuffle_bytes,
)


def test_similar_pairs_with_many_duplicates_and_hot_term(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", 20)
    rng = np.random.default_rng(0)
    matrix = rng.exponential(size=(750, 400)) * (rng.random((750, 400)) < 0.03)
    matrix[:250] = matrix[0]
    matrix[250:330, 7] = 6
    rows = [
        (doc, f"term{term}", matrix[doc, term])
        for doc, term in np.argwhere(matrix).tolist()
    ]
    weights_df = create_small_dataframe(
        spark, rows, "id bigint, term string, weight double"
    )

    pairs = similarity.similar_pairs(weights_df, "id", 0.4).collect()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    assert len(set(pairs)) == len(pairs) and min(row.cosine for row in pairs) >= 0.4
    assert [row.cosine for row in pairs] == pytest.approx(
        [cosines[a, b] for a, b, _ in pairs]
    )
    assert sum(row.b < 250 for row in pairs) == 250 * 249 // 2
    assert sum(row.a >= 330 for row in pairs) > 0.9 * np.sum(cosines[330:] >= 0.4)


def test_first_duplicate_can_represent_its_group(spark):
    rows = [(doc, "shared", 0.6) for doc in (1, 2, 3, 4, 5)] + [
        (4, "own", 0.8),
        (5, "own", 0.8),
    ]
    weights_df = create_small_dataframe(
        spark, rows, "id bigint, term string, weight double"
    )

    pairs_df = similarity.similar_pairs(weights_df, "id", 0.4, every_copy=False)

    assert_same_rows(pairs_df, [(1, 2, 1), (1, 3, 1), (1, 4, 0.6), (4, 5, 1)])


def test_only_shorter_vector_of_pair_is_shuffled(spark, monkeypatch):
    scored_dfs = []
    original_with_cosine = similarity._with_cosine

    def spy_with_cosine(*args):
        scored_dfs.append(original_with_cosine(*args))
        return scored_dfs[-1]

    monkeypatch.setattr(similarity, "_with_cosine", spy_with_cosine)
    rows = [(doc, f"topic{doc // 2}", 1.0) for doc in range(20)]
    rows += [
        (doc, f"{doc}/{term}", 0.001) for doc in range(0, 20, 2) for term in range(1000)
    ]
    weights_df = create_small_dataframe(
        spark, rows, "id bigint, term string, weight double"
    )

    pairs_df = similarity.similar_pairs(weights_df, "id", 0.4)

    assert_same_rows(pairs_df, [(doc, doc + 1, 1.001**-0.5) for doc in range(0, 20, 2)])
    assert (
        "Broadcast" not in physical_plan(scored_dfs[0])
        and len(get_shuffle_columns(scored_dfs[0])) == 2
    )
    assert measure_shuffle_bytes(scored_dfs[0]) < 8000


@pytest.mark.parametrize("n_draws", [1, 2, 3, 4])
def test_finds_pairs_just_above_threshold_for_any_n_draws(spark, n_draws):
    squared_weights = [(0, 0.25), (1, 0.17), (2, 0.3), (3, 0.28)]
    rows = [
        (doc, f"{doc // 2 if term < 2 else doc}/{term}", squared_weight**0.5)
        for doc in range(300)
        for term, squared_weight in squared_weights
    ]
    weights_df = create_small_dataframe(
        spark, rows, "id bigint, term string, weight double"
    )

    hashing = similarity.Hashing.of(0.4, n_draws)
    pairs = similarity.similar_pairs(weights_df, "id", 0.4, hashing=hashing).collect()

    assert len(pairs) >= 0.9 * 150 and all(
        row.cosine == pytest.approx(0.42) for row in pairs
    )


def test_approximate_search_has_high_recall_and_scales_linearly(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "ROWS_PER_CELL", 50)
    original_search = neighbors._search
    pair_counts = []

    def spy_search(queries_df, candidates_df, top):
        pair_counts.append(queries_df.join(candidates_df, "center_id").count())
        return original_search(queries_df, candidates_df, top)

    def measure_pairs_per_row(n_rows):
        pair_counts.clear()
        points = np.random.default_rng(0).normal(size=(n_rows, 8))
        df = create_small_dataframe(
            spark, enumerate(points.tolist()), "id int, features array<double>"
        )
        neighbor_rows = neighbors.nearest_neighbors(
            df, "id", top=5, n_probes=8
        ).collect()
        unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
        true_neighbors = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:6]
        assert (
            np.mean([row.neighbor in true_neighbors[row.id] for row in neighbor_rows])
            > 0.95
        )
        return sum(pair_counts) / n_rows

    monkeypatch.setattr(neighbors, "_search", spy_search)
    assert measure_pairs_per_row(4000) < 1.3 * measure_pairs_per_row(1000)


def test_nearest_neighbors_are_exact_across_cells_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "ROWS_PER_CELL", 15)
    monkeypatch.setattr(neighbors, "ROWS_PER_TILE", 40)
    points = np.random.default_rng(0).normal(size=(300, 4))
    points[::3] = points[0] * np.arange(1, 101)[:, None]
    rows = [*enumerate(points.tolist()), (999, [0, 0, 0, 0])]
    df = create_small_dataframe(spark, rows, "id bigint, features array<double>")

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(300)
    expected = [
        (row_id, rank, neighbor_id, cosines[row_id, neighbor_id])
        for row_id in range(300)
        for rank, neighbor_id in enumerate(
            np.argsort(-cosines[row_id].round(9), kind="stable")[:5], 1
        )
    ]
    assert_same_rows(
        neighbors.nearest_neighbors(df, "id", top=5, n_probes=99), expected
    )
