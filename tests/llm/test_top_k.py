import numpy as np
import pytest
from pyspark.sql.functions import col

from sylvamix.llm.cover_tree import (
    NO_SCORE,
    SCALE_RATIO,
    CoverTree,
    DualTreeSearch,
    pairwise_distances,
)
from sylvamix.llm.top_k import InnerProductSearch, quantize_vector
from sylvamix.runtime import create_small_dataframe
from tests.llm.corpora import with_clashing_columns
from tests.support.expressions import evaluate


def vectors(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")


def make_clustered_points(n_points, n_dims=6):
    rng = np.random.default_rng(0)
    centers = rng.integers(-1000, 1000, (30, n_dims))
    return centers[rng.integers(30, size=n_points)] + rng.integers(
        -20, 20, (n_points, n_dims)
    )


def build_cover_tree(points, leaf_size=16):
    ids = np.arange(len(points))
    return CoverTree.build(ids, points, np.full(len(points), NO_SCORE), leaf_size)


def reference_top_k(points, query_ids, k):
    expected = []
    for query_id in query_ids:
        scores = points @ points[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return expected


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = build_cover_tree(make_clustered_points(2000))

    for node, (start, stop) in enumerate(tree.spans):
        points = tree.points[start:stop].astype(float)
        children = np.arange(*tree.children[node])
        assert pairwise_distances(points, points[:1]).max() == pytest.approx(
            tree.radii[node]
        )
        if len(children):
            (centers, radii), scale = (
                tree.balls(children),
                tree.radii[node] / SCALE_RATIO,
            )
            distances = pairwise_distances(centers, centers)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                radii.max() <= scale < distances.min()
                and tree.spans[children[0], 0] == start
            )


def test_dual_tree_search_is_exact_and_prunes_most_pairs():
    points = make_clustered_points(6000)
    query_tree = build_cover_tree(points[:300], leaf_size=4)

    search = DualTreeSearch(query_tree, build_cover_tree(points), k=5, skip_own_id=True)

    expected = [
        vec_id for _, _, vec_id, _ in reference_top_k(points, query_tree.ids, 5)
    ]
    assert search.ids.ravel().tolist() == expected
    assert search.n_products < 0.3 * 300 * 6000


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_search_is_exact_with_ties_and_many_duplicate_vectors(spark, block_rows):
    points = make_clustered_points(900)
    points[::3], points[500:700], points[10] = points[0], points[500:700] // 400, 0
    vectors_df = vectors(spark, enumerate(points.tolist()))

    search = InnerProductSearch(k=7, block_rows=block_rows, leaf_size=8)
    result_df = search.run(vectors_df.filter("vec_id % 10 = 0"), vectors_df)

    assert sorted(result_df.collect()) == reference_top_k(points, range(0, 900, 10), 7)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    large = 2_000_000_001
    rows = [(0, [large, 1]), (1, [large, 2]), (1, [large, 2]), (2, [-1]), (3, [])]
    rows += [(4, None), (5, [1, None]), (None, [1, 1]), (6, [0, 2**62])]
    vectors_df = with_clashing_columns(vectors(spark, rows))

    result_df = InnerProductSearch().run(
        vectors_df.filter(col("vec_id").isin(0, 4, 5)), vectors_df
    )

    expected = [(6, 2**62), (1, large**2 + 2), (3, 0), (2, -large)]
    assert sorted(result_df.collect()) == [
        (0, rank, *pair) for rank, pair in enumerate(expected, 1)
    ]


def test_large_norm_vectors_fail_only_if_a_top_k_score_overflows(spark):
    vectors_df = vectors(
        spark, enumerate([[512, 102], [204, 204], [3_072_000_000, 0], [-(2**62), 0]])
    )
    queries_df = vectors_df.filter(col("vec_id").isin(0, 2))

    result_df = InnerProductSearch(k=1).run(queries_df, vectors_df)

    assert sorted(result_df.collect()) == [
        (0, 1, 2, 1_572_864_000_000),
        (2, 1, 0, 1_572_864_000_000),
    ]
    with pytest.raises(Exception, match="overflows 64 bits"):
        InnerProductSearch(k=3).run(queries_df, vectors_df).collect()


def test_quantization_rounds_down_and_requires_finite_values(spark):
    values = [
        [0.5, -0.0001, 3e6],
        [float("nan"), 1e30],
        [-float("inf")],
        [1.0, None],
        None,
    ]

    actual = evaluate(
        spark, lambda vector: quantize_vector(vector, 1024), values, "array<float>"
    )

    assert actual == [[512, -1, 3_072_000_000], None, None, None, None]
    with pytest.raises(Exception, match="overflows 64 bits"):
        evaluate(
            spark,
            lambda vector: quantize_vector(vector, 1024),
            [[1e30]],
            "array<float>",
        )


def test_no_queries_or_no_candidates(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])

    for queries_df, candidates_df in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert InnerProductSearch().run(queries_df, candidates_df).collect() == []
