"""Test probe calibration for a target recall against brute-force nearest neighbor search."""

import numpy as np
import pytest

from sylvamix.operators import neighbors
from sylvamix.operators.neighbors import CellIndex, ProbeCalibration
from sylvamix.runtime import create_small_dataframe
from tests.support.compare import assert_same_rows

TOP_K = 5
SCATTERED_POINTS = np.random.default_rng(0).normal(size=(1500, 20))
CLUSTERED_POINTS = (
    SCATTERED_POINTS + 10 * SCATTERED_POINTS[np.arange(len(SCATTERED_POINTS)) % 60]
)


@pytest.fixture(autouse=True)
def small_cells(monkeypatch):
    monkeypatch.setattr(neighbors, "ROWS_PER_CELL", 30)


def build_cell_index(spark, vectors, n_partitions=2):
    df = create_small_dataframe(
        spark, enumerate(vectors), "id int, features array<double>"
    )
    return CellIndex.of(df.repartition(n_partitions), "id", TOP_K)


def compute_recall(neighbors_df, points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))).round(9)
    true_neighbors = np.argsort(-cosines, kind="stable")[:, :TOP_K]
    return (
        sum(row.neighbor in true_neighbors[row.id] for row in neighbors_df.collect())
        / true_neighbors.size
    )


@pytest.mark.parametrize(
    ("points", "n_probes"),
    [(SCATTERED_POINTS, range(10, 30)), (CLUSTERED_POINTS, range(3))],
    ids=["far", "near"],
)
def test_calibration_on_sample_meets_target_recall_on_all_rows(spark, points, n_probes):
    index = build_cell_index(spark, points.tolist())

    calibration = index.calibrate(0.9, n_trials=200)

    recall = compute_recall(index.search(calibration.n_probes), points)
    assert calibration.n_trials == 200 and calibration.n_probes in n_probes
    assert recall >= 0.9 and calibration.recall == pytest.approx(recall, abs=0.04)


def test_calibration_on_all_rows_gives_exact_recall_with_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "SCORES_PER_BLOCK", 20_000)
    points = SCATTERED_POINTS[:600].copy()
    points[::3] = points[0]
    index = build_cell_index(spark, points.tolist())

    calibration = index.calibrate(0.8)

    assert calibration.n_trials == len(points) and 0.8 <= calibration.recall < 0.95
    assert compute_recall(index.search(calibration.n_probes), points) == pytest.approx(
        calibration.recall
    )
    assert (
        build_cell_index(spark, points.tolist(), n_partitions=5).calibrate(0.8)
        == calibration
    )


def test_pivot_count_scales_with_sqrt_of_row_count_at_full_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "ROWS_PER_CELL", 1)

    index = build_cell_index(spark, SCATTERED_POINTS[:400].tolist())

    assert len(index.pivots) == neighbors.CELLS_PER_ROOT * 20
    assert (
        compute_recall(
            index.search(index.calibrate(1).n_probes), SCATTERED_POINTS[:400]
        )
        == 1
    )


@pytest.mark.parametrize(
    "vectors", [[], [None, [0.0, 0.0], [1.0, 2.0]]], ids=["empty", "lonely"]
)
def test_calibration_returns_defaults_without_neighbors(spark, vectors):
    index = build_cell_index(spark, vectors)

    assert index.calibrate(0.9) == ProbeCalibration() and index.search().collect() == []
    with pytest.raises(ValueError, match="a recall lies"):
        index.calibrate(1.5)


def test_handles_fewer_rows_than_top_k(spark):
    index = build_cell_index(spark, [[1.0, 0.0], [0.0, 2.0]])

    assert index.calibrate(0.9) == ProbeCalibration(n_probes=0, recall=1.0, n_trials=2)
    assert_same_rows(index.search(0), [(0, 1, 1, 0.0), (1, 1, 0, 0.0)])
