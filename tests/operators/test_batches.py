import numpy as np
import pytest

from sylvamix.operators import batches
from tests.support.expressions import evaluate


def row_sums(vector):
    return batches.map_vectors(
        vector, 2, lambda rows: [rows.sum(axis=1)], "total double"
    ).total


def test_null_vectors_return_null(spark):
    vectors = [None, [1, 2], None, [3, 4]]

    assert evaluate(spark, row_sums, vectors, "array<double>") == [None, 3, None, 7]
    assert evaluate(spark, row_sums, [None], "array<double>") == [None]


def test_vector_dimension_mismatch_raises(spark):
    with pytest.raises(Exception, match="must hold 2 values"):
        evaluate(spark, row_sums, [[1, 2, 3], [4]], "array<double>")


@pytest.mark.parametrize("collected_cells", [0, batches.MAX_COLLECTED_CELLS])
def test_sums_match_for_single_and_two_stage_aggregation(
    spark, monkeypatch, collected_cells
):
    monkeypatch.setattr(batches, "MAX_COLLECTED_CELLS", collected_cells)

    def compute_partial_sums(batch):
        yield 0, len(batch)
        yield 1, np.bincount(batch["id"].to_numpy() % 40_000, minlength=40_000).reshape(
            2, -1
        )

    count, histogram = batches.sum_batches(
        spark.range(120_000), compute_partial_sums, [(1,), (2, 20_000)]
    )

    assert count == 120_000 and (histogram == 3).all()
