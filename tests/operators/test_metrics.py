import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from sylvamix.operators import metrics
from sylvamix.runtime import create_small_dataframe
from tests.support.compare import assert_same_rows


def test_missing_classes_are_zero_filled(spark):
    predictions_df = create_small_dataframe(
        spark, [(0, 0), (0, 0), (1, 0)], "label int, prediction int"
    )

    matrix = metrics.confusion_matrix(predictions_df, n_classes=3)

    assert [cell.n for cell in sorted(matrix.collect())] == [2, 0, 0, 1, 0, 0, 0, 0, 0]
    expected = [(0, 2, 3, 2, 2 / 3, 1), (1, 1, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0)]
    assert_same_rows(metrics.class_metrics(matrix), expected)


def test_metrics_match_spark_evaluator(spark):
    pairs = np.random.default_rng(0).integers(3, size=(200, 2)).tolist()
    predictions_df = create_small_dataframe(
        spark, pairs, "label double, prediction double"
    )

    actual = metrics.with_accuracy(
        metrics.class_metrics(metrics.confusion_counts(predictions_df))
    ).first()

    expected = [
        MulticlassClassificationEvaluator(
            metricName=name, metricLabel=actual.label
        ).evaluate(predictions_df)
        for name in ("precisionByLabel", "recallByLabel", "accuracy")
    ]
    assert [
        actual.label_precision,
        actual.label_recall,
        actual.accuracy,
    ] == pytest.approx(expected)
