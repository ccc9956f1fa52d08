"""Metrics for evaluating predictions and clusters against ground-truth labels.

Rows are aggregated once into counts per label and prediction; every metric is derived from those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    log2,
    sequence,
    struct,
    transform,
    when,
)

from sylvamix.functions.columns import (
    ColumnOrName,
    evaluate_once,
    to_column,
    safe_divide,
)
from sylvamix.functions.vectors import array_sum


def accuracy(
    condition: Column | None = None, prediction: ColumnOrName = "prediction"
) -> Column:
    """Aggregate accuracy against `label` over all rows or those matching `condition`; 0 if none."""
    included = lit(True) if condition is None else condition
    return safe_divide(
        count_if(included & (to_column(prediction) == col("label"))), count_if(included)
    )


def confusion_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the row count `n` per observed `group_cols`, `label` and `prediction` combination."""
    return scored.groupBy(*group_cols, "label", "prediction").agg(count("*").alias("n"))


def confusion_matrix(
    scored: DataFrame, n_classes: int, models: DataFrame | None = None
) -> DataFrame:
    """Return `confusion_counts` for every pair of classes, including zero counts.

    If `scored` holds the predictions of several models, `models` lists their keys.
    """
    if models is None:
        models = scored.sparkSession.range(1, numPartitions=1).select()
    classes = explode(sequence(lit(0), lit(n_classes - 1)))
    cells = models.withColumn("label", classes).withColumn("prediction", classes)
    return (
        scored.select(*cells.columns, lit(1).alias("n"))
        .union(cells.withColumn("n", lit(0)))
        .groupBy(*cells.columns)
        .agg(F.sum("n").alias("n"))
    )


def class_metrics(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `n_actual`, `n_predicted`, `n_correct`, precision and recall per group and `label`.

    A label that is never predicted has precision 0, and one that never occurs has recall 0.
    """

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    is_actual = col("actual") == col("label")
    is_predicted = col("prediction") == col("label")
    return (
        confusion.withColumnRenamed("label", "actual")
        .withColumn("label", explode(array_distinct(array("actual", "prediction"))))
        .groupBy(*group_cols, "label")
        .agg(
            count_where(is_actual).alias("n_actual"),
            count_where(is_predicted).alias("n_predicted"),
            count_where(is_actual & is_predicted).alias("n_correct"),
        )
        .withColumn("label_precision", safe_divide("n_correct", "n_predicted"))
        .withColumn("label_recall", safe_divide("n_correct", "n_actual"))
    )


def with_accuracy(per_class: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each group's overall `accuracy` to the output of `class_metrics`."""
    window = Window.partitionBy(*group_cols)
    overall = safe_divide(
        F.sum("n_correct").over(window), F.sum("n_actual").over(window)
    )
    return per_class.withColumn("accuracy", overall)


def impurity(criterion: str, counts: ColumnOrName) -> Column:
    """Compute 'gini' impurity, or 'entropy' in bits, from an array of label `counts`."""
    class_term = {"gini": lambda p: p * (1 - p), "entropy": lambda p: -p * log2(p)}[
        criterion
    ]
    nonzero = F.filter(counts, lambda n: n > 0)
    return evaluate_once(
        array_sum(counts),
        lambda total: array_sum(transform(nonzero, lambda n: class_term(n / total))),
    )


def cluster_label_counts(assignments: DataFrame, cluster_col: str) -> DataFrame:
    """Return the row count `n` per observed cluster and `label` combination."""
    return assignments.groupBy(cluster_col, "label").agg(count("*").alias("n"))


def cluster_purity(assignments: DataFrame, cluster_col: str) -> DataFrame:
    """Return each cluster's size `n`, `top_label`, that label's share `purity`, and `entropy`."""
    n, size = col("n"), F.sum("n")
    entropy = log2(size) - F.sum(n * log2(n)) / size
    return (
        cluster_label_counts(assignments, cluster_col)
        .groupBy(cluster_col)
        .agg(
            size.alias("n"),
            F.min(struct(-n, "label"))["label"].alias("top_label"),
            (F.max(n) / size).alias("purity"),
            when(count("*") == 1, 0.0).otherwise(entropy).alias("entropy"),
        )
    )
