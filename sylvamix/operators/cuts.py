"""Feature scoring by the impurity gain of each feature's best single split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)

from sylvamix.functions.columns import bigint, safe_divide
from sylvamix.functions.vectors import array_sum
from sylvamix.operators.metrics import impurity
from sylvamix.operators.ranking import with_running_totals
from sylvamix.operators.trees import IMPURITIES
from sylvamix.runtime import materialize_with_metrics


def find_best_splits(examples_df: DataFrame, n_classes: int) -> DataFrame:
    """Return the best split's `gain` and `threshold` per feature `pos` and `impurity` measure.

    Every distinct value is a candidate. Rows are pre-aggregated to label counts per value, and
    running totals are computed over ranges, so a feature with billions of distinct values is not
    processed by a single task.
    """
    label_cols = [f"label_{label}" for label in range(n_classes)]
    counts_df, metrics = materialize_with_metrics(
        examples_df.select("label", posexplode("features").alias("pos", "value"))
        .groupBy("pos", "value")
        .agg(
            *(
                count_if(col("label") == i).alias(name)
                for i, name in enumerate(label_cols)
            )
        ),
        **{name: F.sum(when(col("pos") == 0, col(name))) for name in label_cols},
    )
    totals = [bigint(metrics[name] or 0) for name in label_cols]
    cumulative_df = with_running_totals(
        counts_df, ["pos", "value"], {f"{n}_sum": col(n) for n in label_cols}
    )
    # The running totals count every row once per preceding feature, so subtract those counts.
    left_counts = [
        col(f"{name}_sum") - col("pos") * total
        for name, total in zip(label_cols, totals)
    ]
    splits_df = cumulative_df.select(
        "pos", "value", array(left_counts).alias("left"), array(totals).alias("all")
    )
    splits_df = splits_df.withColumn(
        "right", zip_with("all", "left", lambda total, left: total - left)
    )
    left_fraction = safe_divide(array_sum("left"), array_sum("all"))

    def score_split(criterion: str) -> Column:
        child_impurity = left_fraction * impurity(criterion, "left") + (
            1 - left_fraction
        ) * impurity(criterion, "right")
        gain = when(
            left_fraction < 1,
            greatest(impurity(criterion, "all") - child_impurity, lit(0.0)),
        )
        return struct(lit(criterion).alias("impurity"), gain.alias("gain"))

    best_split = F.min(when(col("gain").isNotNull(), struct(-col("gain"), "value")))
    return (
        splits_df.select("pos", "value", inline(array(*map(score_split, IMPURITIES))))
        .groupBy("pos", "impurity")
        .agg(
            count("*").alias("n_values"),
            coalesce(F.max("gain"), lit(0.0)).alias("gain"),
            best_split["value"].alias("threshold"),
        )
    )
