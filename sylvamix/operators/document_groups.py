"""Document clustering and class similarity features over the full vocabulary."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    lit,
    log,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sylvamix.functions.columns import (
    evaluate_once,
    rounded_sort_key,
    safe_divide,
    deterministic_uniform,
)
from sylvamix.operators.term_space import TermSpace
from sylvamix.runtime import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

# Round cosine similarities to this many decimals so that summation order does not break ties.
DECIMALS = 9


def spherical_kmeans(
    space: TermSpace, k: int, max_iterations: int, seed: int
) -> DataFrame:
    """Cluster documents with spherical k-means and return each document's key and `cluster_no`.

    Stops early once no assignment changes. Centroids are normalized to unit length; otherwise, with
    sparse vectors such as documents, the centroid with the smallest norm is nearest to almost every
    row. Initial centroids are distinct documents, sampled in proportion to their term count.
    """
    key = space.key
    sampling_key = -log(1 - deterministic_uniform(seed, "digest")) / col("n_terms")
    digest = xxhash64("term", "weight").alias("digest")
    n_terms = size("term").alias("n_terms")
    distinct_df = space.documents.groupBy(digest, n_terms).agg(F.min(key).alias(key))
    seeds_df = distinct_df.orderBy(sampling_key, key).limit(k).select(key)
    assignments_df = create_small_dataframe(
        seeds_df.sparkSession,
        [
            (doc_key, cluster_no)
            for cluster_no, (doc_key,) in enumerate(seeds_df.collect())
        ],
        f"{seeds_df.schema.toDDL()}, cluster_no int",
    )
    checksum = None
    for _ in range(max_iterations + 1):
        sums_df = space.group_sums(assignments_df, "cluster_no", k)
        squared_norms = [zeroifnull(F.sum(col("vector")[i] ** 2)) for i in range(k)]
        norms = lit(np.sqrt(sums_df.agg(*squared_norms).first()).tolist())
        similarities = zip_with(
            "vector", norms, lambda x, y: rounded_sort_key(safe_divide(x, y), DECIMALS)
        )
        nearest = evaluate_once(
            similarities, lambda scores: array_position(scores, array_max(scores)) - 1
        )
        reassigned_df = space.project(sums_df, k).select(
            key, nearest.cast("int").alias("cluster_no")
        )
        assignments_df, metrics = materialize_with_metrics(
            reassigned_df, all=bit_xor(xxhash64(key, "cluster_no"))
        )
        if metrics["all"] == checksum:
            break
        checksum = metrics["all"]
    return assignments_df


def with_class_similarities(
    space: TermSpace, df: DataFrame, n_classes: int
) -> DataFrame:
    """Add `features` with each row's mean cosine similarity to the documents of each class.

    `df` must have the term space's key and a zero-based `label`, which is null for rows excluded
    from training. All terms are used. `fair_features` is the leave-one-out version: it excludes a
    document from its own class, so training features are comparable to those seen at inference.
    Rows without terms get zeros.
    """
    labelled_df = df.filter(col("label").isNotNull())
    counts = dict(labelled_df.groupBy("label").count().collect())
    class_sizes = lit([counts.get(label, 0) for label in range(n_classes)])
    sums_df = space.project(
        space.group_sums(labelled_df, "label", n_classes), n_classes
    )
    own_label = when(col("vector").isNotNull(), col("label"))
    totals = coalesce("vector", array_repeat(lit(0.0), n_classes))

    def mean_similarities(leave_out_label: Column) -> Column:
        def class_mean(total: Column, label: Column) -> Column:
            self_count = label.eqNullSafe(leave_out_label).cast("int")
            return F.round(
                safe_divide(total - self_count, class_sizes[label] - self_count),
                DECIMALS,
            )

        return transform(totals, class_mean)

    features = {
        "features": mean_similarities(lit(None)),
        "fair_features": mean_similarities(own_label),
    }
    return materialize(
        df.join(sums_df, space.key, "left").withColumns(features).drop("vector")
    )
