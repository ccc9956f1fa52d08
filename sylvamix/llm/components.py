"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, when

from sylvamix.llm.frames import aggregate_by_key
from sylvamix.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

LINKS_PER_TASK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum id, given edges from a `high` to a `low` id.

    The minimum id has no row of its own. A node's neighbours are aggregated but never collected,
    and the number of iterations is logarithmic in the length of the longest chain. Each task first
    contracts a bounded partition of the edges locally, which saves the first few iterations.
    """
    edges_df, n_edges = materialize_with_count(edges_df)
    partitioned_df = edges_df.repartition(n_edges // LINKS_PER_TASK + 1)
    edges_df = materialize(
        partitioned_df.mapInArrow(_contract_to_stars, edges_df.schema)
    )
    changed = True
    while changed:
        joined_df = edges_df.join(
            _min_neighbours(edges_df).toDF("low", "lowest"), "low", "left"
        )
        large_star_df = joined_df.select(
            "high",
            coalesce("lowest", "low").alias("low"),
            col("lowest").isNotNull().alias("moved"),
        )
        needs_rewiring = col("low") != col("lowest")
        small_star_df = (
            large_star_df.join(_min_neighbours(large_star_df), "high")
            .groupBy(
                when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
                col("lowest").alias("low"),
            )
            .agg(bool_or(col("moved") | needs_rewiring).alias("moved"))
        )
        edges_df, metrics = materialize_with_metrics(
            small_star_df, n_moved=count_if("moved")
        )
        edges_df = edges_df.drop("moved")
        changed = metrics["n_moved"] > 0
    return edges_df


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star per component, rooted at its minimum id."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(0), endpoint_roots.min(0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_by_key(edges_df, "high", F.min("low").alias("lowest"))
