"""Resolve chains of edges to their terminal nodes using pointer jumping (Wyllie, 1979)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from sylvamix.functions.columns import bigint
from sylvamix.operators.joins import Lookup


def find_chain_ends(edges_df: DataFrame) -> DataFrame:
    """Return each source `node` with the `end` of its chain and the hop count `n_steps`.

    `edges_df` must be acyclic, with a column of distinct nodes and a column of their successors.
    Each iteration doubles the hops covered, and chains that share a node are never collected into
    a single task.
    """
    pointers = Lookup.of(
        edges_df.toDF("key", "next").withColumn("n_further", bigint(1)), "key"
    )
    changed = pointers.n_rows > 0
    while changed:
        observation = Observation()
        advanced_df = (
            pointers.attach(pointers.table.toDF("node", "key", "n_steps"), "left")
            .observe(observation, count("next").alias("n"))
            .select(
                "node",
                coalesce("next", "key"),
                col("n_steps") + zeroifnull("n_further"),
            )
        )
        pointers = Lookup.of(advanced_df.toDF(*pointers.table.columns), "key")
        changed = observation.get["n"] > 0
    return pointers.table.toDF("node", "end", "n_steps")
