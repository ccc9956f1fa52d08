"""Group rows into blocks to avoid joining a wide table to every element of every row.

A block needs each entry of that table only once, no matter how many of its rows use it.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from sylvamix.runtime import materialize_with_partitioning, task_slots


def estimate_block_count(df: DataFrame, row_size: Column, block_size: int) -> int:
    """Return the number of blocks of about `block_size` needed for `df`, at least one per core."""
    (total_size,) = df.agg(zeroifnull(F.sum(row_size))).first()
    return max(math.ceil(total_size / block_size), task_slots(df))


def with_block(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Add a deterministic `block` column by hashing `key`."""
    return df.withColumn("block", pmod(xxhash64(key), lit(n_blocks)).cast("int"))


def repartition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition `df` into one partition per `block`."""
    # Cogrouping two DataFrames with shared lineage requires distinct column references.
    aliased_df = df.select(*(col(name).alias(name) for name in df.columns))
    return aliased_df.repartitionById(n_blocks, "block")


def materialize_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    """Materialize `df` partitioned by block, so repeated cogroups need no shuffle or sort."""
    # A checkpoint preserves partitioning on a computed column, but not on a plain alias.
    recomputed_df = df.withColumn("block", col("block") % n_blocks)
    return materialize_with_partitioning(
        repartition_by_block(recomputed_df, n_blocks).sortWithinPartitions("block")
    )


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by block and apply `func`. Inputs from `repartition_by_block` are not reshuffled."""
    return (
        left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(func, schema)
    )
