"""Strategies for merging a batch into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from sylvamix.operators.joins import Lookup
from sylvamix.operators.periods import MAX_PERIODS
from sylvamix.runtime import collect_bounded
from sylvamix.sources.store import Store

MAX_PUSHDOWN_KEYS = 200

MergeFn = Callable[[DataFrame], DataFrame]


def sum_by_key(*keys: str) -> MergeFn:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sum_exprs)

    return merge


def max_by_key(key: str) -> MergeFn:
    """Return a merge function that keeps the maximum row per key.

    Rows are compared by their non-key columns in order, with nulls sorting first.
    """

    def merge(df: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in df.columns if name != key))
        return (
            df.groupBy(key)
            .agg(F.max(value_struct).alias("winner"))
            .select(key, "winner.*")
        )

    return merge


def read_max_by_key(store: Store, table: str, key: str) -> DataFrame:
    """Read a table merged with `max_by_key`, shuffling only the rows with updated keys."""
    base_df, updates_df = store.layers(table)
    updated_keys = Lookup.of(
        updates_df.select(key, lit(True).alias("_updated")).distinct(), key
    )
    flagged_df = updated_keys.attach(base_df, "left")
    changed_df = flagged_df.filter("_updated").select(base_df.columns).union(updates_df)
    unchanged_df = flagged_df.filter(col("_updated").isNull()).select(base_df.columns)
    return unchanged_df.union(max_by_key(key)(changed_df))


def read_matching_rows(
    store: Store, table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose `key` appears in `batch_df`.

    The batch's keys are the lookup side of the join, to avoid shuffling the stored history.
    Partitioned tables are pruned to the partitions in `batch_df`. A key filter is also pushed down
    to Parquet: an IN list if there are few keys, otherwise their min/max range.
    """
    if store.is_empty(table):
        return store.read(table)
    batch_keys = Lookup.of(batch_df.select(key).distinct(), key)
    if batch_keys.n_rows <= MAX_PUSHDOWN_KEYS:
        predicate = col(key).isin([value for (value,) in batch_keys.table.collect()])
    else:
        predicate = col(key).between(
            *batch_keys.table.agg(F.min(key), F.max(key)).first()
        )
    if partition_col := store.partition_column(table):
        partitions = collect_bounded(
            batch_df.select(partition_col).distinct(), MAX_PERIODS, "partitions"
        )
        predicate &= col(partition_col).isin([value for (value,) in partitions])
    return store.read(
        table, lambda stored_df: batch_keys.attach(stored_df.filter(predicate))
    )


def insert_if_absent(
    store: Store, table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Insert the distinct rows whose `key` is not yet in the table, and return them."""
    existing_keys = read_matching_rows(store, table, batch_df, key).select(key)
    return store.add(table, batch_df.distinct().join(existing_keys, key, "left_anti"))
