"""Range-partition documents by key into shards of nearly equal size."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from sylvamix.llm.frames import json_literal, unused_name, text_or_empty
from sylvamix.llm.splitters import Ranges, sort_position
from sylvamix.llm.text_arrays import sizes_to_bounds
from sylvamix.runtime import DEFAULT_SEED, shuffle_partitions

RANGES_PER_TASK = 4


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def text_key(seed: int = DEFAULT_SEED) -> Column:
    """Hash the text into a sort key that shuffles sources and keeps duplicate texts adjacent."""
    return F.hex(xxhash64(lit(seed), text_or_empty()))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    ranges_per_shard: int = 256,
    whole_share: float = 0.04,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each document a zero-based `shard` and a consecutive zero-based `slot` within it.

    Documents are sorted by a short string or binary `key` and weighted by a positive `size`, which
    default to `text_key` and `record_size`. If both are given, `docs` can omit the texts to avoid
    shuffling them. Sampled splitters divide the sort order into many small ranges, and each shard
    spans consecutive ranges, so no task processes a whole shard.

    Shard sizes differ by about one part in `ranges_per_shard`, or by one document if that is
    larger; with very few documents some shards are empty. Rows with the same key share a shard if
    they take up less than `whole_share` of it, which moves a boundary by at most half that
    fraction. Duplicate rows always share a shard but get distinct slots. `docs` is read twice.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    key = text_key(seed) if key is None else key
    size = record_size() if size is None else size
    position_col = unused_name("position")
    range_col = unused_name("range")
    rows = docs.withColumn(position_col, sort_position(key, col("doc_id")))
    n_ranges = max(
        n_shards * ranges_per_shard, RANGES_PER_TASK * shuffle_partitions(docs)
    )
    ranges = Ranges.fit(rows, col(position_col), size, n_ranges, seed, fenced=True)

    start_ranges = _shard_start_ranges(ranges, n_shards, whole_share)
    shard_ids = start_ranges.searchsorted(np.arange(len(ranges.sizes)), "right") - 1
    row_offsets = sizes_to_bounds(ranges.counts)
    slot_offsets = row_offsets[:-1] - row_offsets[start_ranges[shard_ids]]
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(position_col)
    )
    shard_columns = {
        "shard": json_literal(shard_ids.tolist(), "array<int>")[col(range_col)],
        "slot": json_literal(slot_offsets.tolist(), "array<bigint>")[col(range_col)]
        + row_number
        - 1,
    }
    partitioned = ranges.deal(rows, col(position_col), range_col)
    return partitioned.withColumns(shard_columns).drop(position_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _shard_start_ranges(
    ranges: Ranges, n_shards: int, whole_share: float
) -> np.ndarray:
    """Return each shard's first range: the one that starts closest to its ideal byte offset.

    Splitting a key costs a penalty of `whole_share / 2` of a shard, so smaller keys stay intact.
    """
    byte_offsets = sizes_to_bounds(ranges.sizes)
    target_size = byte_offsets[-1] / n_shards
    penalty = whole_share / 2 * target_size * np.pad(ranges.cuts_key, 1)
    return np.sort(
        [
            (abs(byte_offsets - shard * target_size) + penalty).argmin()
            for shard in range(n_shards)
        ]
    )
