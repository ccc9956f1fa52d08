"""Sort-based exact deduplication of documents."""

from itertools import compress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    first,
    octet_length,
    row_number,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from sylvamix.functions.columns import evaluate_once
from sylvamix.llm.frames import ascii_lower, json_literal, unused_name, text_or_empty
from sylvamix.llm.splitters import Ranges, sort_position
from sylvamix.runtime import DEFAULT_SEED, shuffle_partitions

RANGES_PER_TASK = 4
SPLITTER_BYTES = 32
ROW_OVERHEAD_BYTES = 64


def mark_duplicates(
    docs: DataFrame, keep: str = "smallest", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and flag one row per group to keep.

    Adds the normalised bytes as `content`, the group's `keep_id` and `group_size`, and a `kept`
    flag for the row with the "smallest" or "largest" `doc_id`. Null ids rank last. Repeated rows
    all count towards the group size, but only one is kept.

    Rows are range-partitioned on sampled splitters. Each range is sorted, spilling to disk if
    needed, and grouped by comparing adjacent contents, so equality never depends on a hash.
    """
    content = unused_name("content")
    status_col = unused_name("verdict")
    output_columns = {
        name: col(status_col)[name] for name in ("keep_id", "group_size", "kept")
    }
    marked = _add_dedup_status(docs, content, status_col, keep, seed)
    return marked.withColumns({"content": col(content), **output_columns}).drop(
        content, status_col
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows that `mark_duplicates` flags as kept, with their columns unchanged."""
    content = unused_name("content")
    status_col = unused_name("verdict")
    marked = _add_dedup_status(docs, content, status_col, keep, seed)
    return marked.filter(col(status_col)["kept"]).drop(content, status_col)


def _add_dedup_status(
    docs: DataFrame, content: str, status_col: str, keep: str, seed: int
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    sort_order, keep_id_agg = (
        (asc_nulls_last, F.min) if keep == "smallest" else (desc_nulls_last, F.max)
    )
    range_col, partial_col, digest_col, totals_col = map(
        unused_name, ("range", "run", "digest", "whole")
    )

    normalized = docs.withColumn(content, ascii_lower(text_or_empty()).cast("binary"))
    key = evaluate_once(col(content), _splitter_key)
    position = sort_position(key, col("doc_id"))
    row_bytes = octet_length(content) + ROW_OVERHEAD_BYTES
    ranges = Ranges.fit(
        normalized,
        position,
        row_bytes,
        RANGES_PER_TASK * shuffle_partitions(docs),
        seed,
    )

    window = Window.partitionBy(range_col, content).orderBy(sort_order("doc_id"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marked = ranges.deal(normalized, position, range_col).withColumn(
        partial_col,
        struct(
            first("doc_id").over(full_window).alias("keep_id"),
            count("*").over(full_window).alias("group_size"),
            (row_number().over(window) == 1).alias("kept"),
        ),
    )
    split_keys = sorted(
        {split_key for split_key, _ in compress(ranges.splitters, ranges.cuts_key)}
    )
    if not split_keys:
        return marked.withColumnRenamed(partial_col, status_col).drop(range_col)

    # A group too large for one range has a partial result in each range it spans. Merging those
    # partial results yields at most about one row per splitter.
    is_split = array_contains(json_literal(split_keys, "array<binary>"), key)
    totals = struct(
        keep_id_agg(col(partial_col)["keep_id"]).alias("keep_id"),
        F.sum(col(partial_col)["group_size"]).alias("group_size"),
    )
    split_groups = (
        marked.filter(is_split & col(partial_col)["kept"])
        .groupBy(content)
        .agg(totals.alias(totals_col))
        .select(sha2(content, 256).alias(digest_col), totals_col)
    )
    join_key = when(is_split, sha2(content, 256))
    keep_id, group_size = (
        coalesce(col(totals_col)[name], col(partial_col)[name]).alias(name)
        for name in ("keep_id", "group_size")
    )
    is_kept = col(partial_col)["kept"] & col("doc_id").eqNullSafe(keep_id)
    return (
        marked.join(broadcast(split_groups), join_key == col(digest_col), "left")
        .withColumn(status_col, struct(keep_id, group_size, is_kept.alias("kept")))
        .drop(range_col, partial_col, digest_col, totals_col)
    )


def _splitter_key(content: Column) -> Column:
    """Build a sort key from the leading bytes, plus a hash to separate texts sharing a prefix."""
    content_hash = F.hex(xxhash64(content)).cast("binary")
    return concat(substring(content, 1, SPLITTER_BYTES), content_hash)
