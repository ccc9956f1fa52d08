"""Deterministic surrogate keys for raw rows that have no IDs, assigned without a full shuffle.

A key is a hash of a row's content and its occurrence number among identical rows. Most rows are
unique, so their number is 1 regardless of partition. A pass over 8-byte digests identifies the
duplicate candidates, and only those are shuffled for counting, after partial aggregation per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from sylvamix.functions.columns import bigint
from sylvamix.operators.bloom import BloomFilter
from sylvamix.runtime import shuffle_partitions

COPIES_PER_RUN = 10_000


def with_content_keys(df: DataFrame, key: str) -> DataFrame:
    """Number identical rows from 1 as `copy_no`, and add a hash of the row and number as `key`.

    Keys are stable when files are split differently, reordered or appended to. Digests only select
    the rows to compare in full, so digest collisions do not affect the result.
    """
    digest = xxhash64(*df.columns)
    duplicate_digests = (
        df.groupBy(digest.alias("digest")).count().filter(col("count") > 1)
    )
    unique_df, candidates_df = BloomFilter.of(duplicate_digests, col("digest")).split(
        df, digest
    )
    numbered_df = unique_df.withColumn("copy_no", bigint(1)).union(
        _number_duplicates(candidates_df)
    )
    return numbered_df.withColumn(key, xxhash64(lit(key), *df.columns, "copy_no"))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Count identical rows and explode them into numbered copies, in chunks to avoid data skew."""
    count = col("count")
    chunk_start = col("first")
    chunk_starts = sequence(bigint(1), count, bigint(COPIES_PER_RUN))
    copy_numbers = sequence(chunk_start, least(chunk_start + COPIES_PER_RUN - 1, count))
    chunks = df.groupBy(df.columns).count().withColumn("first", explode(chunk_starts))
    overflow_chunks = chunks.filter(chunk_start > 1).repartition(
        shuffle_partitions(df), *df.columns, "first"
    )
    return (
        chunks.filter(chunk_start == 1)
        .union(overflow_chunks)
        .select(*df.columns, explode(copy_numbers))
    )
