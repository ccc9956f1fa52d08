"""Document similarity self-join using locality-sensitive hashing (LSH) instead of a cross join.

1. Deduplicate identical vectors, so each distinct vector is searched only once.
2. Sample terms from each vector in proportion to their squared weight. The random numbers depend
   only on the term, so similar vectors tend to sample the same terms (Moulton and Jiang, "Maximally
   Consistent Sampling", 2018). A few samples form a bucket key, and each vector gets many buckets.
3. Within each bucket, filter out chance collisions with a 512-bit SimHash sketch (Charikar, 2002).
4. Verify the remaining candidates by exact cosine similarity, then restore the duplicates.

There are no false positives, and buckets are never truncated. False negatives can only come from
the randomness in steps 2 and 3.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from sylvamix.functions.columns import unpack_struct
from sylvamix.functions.vectors import array_sum
from sylvamix.operators.batches import to_column, to_ragged
from sylvamix.operators.joins import Lookup
from sylvamix.operators.weighting import unit_vectors
from sylvamix.runtime import (
    DEFAULT_SEED,
    materialize,
    materialize_with_partitioning,
    materialize_with_metrics,
    shuffle_partitions,
)

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
# Keep pairs whose estimated similarity is up to this many standard errors below the threshold.
SKETCH_MARGIN = 3.5

MIN_BUCKETS = 64
MISS_RATE = 0.1

ROWS_PER_TILE = 1_000
# Number of vector or bucket entries that a task can sort without spilling.
ENTRIES_PER_TASK = 1_000_000
RANDOM_TABLE_SIZE = 2**18
CELLS_PER_CHUNK = 2**20


class Hashing(NamedTuple):
    """LSH parameters: sampled terms per bucket key, buckets per vector and the random seed."""

    n_draws: int
    n_buckets: int
    seed: int

    @classmethod
    def of(
        cls,
        min_cosine: float,
        n_draws: int = 2,
        n_buckets: int | None = None,
        seed: int = DEFAULT_SEED,
    ) -> "Hashing":
        """Build LSH parameters. By default, size `n_buckets` for the worst-case pair.

        The default does not depend on corpus size. A single-term document and a match exactly at
        the threshold sample the same term with probability `min_cosine ** 2`. Such a pair is missed
        at `MISS_RATE`, and typical pairs far less often.
        """
        if not 0 < min_cosine < 1:
            raise ValueError(
                f"min_cosine must lie strictly between 0 and 1, not {min_cosine}"
            )
        required_buckets = math.log(MISS_RATE) / math.log1p(
            -(min_cosine ** (2 * n_draws))
        )
        return cls(
            n_draws, n_buckets or max(math.ceil(required_buckets), MIN_BUCKETS), seed
        )


def similar_pairs(
    weights: DataFrame,
    key: str,
    min_cosine: float,
    every_copy: bool = True,
    hashing: Hashing | None = None,
) -> DataFrame:
    """Find pairs of document keys `a` < `b` with a `cosine` similarity of at least `min_cosine`.

    `weights` has rows of `key`, `term` and `weight`. A group of m identical documents produces about
    m^2 / 2 pairs. If `every_copy` is False, the document with the smallest key represents the group,
    and its duplicates are paired only with it.
    """
    hashing = hashing or Hashing.of(min_cosine)
    hashed_df = weights.select(key, xxhash64("term"), "weight").toDF(
        "member", "term", "weight"
    )
    # IDs sort by term count first, so `a` is the shorter vector of every pair.
    vector_id = struct(
        size("term"), *(xxhash64(lit(n), "term", "weight") for n in (0, 1))
    )
    # IDs returned from Python have nullable fields. Cast now, as a cast in a join adds a shuffle.
    vector_id = vector_id.cast("struct<n_terms int, high bigint, low bigint>")
    documents_df = unit_vectors(hashed_df, ["member"], "term").withColumn(
        "id", vector_id
    )
    documents_df, n_tasks = _materialize_with_task_count(documents_df, "term")
    vectors_df = (
        documents_df.repartition(n_tasks, "id").groupBy("id", "term", "weight").count()
    )
    vectors_df = materialize_with_partitioning(vectors_df.sortWithinPartitions("id"))

    candidates_df = materialize(_candidate_pairs(vectors_df, min_cosine, hashing))
    scored_df = _with_cosine(candidates_df, vectors_df, n_tasks)
    similar_df = materialize(scored_df.filter(col("cosine") >= min_cosine))
    duplicates_df = vectors_df.filter(col("count") > 1)
    identical_df = duplicates_df.select("id", "id", lit(1.0)).toDF(*similar_df.columns)
    members = Lookup.of(documents_df.select("id", "member"), "id")
    if every_copy:
        return _expand_to_document_pairs(
            similar_df.union(identical_df), members, members
        )
    canonical = Lookup.of(
        documents_df.groupBy("id").agg(F.min("member").alias("member")), "id"
    )
    return _expand_to_document_pairs(similar_df, canonical, canonical).union(
        _expand_to_document_pairs(identical_df, canonical, members)
    )


def _materialize_with_task_count(df: DataFrame, entries: str) -> tuple[DataFrame, int]:
    """Materialize `df` and derive a shuffle task count from the total size of its `entries` arrays."""
    materialized_df, metrics = materialize_with_metrics(
        df, n=zeroifnull(F.sum(size(entries)))
    )
    return materialized_df, max(
        shuffle_partitions(df), metrics["n"] // ENTRIES_PER_TASK
    )


def _candidate_pairs(
    vectors: DataFrame, min_cosine: float, hashing: Hashing
) -> DataFrame:
    flip_prob = math.acos(min_cosine) / math.pi
    max_distance = SKETCH_BITS * flip_prob + SKETCH_MARGIN * math.sqrt(
        SKETCH_BITS * flip_prob * (1 - flip_prob)
    )
    a, b = col("a"), col("b")
    hamming_distance = sum(
        bit_count(a["sketch"][word].bitwiseXOR(b["sketch"][word]))
        for word in range(SKETCH_WORDS)
    )
    candidates_df = _pairs_within_buckets(_compute_signatures(vectors, hashing)).filter(
        hamming_distance <= max_distance
    )
    return candidates_df.select(a["id"].alias("a"), b["id"].alias("b")).distinct()


def _pairs_within_buckets(signatures_df: DataFrame) -> DataFrame:
    """Generate all vector pairs `a`, `b` that share a bucket, in the same task that filters them.

    Each bucket is shuffled once, and single-vector buckets are dropped. To handle skew, hot buckets
    are first salted into sub-buckets (`strip`) of bounded size. Each pair of these forms a tile.
    """
    signatures_df, n_tasks = _materialize_with_task_count(signatures_df, "buckets")
    bucket = explode("buckets").alias("bucket")
    bucket_sizes_df = signatures_df.select(bucket).groupBy("bucket").count()
    hot_buckets = Lookup.of(
        bucket_sizes_df.filter(col("count") > ROWS_PER_TILE),
        "bucket",
        frequency="count",
    )
    n_salts = coalesce(ceil(col("count") / ROWS_PER_TILE), lit(1))
    low = least("strip", "other").alias("low")
    high = greatest("strip", "other").alias("high")
    tiles_df = (
        hot_buckets.attach(signatures_df.select("id", "sketch", bucket), "left")
        .withColumn("strip", pmod(xxhash64("id"), n_salts))
        .withColumn("other", explode(sequence(lit(0), n_salts - 1)))
        .select("bucket", low, high, struct("id", "strip", "sketch").alias("member"))
        .repartition(n_tasks, "bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .agg(collect_list("member").alias("members"))
        .filter(size("members") > 1)
    )
    a, b = col("a"), col("b")
    belongs_to_tile = (col("low") == col("high")) | (a["strip"] != b["strip"])
    pairs_df = tiles_df.withColumn("a", explode("members")).withColumn(
        "b", explode("members")
    )
    return pairs_df.filter(belongs_to_tile & (a["id"] < b["id"])).select("a", "b")


def _compute_signatures(vectors: DataFrame, hashing: Hashing) -> DataFrame:
    n_draws, n_buckets, seed = hashing

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each term's random numbers are a slice of a fixed table, indexed by the term's hash.
        rng = np.random.default_rng(seed)
        total_draws = n_buckets * n_draws
        exponentials = rng.standard_exponential(
            RANDOM_TABLE_SIZE + total_draws, np.float32
        )
        hyperplanes = rng.standard_normal(RANDOM_TABLE_SIZE + SKETCH_BITS, np.float32)
        exponentials = sliding_window_view(exponentials, total_draws)
        hyperplanes = sliding_window_view(hyperplanes, SKETCH_BITS)
        multipliers = rng.integers(2**63, size=(n_buckets, n_draws)) | 1
        for chunk in _chunk_batches(
            batches, CELLS_PER_CHUNK // max(total_draws, SKETCH_BITS) + 1
        ):
            terms, offsets = to_ragged(chunk["term"])
            weights = to_ragged(chunk["weight"])[0].astype(np.float32)[:, None]
            table_indices = terms % RANDOM_TABLE_SIZE
            starts = offsets[:-1]
            # Positive floats sort by bit pattern, so packing in the index lets min return the argmin.
            packed_keys = (exponentials[table_indices] / np.square(weights)).view(
                np.int32
            ).astype(np.int64) << 32
            min_keys = np.minimum.reduceat(
                packed_keys | np.arange(len(terms))[:, None], starts
            )
            sampled_terms = terms[min_keys.astype(np.int32)].reshape(
                len(chunk), n_buckets, n_draws
            )
            sign_bits = (
                np.add.reduceat(hyperplanes[table_indices] * weights, starts) > 0
            )
            signatures = (sampled_terms * multipliers).sum(axis=2), np.packbits(
                sign_bits, axis=1
            ).view(np.int64)
            yield pa.record_batch(
                [chunk["id"], *map(to_column, signatures)], ["id", "buckets", "sketch"]
            )

    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, buckets array<bigint>, sketch array<bigint>"
    return vectors.select("id", "term", "weight").mapInArrow(hash_batches, schema)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_terms: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `n_terms` terms, keeping each vector intact."""
    for batch in batches:
        chunk_ids = batch["term"].offsets.to_numpy()[:-1] // n_terms
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def _with_cosine(pairs: DataFrame, vectors: DataFrame, n_tasks: int) -> DataFrame:
    """Add the exact `cosine` similarity of each pair.

    `vectors` keeps its `n_tasks` partitions. Only the pairs are shuffled, to join on `a`, then `b`.
    """
    for side in ("a", "b"):
        entries = map_from_arrays("term", "weight").alias(f"{side}_entries")
        side_df = vectors.select(col("id").alias(side), entries).hint("merge")
        pairs = pairs.repartition(n_tasks, side).join(side_df, side)
    products = map_zip_with("a_entries", "b_entries", lambda _, x, y: zeroifnull(x * y))
    cosine = array_sum(map_values(products))
    return pairs.select(
        "a", "b", unpack_struct(struct(least(cosine, lit(1.0)).alias("cosine")))
    )


def _expand_to_document_pairs(
    pairs: DataFrame, a_members: Lookup, b_members: Lookup
) -> DataFrame:
    """Expand vector ID pairs into document key pairs, joining one side at a time."""
    left_expanded_df = a_members.attach(pairs.withColumn("id", col("a"))).select(
        col("member").alias("first"),
        col("b").alias("id"),
        (col("a") == col("b")).alias("identical"),
        "cosine",
    )
    return (
        b_members.attach(
            left_expanded_df.repartition(shuffle_partitions(pairs), "first", "id")
        )
        .filter(~col("identical") | (col("first") < col("member")))
        .select(least("first", "member"), greatest("first", "member"), "cosine")
        .toDF("a", "b", "cosine")
    )
