"""Cluster near-duplicates using Order MinHash candidates verified by banded alignment.

1. Exact duplicates are linked by fingerprint and reduced to one representative.
2. Texts with a matching sketch share a bucket, whose leader is its smallest id. Each text is
   aligned with its most frequent leaders, which resolves a group of any size with a few alignments
   per member.
3. Texts that share a bucket but are still in different clusters are aligned pairwise, unless an
   exact bound proves that they cannot be near-duplicates.

No bucket is capped or skipped, and large buckets are split across tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sylvamix.functions.columns import unpack_struct
from sylvamix.llm.alignment import find_similar_pairs, are_similar, encode_words
from sylvamix.llm.components import connected_components
from sylvamix.llm.frames import (
    fingerprint,
    join_lookup,
    aggregate_by_key,
    short_lived_shuffles,
    unused_name,
    text_or_empty,
)
from sylvamix.llm.meetings import seats
from sylvamix.llm.order_minhash import OrderMinHash
from sylvamix.llm.text_arrays import count_common
from sylvamix.operators.batches import to_ragged
from sylvamix.runtime import materialize, materialize_with_count, shuffle_partitions
from sylvamix.sources.output import Output

# This only balances the work between steps 2 and 3; it does not affect the resulting clusters.
LEADERS_TRIED_FIRST = 3
FIRST_SYNTHETIC_ID = 2**62


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Detect near-duplicates by word-level edit similarity: 1 - edit distance / longer length.

    Two texts are linked if they score at least `similarity`. Case and ASCII punctuation are
    ignored, and in scripts without spaces each character is a word. A text without words is linked
    only to its exact duplicates. A cluster is a connected component, identified by its smallest
    `doc_id`.

    Links have no false positives, and every similar pair with a matching sketch ends up in the same
    cluster. With the defaults and texts of at least five words, recall is nearly 100% when 15% of
    the words are changed at random, and 96-99% when 20% are.

    Rows that share an id are treated as one document, which can be linked through any of its texts.
    A row with a null id gets a very large synthetic id derived from its text.
    """

    similarity: float = 0.8
    hashing: OrderMinHash = OrderMinHash()

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add each row's cluster id as `class_id`. Unique documents form singleton clusters."""
        min_id_col = unused_name("lowest")
        with short_lived_shuffles(docs.sparkSession):
            clusters = self._classes(docs, self._sketches(docs))
        marked = join_lookup(docs, _node_id(), clusters, min_id_col)
        return marked.withColumn("class_id", coalesce(min_id_col, _node_id())).drop(
            min_id_col
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep the first row of each cluster, ordered by id then text, with columns unchanged."""
        sketches = self._sketches(docs)
        with short_lived_shuffles(docs.sparkSession):
            dropped_ids = self._classes(docs, sketches).select(col("high").alias("id"))
        repeated_ids = (
            sketches.groupBy("id").count().filter(col("count") > 1).select("id")
        )
        repeated_ids, n_repeated = materialize_with_count(
            repeated_ids.join(dropped_ids, "id", "left_anti")
        )
        statuses = dropped_ids.select("id", lit("lost")).union(
            repeated_ids.select("id", lit("repeated"))
        )

        status_col = unused_name("fate")
        row_number_col = unused_name("place")
        flagged = join_lookup(docs, _node_id(), statuses, status_col)
        unique_rows = flagged.filter(col(status_col).isNull())
        if not n_repeated:
            return unique_rows.drop(status_col)
        first_rows = (
            flagged.filter(col(status_col) == "repeated")
            .withColumn(
                row_number_col,
                row_number().over(Window.partitionBy(_node_id()).orderBy("text")),
            )
            .filter(col(row_number_col) == 1)
        )
        return unique_rows.union(first_rows.drop(row_number_col)).drop(status_col)

    def _sketches(self, docs: DataFrame) -> DataFrame:
        digest = fingerprint(text_or_empty())
        sketch = self.hashing.sketch(text_or_empty())
        sketches = docs.select(
            _node_id().alias("id"), digest.alias("digest"), unpack_struct(sketch)
        )
        return Output.scratch(docs.sparkSession).table("sketches", sketches)

    def _classes(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Map each id (`high`) to the smallest id in its cluster (`low`), omitting self-pairs."""
        candidates = materialize(_shared_buckets(sketches))
        words = _encode_candidate_words(docs, candidates)
        leader = explode(
            _most_frequent(col("shared.leader"), LEADERS_TRIED_FIRST)
        ).alias("low")
        leader_pairs = candidates.select(col("id").alias("high"), leader).filter(
            "high > low"
        )
        edges = self._confirmed(leader_pairs, words).union(
            _exact_duplicate_edges(sketches)
        )
        clusters = connected_components(edges)

        new_edges, n_new_edges = materialize_with_count(
            self._links_across(clusters, candidates, words)
        )
        return (
            connected_components(clusters.union(new_edges)) if n_new_edges else clusters
        )

    def _confirmed(self, pairs: DataFrame, words: DataFrame) -> DataFrame:
        return (
            pairs.join(words.toDF("high", "high_words"), "high")
            .join(words.toDF("low", "low_words"), "low")
            .filter(are_similar(col("high_words"), col("low_words"), self.similarity))
            .select("high", "low")
        )

    def _links_across(
        self, clusters: DataFrame, candidates: DataFrame, words: DataFrame
    ) -> DataFrame:
        """Return edges between clusters whose texts share a bucket and pass the alignment check.

        Each text belongs to one block of bounded size, and a tile is a pair of blocks. Two texts
        are thus compared once however many buckets they share, and each tile emits only edges.
        """
        members = candidates.join(clusters.toDF("id", "lowest"), "id", "left").select(
            "id",
            "n_words",
            coalesce("lowest", "id").alias("class_id"),
            inline("shared"),
        )
        assignments = seats(members, words, self.similarity)
        tile_keys = ["first", "second"]
        tiles = assignments.repartition(shuffle_partitions(words), *tile_keys).groupBy(
            tile_keys
        )
        return tiles.applyInArrow(
            lambda tile: self._tile_links(tile), "high bigint, low bigint"
        )

    def _tile_links(self, tile: pa.Table) -> pa.Table:
        block_ids = tile["strip"].to_numpy()
        left = tile.filter(block_ids == block_ids.min())
        right = tile.filter(block_ids == block_ids.max())
        left_clusters = left["class_id"].to_numpy()
        right_clusters = right["class_id"].to_numpy()
        is_candidate = (
            left_clusters[:, None] < right_clusters
            if len(left) == len(tile)
            else left_clusters[:, None] != right_clusters
        )
        is_candidate &= (
            count_common(to_ragged(left["buckets"]), to_ragged(right["buckets"])) > 0
        )
        pairs = find_similar_pairs(
            left["words"], right["words"], is_candidate, self.similarity
        )
        low, high = np.unique(
            np.sort([left_clusters[pairs[:, 0]], right_clusters[pairs[:, 1]]], axis=0),
            axis=1,
        )
        return pa.table({"high": high, "low": low})


def _most_frequent(values: Column, top_k: int) -> Column:
    """Return the `top_k` most frequent array elements, breaking ties by smallest value."""

    def sort_key(value: Column) -> Column:
        return struct(
            size(array_remove(values, value)).alias("rest"), value.alias("value")
        )

    return F.slice(sort_array(transform(array_distinct(values), sort_key)), 1, top_k)[
        "value"
    ]


def _node_id() -> Column:
    synthetic_id = shiftrightunsigned(xxhash64(text_or_empty()), 2) + FIRST_SYNTHETIC_ID
    return coalesce(col("doc_id").cast("bigint"), synthetic_id)


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    groups = aggregate_by_key(
        sketches, "digest", F.min("id").alias("low"), count("*").alias("n")
    )
    duplicates = sketches.join(groups.filter(col("n") > 1), "digest")
    return duplicates.select(col("id").alias("high"), "low").filter("high > low")


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each distinct text that shares a bucket, with those buckets in ascending size order."""
    texts = sketches.groupBy("digest", "n_words", "buckets").agg(
        F.min("id").alias("id")
    )
    entries = texts.select("id", "n_words", explode("buckets").alias("bucket"))
    buckets = aggregate_by_key(
        entries, "bucket", count("*").alias("size"), F.min("id").alias("leader")
    )
    return (
        entries.join(buckets.filter(col("size") > 1), "bucket")
        .groupBy("id", "n_words")
        .agg(
            sort_array(collect_set(struct("size", "bucket", "leader"))).alias("shared")
        )
    )


def _encode_candidate_words(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_ids = candidates.select("id", lit(True)).distinct()
    texts = docs.select(_node_id().alias("id"), text_or_empty().alias("text"))
    candidate_texts = join_lookup(texts, col("id"), candidate_ids, "wanted").filter(
        "wanted"
    )
    encoded = candidate_texts.select(
        "id", encode_words(col("text")).alias("words")
    ).distinct()
    return Output.scratch(docs.sparkSession).table("words", encoded)
