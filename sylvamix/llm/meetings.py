"""Assign texts that share a bucket but belong to different clusters to small comparison tiles.

1. Buckets are merged by their shortest member (the `hub` column). A passage common to many texts
   then gives each of them a few blocking keys instead of one per sketch.
2. When more than `MAX_PLAIN_CROWD` clusters share a hub, exact signatures from `crowds` replace it
   as the blocking key, which prunes most texts without any comparison.
3. The remaining texts are split into blocks of bounded size (the `strip` column). A tile is a pair
   of blocks. Each text is assigned to the tiles where it shares a key with texts of a compatible
   length from another cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sylvamix.llm.alignment import min_word_count, word_count
from sylvamix.llm.crowds import compute_signatures
from sylvamix.llm.frames import aggregate_by_key
from sylvamix.operators.bloom import BloomFilter
from sylvamix.runtime import materialize, materialize_with_metrics

TEXTS_PER_TILE = 200
# Signatures cost about as much as ten tile assignments. This threshold does not affect clusters.
MAX_PLAIN_CROWD = 10 * TEXTS_PER_TILE
TEXT_COLUMNS = ["id", "n_words", "class_id"]


def seats(members: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """Return one row per text and assigned tile, identified by the block ids `first` and `second`.

    `members` has one row per text and shared `bucket`, and `words` has one row per text. Output
    rows hold the text's `class_id`, `words`, block id (`strip`) and the `buckets` it shares with
    other clusters.
    """
    texts = materialize(_find_mixed_buckets(members))
    words = words.withColumn("n_words", word_count(col("words")))
    keyed_texts = (
        _build_blocking_keys(texts, words, similarity)
        .groupBy(TEXT_COLUMNS)
        .agg(
            collect_set("key").alias("keys"),
            F.max(struct("size", "key")).alias("largest"),
        )
    )
    return (
        _find_candidate_blocks(
            materialize(_assign_length_blocks(keyed_texts)), similarity
        )
        .join(texts, TEXT_COLUMNS)
        .join(words, ["id", "n_words"])
        .select(
            "class_id",
            "buckets",
            "words",
            "strip",
            explode("partners").alias("partner"),
        )
        .withColumn("first", least("strip", "partner"))
        .withColumn("second", greatest("strip", "partner"))
    )


def _has_multiple_classes() -> Column:
    return (F.min("class_id") < F.max("class_id")).alias("is_mixed")


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return each text with the `buckets` it shares with other clusters, and their `hubs`."""
    shortest_id = F.min(struct("n_words", "id"))["id"].alias("hub")
    return (
        members.join(
            aggregate_by_key(
                members, "bucket", _has_multiple_classes(), shortest_id
            ).filter("is_mixed"),
            "bucket",
        )
        .groupBy(TEXT_COLUMNS)
        .agg(collect_list("bucket").alias("buckets"), collect_set("hub").alias("hubs"))
    )


def _build_blocking_keys(
    texts: DataFrame, words: DataFrame, similarity: float
) -> DataFrame:
    """Return one row per text and blocking `key`, with the key's `size`.

    Near-duplicates that share a bucket always share a key.
    """
    hub_keys = texts.select(*TEXT_COLUMNS, explode("hubs").alias("key"))
    n_clusters = count_if(col("id") == col("class_id")).alias("size")
    sizes = aggregate_by_key(hub_keys, "key", n_clusters)
    sizes, metrics = materialize_with_metrics(sizes, largest=zeroifnull(F.max("size")))
    if metrics["largest"] <= MAX_PLAIN_CROWD:
        return hub_keys.join(sizes, "key")

    # A hub belongs to an oversized group if at least half of its texts do.
    group_id = when(2 * count("crowd") >= count("*"), F.min("crowd")).alias("crowd")
    hub_groups = aggregate_by_key(
        _assign_oversized_groups(hub_keys, sizes), "key", n_clusters, group_id
    )
    hub_keys = materialize(hub_keys.join(hub_groups, "key"))
    is_oversized = col("crowd").isNotNull()
    group_members = (
        hub_keys.filter(is_oversized)
        .groupBy(TEXT_COLUMNS)
        .agg(F.min("crowd").alias("crowd"))
    )
    group_members = materialize(
        group_members.join(words, ["id", "n_words"]).orderBy("crowd", "id")
    )
    signatures = compute_signatures(group_members, similarity)
    fallback_ids = signatures.filter(col("signature").isNull()).select("id")
    retained_keys = hub_keys.filter(~is_oversized).unionByName(
        hub_keys.filter(is_oversized).join(fallback_ids, "id", "semi")
    )
    return retained_keys.drop("crowd").unionByName(
        group_members.select(TEXT_COLUMNS).join(_signature_keys(signatures), "id")
    )


def _assign_oversized_groups(hub_keys: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `crowd`, the lowest key among each text's oversized hubs, or null if it has none."""
    oversized = hub_keys.join(
        sizes.filter(col("size") > MAX_PLAIN_CROWD), "key", "semi"
    )
    return hub_keys.join(
        oversized.groupBy("id").agg(F.min("key").alias("crowd")), "id", "left"
    )


def _signature_keys(signatures: DataFrame) -> DataFrame:
    """Return `id`, `key` and `size` for the few signatures shared by multiple clusters."""
    agg_exprs = (
        _has_multiple_classes(),
        count("*").alias("n"),
        xxhash64(F.min("id")).alias("key"),
    )
    shared = materialize(
        aggregate_by_key(signatures.dropna(), "signature", *agg_exprs).filter(
            "is_mixed"
        )
    )
    signature_hash = xxhash64("signature")
    _, candidates = BloomFilter.of(shared, signature_hash).split(
        signatures, signature_hash
    )
    return (
        candidates.join(shared, "signature")
        .groupBy("id", "key")
        .agg(F.max("n").alias("size"))
    )


def _assign_length_blocks(texts: DataFrame) -> DataFrame:
    """Add a block id (`strip`) that groups texts by their most common key and by length."""
    row_id = monotonically_increasing_id()
    ordered = texts.orderBy("largest.key", "n_words", "id").withColumn("strip", row_id)
    return ordered.withColumn("strip", col("strip") - col("strip") % TEXTS_PER_TILE)


def _find_candidate_blocks(texts: DataFrame, similarity: float) -> DataFrame:
    """Find any blocks where a text shares a key with another cluster at a compatible length.

    Texts in the same cluster and block are looked up as a group, so a large cluster's full block
    list is not replicated to each of its members.
    """

    def has_other_cluster(stats: Column) -> Column:
        return (stats["lowest"] != col("class_id")) | (
            stats["highest"] != col("class_id")
        )

    def has_compatible_length(stats: Column) -> Column:
        n_words = col("n_words")
        return (stats["longest"] >= min_word_count(n_words, similarity)) & (
            stats["fewest"] <= n_words
        )

    members = texts.select(*TEXT_COLUMNS, "strip", explode("keys").alias("key"))
    block_stats = members.groupBy("key", "strip").agg(
        F.min("class_id").alias("lowest"),
        F.max("class_id").alias("highest"),
        F.min(min_word_count(col("n_words"), similarity)).alias("fewest"),
        F.max("n_words").alias("longest"),
    )
    stats_by_key = aggregate_by_key(
        block_stats,
        "key",
        collect_list(struct(*block_stats.columns[1:])).alias("spans"),
    )
    member_list = collect_list(struct("id", "n_words")).alias("party")
    return (
        members.groupBy("key", "strip", "class_id")
        .agg(member_list)
        .join(stats_by_key, "key")
        .withColumn("spans", F.filter("spans", has_other_cluster))
        .select(
            "class_id", "strip", "spans", inline(when(size("spans") > 0, col("party")))
        )
        .select(
            *TEXT_COLUMNS,
            "strip",
            F.filter("spans", has_compatible_length)["strip"].alias("strips")
        )
        .groupBy(*TEXT_COLUMNS, "strip")
        .agg(array_distinct(flatten(collect_set("strips"))).alias("partners"))
    )
