from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sylvamix.llm import splitters
from sylvamix.llm.sharding import assign_shards, write_shards
from sylvamix.llm.splitters import Ranges, sort_position
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_without_clashing_columns,
    with_clashing_columns,
)


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_despite_duplicate_skew(spark):
    texts = [
        prose(0, 40) if i % 3 == 0 else prose(i // 2, 1 + i // 2 % 90)
        for i in range(6000)
    ]

    rows = assign_shards(documents(spark, enumerate(texts)), 8).toArrow().to_pylist()

    sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        sizes[row["shard"]] += len(row["text"].encode()) + 1
        shards_by_text[row["text"]].add(row["shard"])
    assert sorted(row["doc_id"] for row in rows) == list(range(6000))
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        prose(0, 40)
    ]
    assert_slots_are_contiguous(rows)


@pytest.mark.parametrize(("whole_share", "n_cut"), [(0.04, range(1)), (0, range(1, 8))])
def test_small_duplicate_groups_are_not_split_across_shards(spark, whole_share, n_cut):
    texts = [f"text {i % 251:03d}" for i in range(251 * 12)]

    rows = assign_shards(
        documents(spark, enumerate(texts)), 8, whole_share=whole_share
    ).collect()

    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    sizes = Counter(row.shard for row in rows)
    assert sum(n_shards > 1 for n_shards in shard_counts.values()) in n_cut
    assert list(sizes.values()) == pytest.approx([len(texts) / 8] * 8, rel=0.04)


def test_hot_key_is_isolated_in_dedicated_ranges(spark):
    key = when(col("id") % 3 == 0, "5").otherwise(col("id").cast("string"))
    df = spark.range(3000).withColumn("key", key)
    position = sort_position(key, col("id"))

    ranges = Ranges.fit(df, position, lit(1), 30, seed=1, fenced=True)

    assigned_rows = ranges.deal(df, position, "range").collect()
    hot_ranges = {row.range for row in assigned_rows if row.key == "5"}
    assert len(hot_ranges) > 5 and {
        row.key for row in assigned_rows if row.range in hot_ranges
    } == {"5"}


def test_shards_and_slots_follow_sort_key_regardless_of_partitioning(spark):
    docs = documents(spark, [(i, f"{i * 7919 % 500:03d}") for i in range(500)])

    first, second = (
        assign_shards(df, 4, key=col("text")).orderBy("shard", "slot").collect()
        for df in (docs, docs.repartition(5))
    )

    assert first == second
    assert [row.text for row in first] == [f"{i:03d}" for i in range(500)]


def test_oversized_ranges_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(splitters, "SAMPLES_PER_RANGE", 2)
    position = sort_position(F.hex("id"), col("id"))

    def get_max_range_size():
        return Ranges.fit(
            spark.range(20_000), position, lit(1), 100, seed=1
        ).sizes.max()

    subdivided_max_size = get_max_range_size()
    monkeypatch.setattr(splitters, "MAX_SUBDIVISIONS", 0)

    assert subdivided_max_size <= 400 < get_max_range_size()


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = collect_without_clashing_columns(
        assign_shards(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), 8)
    )

    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert {row["shard"] for row in rows} <= set(range(8))
    assert_slots_are_contiguous(rows)


def test_output_is_partitioned_by_shard(spark, out):
    write_shards(
        assign_shards(documents(spark, [(i, prose(i)) for i in range(60)]), 3), out
    )

    shards = [
        pq.read_table(f"{out}/shard={shard}")["text"].to_pylist() for shard in range(3)
    ]
    assert sorted(sum(shards, [])) == sorted(map(prose, range(60)))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)
