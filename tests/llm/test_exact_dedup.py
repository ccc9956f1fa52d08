from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, spark_partition_id, substring

from sylvamix.llm import exact_dedup
from sylvamix.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_without_clashing_columns,
    with_clashing_columns,
)

CASE_VARIANT_ROWS = [
    (1, "Same Text"),
    (2, "same text"),
    (3, "same text "),
    (4, "Éa"),
    (5, "éa"),
    (6, "ÉA"),
]


def reference_dedup_results(rows, select_id):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    results = Counter()
    for content, ids in ids_by_content.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            results[doc_id, content, keep_id, len(ids), i == ids.index(keep_id)] += 1
    return results


def count_dedup_results(rows):
    columns = "doc_id", "content", "keep_id", "group_size", "kept"
    return Counter(tuple(row[column] for column in columns) for row in rows)


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_mark_duplicates_ignores_only_ascii_case_and_handles_edge_cases(
    spark, keep, best
):
    marked_df = mark_duplicates(
        with_clashing_columns(documents(spark, CASE_VARIANT_ROWS + EDGE_CASE_ROWS)),
        keep,
    )

    assert count_dedup_results(
        collect_without_clashing_columns(marked_df)
    ) == reference_dedup_results(CASE_VARIANT_ROWS + EDGE_CASE_ROWS, best)


def test_skewed_duplicates_span_partitions_but_form_one_group(spark):
    rows = [
        (i, "FLOOD" if i % 2 else f"Same start. {prose(i % 900, 5)}")
        for i in range(4000)
    ]

    marked_df = mark_duplicates(documents(spark, rows)).withColumn(
        "task", spark_partition_id()
    )

    actual = marked_df.toArrow().to_pylist()
    assert count_dedup_results(actual) == reference_dedup_results(rows, min)
    assert max(Counter(row["task"] for row in actual).values()) < 1000


def test_splitter_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_splitter_key", lambda content: substring(content, 1, 1)
    )
    rows = [(i, f"text {i % 7}") for i in range(300)]

    marked_df = mark_duplicates(documents(spark, rows))

    assert count_dedup_results(
        marked_df.toArrow().to_pylist()
    ) == reference_dedup_results(rows, min)


def test_drop_duplicates_leaves_retained_rows_unchanged(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, CASE_VARIANT_ROWS * 2).withColumn("content", lit(7))
    )

    assert sorted(deduped_df.collect()) == [
        (*CASE_VARIANT_ROWS[i], 7) for i in (0, 2, 3, 4)
    ]


def test_accepts_empty_input_and_rejects_unknown_keep_option(spark):
    assert mark_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="smallest"):
        mark_duplicates(documents(spark, []), keep="first")
