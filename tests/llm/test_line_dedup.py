import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex

from sylvamix.llm.line_dedup import drop_repeated_lines
from sylvamix.llm.line_runs import LineRunStore
from sylvamix.operators import joins
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_without_clashing_columns,
    with_clashing_columns,
)
from tests.support.plans import physical_plan


def reference_line_dedup(rows):
    first_doc_by_key, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def make_docs_with_shared_lines(n_documents):
    rng = random.Random(0)
    lines = [prose(seed, 4) for seed in range(2 * n_documents)] + [
        "A very common line."
    ] * 200
    return [(i, "\n".join(rng.choices(lines, k=5))) for i in range(n_documents)]


def test_dedup_ignores_surrounding_whitespace_and_ascii_case_and_keeps_short_lines(
    spark,
):
    rows = [
        (1, "A shared line\nshort\nA shared line\nÉcole du soir\n🌲🌲🌲🌲🌲🌲🌲🌲🌲"),
        (
            2,
            "\t a SHARED line\r\nshort\nécole du soir\n🌲🌲🌲🌲🌲🌲🌲🌲🌲\n\xa0A shared line\n",
        ),
        (3, "A shared line"),
    ]

    deduped_rows = sorted(drop_repeated_lines(documents(spark, rows)).collect())

    expected_second_text = rows[1][1].split("\n", 1)[1]
    assert deduped_rows == [
        (*rows[0], 5, 0),
        (2, expected_second_text, 6, 1),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_edge_case_rows_match_reference(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    duplicate_id_rows = [
        (950, f"{LONG_TEXT}\nOne line more."),
        (950, "The smallest id that there is."),
    ]
    rows = [*EDGE_CASE_ROWS, *duplicate_id_rows, (None, "One line more.")]

    deduped_df = drop_repeated_lines(
        with_clashing_columns(documents(spark, rows)), n_batches=2
    )

    assert Counter(
        tuple(row.values()) for row in collect_without_clashing_columns(deduped_df)
    ) == reference_line_dedup(rows)


@pytest.mark.parametrize(("n_batches", "levels"), [(1, [1]), (6, [2, 0, 1])])
def test_batches_and_compactions_do_not_change_the_result(
    spark, out, n_batches, levels
):
    rows = make_docs_with_shared_lines(300)
    run_store = LineRunStore(spark, out, n_buckets=2, runs_per_level=2)

    deduped_df = drop_repeated_lines(documents(spark, rows), run_store, n_batches)

    assert Counter(map(tuple, deduped_df.collect())) == reference_line_dedup(rows)
    assert list(map(len, run_store.levels)) == levels
    buckets = [
        pq.read_table(part)
        for part in Path(out, run_store.levels[-1][0]).glob("*.parquet")
    ]
    assert len(buckets) == 2 and all(
        bucket == bucket.sort_by("hash") for bucket in buckets
    )


def test_incremental_dedup_uses_saved_runs_and_is_idempotent(spark, out):
    rows = make_docs_with_shared_lines(100)

    def process_batch(batch_rows):
        deduped_df = drop_repeated_lines(
            documents(spark, batch_rows), LineRunStore(spark, out), n_batches=1
        )
        return Counter(map(tuple, deduped_df.collect()))

    first_result = process_batch(rows[:50])
    second_result = process_batch(rows[50:])

    assert first_result + second_result == reference_line_dedup(rows)
    assert process_batch(rows[50:]) == second_result


def test_only_incoming_batch_is_shuffled(spark):
    run_store = LineRunStore(spark)
    lines_df = spark.range(50).select(
        unhex(F.hex("id")).alias("hash"), col("id").alias("owner")
    )
    run_store.add(lines_df.filter("owner < 10"))
    run_store.add(lines_df.filter("owner >= 40"))

    plan = physical_plan(run_store.unseen(lines_df))

    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
    assert spark.catalog.listTables() == []


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
