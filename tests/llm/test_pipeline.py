"""The injected documents are synthetic test data derived from the input table."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    collect_without_clashing_columns,
    with_clashing_columns,
)
from tests.support.failures import stopped_at_entry
from tests.support.tables import read_input, override_input_rows

JUNK, FOREIGN, BORROWER, NEAR_COPY = range(10**6, 10**6 + 4)


def test_interrupted_run_resumes_and_applies_every_stage(
    spark, training_data, tmp_path, out
):
    labels = read_input(training_data, "labels").to_pylist()
    good_ids = {row["doc_id"] for row in labels if row["quality"]}
    rows = [
        tuple(row.values())
        for row in read_input(training_data, "documents").to_pylist()
    ]
    clean_docs = (text.split("\n") for doc_id, text, *_ in rows if doc_id in good_ids)
    text = "\n".join(
        next(
            lines
            for lines in clean_docs
            if len(lines) > 5 and min(map(len, lines)) > 10
        )
    )
    injected_texts = {
        JUNK: "!! ".join(text.upper().split()[:30] * 5),
        FOREIGN: text.translate(
            {code: code + 848 for code in [*range(65, 91), *range(97, 123)]}
        ),
        BORROWER: f"{text}\n{' '.join(text.split()[40::-1])}",
        NEAR_COPY: apply_random_edits(text, 3, seed=0),
    }
    rows += [
        (doc_id, text, None, None, len(text)) for doc_id, text in injected_texts.items()
    ]
    inputs = override_input_rows(training_data, "documents", rows, tmp_path)
    inputs["labels"] = f"{training_data}/labels.parquet"

    with stopped_at_entry(2):
        corpus_pipeline.run(spark, inputs, out)
    packed_rows = corpus_pipeline.run(spark, inputs, out).collect()

    after_quality, after_language, after_line_dedup, after_near_dedup = (
        {row["doc_id"]: row for row in pq.read_table(f"{out}/{name}").to_pylist()}
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert len(list(Path(out).glob("quality*"))) == 1
    assert (
        JUNK not in after_quality
        and FOREIGN not in after_language
        and good_ids <= after_language.keys()
    )
    assert after_line_dedup.keys() == after_language.keys()
    assert (
        after_line_dedup[BORROWER]["text"] == injected_texts[BORROWER].split("\n")[-1]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in after_line_dedup.values())
    assert NEAR_COPY in after_line_dedup and NEAR_COPY not in after_near_dedup
    assert {row.doc_id for row in packed_rows} == after_near_dedup.keys()


@pytest.fixture(scope="module")
def odd_cases(training_data):
    """Return edge-case rows based on three clean texts, and each filter stage's expected output."""
    labels = read_input(training_data, "labels").to_pylist()
    good_ids = {row["doc_id"] for row in labels if row["quality"]}
    docs = read_input(training_data, "documents").to_pylist()
    texts = [
        row["text"]
        for row in docs
        if row["doc_id"] in good_ids and len(row["text"]) > 1000
    ]
    line_counts = Counter(line for text in texts for line in text.split("\n"))
    disjoint_texts = [
        text
        for text in texts
        if all(line_counts[line] == 1 for line in text.split("\n"))
    ]
    first, second, *_, longest = sorted(disjoint_texts, key=len)
    junk_text = "!! ".join(first.upper().split()[:30] * 5)

    clean_rows = [
        (-(2**63), first),
        (1, second),
        (1, second),
        (2, first),
        (None, longest),
    ]
    non_alpha_rows = [(3, None), (4, ""), (5, "123 !!! 🌲")]
    rows = [*clean_rows, *non_alpha_rows, (6, junk_text)]
    return rows, {
        "quality_classifier": clean_rows,
        "language_id": [*clean_rows, (6, junk_text)],
        "line_dedup": [(doc_id, "" if doc_id == 2 else text) for doc_id, text in rows],
        "minhash_near_dedup": {row for row in rows if row[0] not in (2, 4)},
    }


def with_extra_columns(docs):
    null_columns = {
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
        "n_lines": "string",
    }
    docs = docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in null_columns.items()}
    )
    return with_clashing_columns(
        docs.withColumns({"score": lit("own"), "class_id": lit("own")})
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_returns_expected_edge_case_rows(
    spark, training_data, odd_cases, name, stage
):
    rows, expected = odd_cases
    docs = with_extra_columns(documents(spark, rows))

    actual = collect_without_clashing_columns(stage(spark, docs, training_data))

    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        expected[name]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, training_data, name, stage, rows
):
    docs = with_extra_columns(documents(spark, rows))

    result_df = stage(spark, docs, training_data)

    if stage is corpus_pipeline.pack_sequences:
        assert result_df.filter("piece = 0").count() == len(rows)
    else:
        assert result_df.dtypes == docs.dtypes
        assert len(collect_without_clashing_columns(result_df)) <= len(rows)
