"""Test jobs end to end, against equivalent SQL or by accuracy on held-out rows."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sylvamix import cli
from sylvamix.llm import jobs
from sylvamix.llm.__main__ import main
from sylvamix.llm.sharding import assign_shards
from sylvamix.statements import equivalent_sql
from tests.support.compare import assert_same_rows
from tests.support.plans import get_shuffle_columns
from tests.support.tables import Database, read_input, override_input_rows

OUTPUT_SCHEMAS = {
    jobs.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    jobs.document_near_copies: "doc_id bigint, class_id bigint, kept boolean",
    jobs.document_byte_pair_tokens: "doc_id bigint, n_tokens bigint, ids_sha256 string, "
    "decoded_sha256 string",
    jobs.document_licenses: "doc_id bigint, licenses array<string>, suspected array<string>",
    jobs.document_sequences: "doc_id bigint, piece int, start bigint, length bigint, "
    "ids_crc32 bigint, sequence_id bigint, offset bigint",
    jobs.document_token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
}


def read_column_by_doc_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column] for row in read_input(data_dir, table).to_pylist()
    }


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_copies,
        jobs.document_repeated_lines,
        jobs.embedding_neighbors,
        jobs.spelling_variants,
        jobs.phrase_collocations,
    ],
)
def test_job_matches_equivalent_sql(spark, training_data, job):
    database = Database(training_data, ["documents", "embeddings"])

    assert_same_rows(job(spark, training_data), database.table(equivalent_sql(job)))


@pytest.mark.parametrize("job", OUTPUT_SCHEMAS)
def test_job_output_matches_schema_and_covers_every_document(spark, training_data, job):
    result_df = job(spark, training_data)

    assert ", ".join(map(" ".join, result_df.dtypes)) == OUTPUT_SCHEMAS[job]
    expected_ids = read_input(training_data, "documents")["doc_id"].to_pylist()
    assert {row.doc_id for row in result_df.collect()} == set(expected_ids)


def test_shard_rows_include_text_size_and_checksum(spark, training_data):
    texts = {
        i: (x or "").encode()
        for i, x in read_column_by_doc_id(training_data, "documents", "text").items()
    }

    result_df = jobs.document_shards(spark, training_data).drop("shard", "slot")

    expected = [
        (i, len(raw) + 1, zlib.crc32(raw), "bytes", None) for i, raw in texts.items()
    ]
    assert_same_rows(result_df, expected)


def test_shard_job_matches_assign_shards_without_shuffling_text(spark, training_data):
    expected_df = assign_shards(jobs.read_corpus(spark, training_data, "documents"), 8)

    result_df = jobs.document_shards(spark, training_data)

    assert "text" not in set().union(*get_shuffle_columns(result_df))
    assignment_columns = ["doc_id", "shard", "slot"]
    assert_same_rows(
        result_df.select(assignment_columns),
        expected_df.select(assignment_columns).toArrow(),
    )


def test_token_files_match_reference_tokenizer_on_full_texts(spark, training_data):
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)
    )
    expected, start = [], 0
    for doc_id, text in sorted(
        read_column_by_doc_id(training_data, "documents", "text").items()
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    assert_same_rows(jobs.document_token_files(spark, training_data), expected)


def test_token_digests_match_known_values(spark, training_data, tmp_path):
    rows = [
        (doc_id, "hello world" * (doc_id % 2), None, None, None)
        for doc_id in range(2000)
    ]
    data = override_input_rows(training_data, "documents", rows, tmp_path)

    result_df = jobs.document_byte_pair_tokens(spark, data).drop("doc_id").distinct()

    cases = [(0, b"", b""), (2, b"31373 995", b"hello world")]
    assert_same_rows(
        result_df,
        [(n, *(sha256(x).hexdigest() for x in payloads)) for n, *payloads in cases],
    )


def test_quality_prediction_does_not_leak_held_out_labels(
    spark, training_data, tmp_path
):
    labels = read_column_by_doc_id(training_data, "labels", "quality")
    flipped_labels = [
        (i, label if assign_fold(i, 5) else 1 - label, 0) for i, label in labels.items()
    ]

    rows = jobs.document_quality(spark, training_data).collect()
    flipped_result_df = jobs.document_quality(
        spark, override_input_rows(training_data, "labels", flipped_labels, tmp_path)
    )

    assert_same_rows(flipped_result_df, rows)
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_job_runs_from_cli(spark, training_data, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    main(
        ["document_shards", "--data", training_data, "--n-shards", "3", "--result", out]
    )

    assert set(pq.read_table(out)["shard"].to_pylist()) == {0, 1, 2}


def test_predicts_language_of_held_out_documents(spark, training_data):
    labels = read_column_by_doc_id(training_data, "documents", "lang")

    rows = jobs.document_languages(spark, training_data).collect()

    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
