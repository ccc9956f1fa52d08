"""All texts in this module are synthetic test data."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from sylvamix.llm import token_ids
from sylvamix.llm.jobs import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from sylvamix.llm.sequence_files import SequenceDataset
from sylvamix.llm.token_files import read_token_documents, write_token_files
from sylvamix.llm.token_ids import TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_clashing_columns

SEQUENCE_LENGTH = 16
TEXT_FRAGMENTS = [*"aB Σİ1'.,)~ \n\t\r\x01\x0b\x1c\x85\xa0\u2003\u3000éÿßÖ×\u0301漢🌲"]
TEXT_FRAGMENTS += ["'s", "<|endoftext|>", "<|ENDOFTEXT|>"]


def load(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(tokenizer, text, end_id=0):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def unpacked(raw):
    return np.frombuffer(raw, "<u4").tolist()


def write(spark, rows, output_dir, end_id=0):
    docs = with_clashing_columns(documents(spark, rows))
    return write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        SEQUENCE_LENGTH,
        end_id,
        40,
    )


@pytest.fixture(
    scope="module", params=[BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE, "prefixing"]
)
def tokenizer_and_encoder(request):
    tokenizer = load(
        BYTE_TOKENIZER_FILE if request.param == "prefixing" else request.param
    )
    if request.param == "prefixing":
        tokenizer.normalizer = normalizers.Prepend("start")
    return tokenizer, TextEncoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write token files and return their directory and the expected token IDs for each row."""
    rows = [
        *EDGE_CASE_ROWS,
        *((seed - 50, prose(seed, seed * 7)) for seed in range(200)),
        (7, "Twice."),
    ]
    random.Random(0).shuffle(rows)
    corpus_dir = str(tmp_path_factory.mktemp("token files") / "corpus")
    write(spark, rows, corpus_dir)
    tokenizer = load(BYTE_TOKENIZER_FILE)
    return corpus_dir, [
        (doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_tokenization(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder

    actual = encoder.encode(pa.array(["skipped", *texts])[1:], 0).to_pylist()

    assert list(map(unpacked, actual)) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_word_encodings_are_cached_up_to_size_limit(monkeypatch):
    encoder = TextEncoder(load(BYTE_TOKENIZER_FILE).to_str())
    cache_misses = []
    original_encode = encoder._together
    texts = pa.array([" kato mi kato, mi,"])

    def encode_spy(words, tokenizer):
        cache_misses.extend(words.to_pylist())
        return original_encode(words, tokenizer)

    monkeypatch.setattr(encoder, "_together", encode_spy)
    first_result = encoder.encode(texts, 0)

    assert encoder.encode(texts, 0) == first_result and sorted(cache_misses) == [
        " kato",
        " mi",
        ",",
    ]
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_BYTES", 0)
    assert encoder.encode(texts, 0) == first_result and len(cache_misses) == 6


def test_documents_round_trip_in_doc_id_order(spark, corpus):
    corpus_dir, expected = corpus

    rows = sorted(
        read_token_documents(spark, corpus_dir).collect(), key=lambda row: row.start
    )

    actual = [(row.doc_id, unpacked(row.ids)) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]
    assert [row.n_tokens for row in rows] == [len(ids) for _, ids in actual]


def test_sequences_and_masks_support_zero_copy_random_access(spark, corpus):
    corpus_dir, _ = corpus
    rows = read_token_documents(spark, corpus_dir).orderBy("start").collect()
    dataset = SequenceDataset(corpus_dir)
    allocated_before = pa.total_allocated_bytes()

    sequences = [dataset[i] for i in range(len(dataset))]

    assert pa.total_allocated_bytes() <= allocated_before
    assert {
        len(seq[name]) for seq in sequences for name in seq if name != "doc_ids"
    } == {SEQUENCE_LENGTH}
    columns = {
        name: pa.concat_arrays([seq[name] for seq in sequences])
        for name in sequences[0]
    }
    ids, is_start = (
        columns[x].filter(columns["attention_mask"])
        for x in ("input_ids", "start_mask")
    )
    assert ids.to_pylist() == [token for row in rows for token in unpacked(row.ids)]
    assert np.flatnonzero(is_start).tolist() == [row.start for row in rows]
    assert columns["doc_ids"].to_pylist() == [row.doc_id for row in rows]
    assert dataset[-1] == sequences[-1]
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_files_are_arrow_streams_of_fixed_size_lists(corpus):
    files = sorted(Path(corpus[0]).glob("*.arrow"))

    table = pa.ipc.open_stream(files[0].read_bytes()[8:]).read_all()

    assert len(files) > 5 and table == pa.ipc.open_file(files[0]).read_all()
    assert table["input_ids"].type == pa.list_(pa.uint16(), SEQUENCE_LENGTH)


def test_ignores_orphan_files_and_rejects_overwrite(spark, out):
    write(spark, [(1, "hello")], out, end_id=70_000)
    Path(out, "part-000000-of-a-lost-task.arrow").write_bytes(b"ARROW1")

    assert [
        unpacked(row.ids) for row in read_token_documents(spark, out).collect()
    ] == [[31373, 70_000]]
    with pytest.raises(FileExistsError):
        write(spark, [(2, "world")], out)


def test_empty_input(spark, out):
    assert (
        write(spark, [], out).collect()
        == read_token_documents(spark, out).collect()
        == []
    )
    assert len(SequenceDataset(out)) == 0
