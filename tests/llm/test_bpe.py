import random
import string

import pytest
import tiktoken
from pyspark.sql.functions import col

from sylvamix.llm.bpe import SPLIT_MARKER, LONG_WORD_BYTES, SPLIT_PATTERN, BytePairCodec
from sylvamix.llm.jobs import BYTE_RANKS_FILE, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_without_clashing_columns,
    with_clashing_columns,
)
from tests.support.expressions import evaluate
from tests.support.plans import physical_plan

TINY_CODEC = BytePairCodec(
    {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"aab": 257}
)
TEXT_FRAGMENTS = [
    *"aeth 0'.-\n\t\r\x00\x1c\x85\xa0 é漢🌲́",
    "  ",
    "'s",
    "'LL",
    "<|endoftext|>",
]
IDEOGRAPHS = [chr(code) for code in range(0x4E00, 0x9FA0)]


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(0)
    codec = BytePairCodec.load(resolve_tokenizer_path(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(300)
    ]
    texts += [
        " " + "a" * 50_001,
        "=" * 777,
        "".join(rng.choices("acgt", k=3000)),
        " " * 5000,
    ]
    lengths = [LONG_WORD_BYTES, LONG_WORD_BYTES + 1, 100_000]
    texts += [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]
    texts += [
        "".join(rng.choices(IDEOGRAPHS, k=10_000)),
        SPLIT_MARKER * 200,
        "\x00" * 300,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    encoded_df = codec.encode(
        with_clashing_columns(documents(spark, rows)), max_shared_words=5000
    )
    actual = collect_without_clashing_columns(
        encoded_df.withColumn("decoded", codec.decode(col("ids")))
    )

    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["ids"] == reference_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@pytest.mark.parametrize("max_shared_words", [0, 100])
def test_equal_rank_merges_apply_leftmost_first(spark, max_shared_words):
    encoded_df = TINY_CODEC.encode(
        documents(spark, [(1, "aaab aab aab")]), max_shared_words
    )

    assert encoded_df.first().ids == [256, 97, 98, 32, 257, 32, 257]


def test_encoding_does_not_shuffle_text_or_copy_lookup_tables(spark):
    docs_df = spark.range(5).select(col("id").cast("string").alias("text"))

    plan_lines = physical_plan(TINY_CODEC.encode(docs_df, 10)).splitlines()

    operators = [
        line.strip(" +-").split()[0]
        for line in plan_lines
        if line.lstrip().startswith("+-")
    ]
    assert operators == ["Project", "Generate", "Project", "Range"]
    assert not any(" AS tables_" in line for line in plan_lines)


def test_decoding_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    decoded = evaluate(spark, TINY_CODEC.decode, [[257, 195], [], None], "array<int>")

    assert decoded == [b"aab\xc3", b"", None]
    with pytest.raises(Exception, match="999 out of bounds"):
        evaluate(spark, TINY_CODEC.decode, [[999]], "array<int>")


def test_empty_input(spark):
    assert TINY_CODEC.encode(documents(spark, []), 10).collect() == []
