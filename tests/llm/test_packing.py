import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sylvamix.llm.jobs import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from sylvamix.llm.packing import assemble_sequences, pack, plan_bins
from sylvamix.llm.token_pieces import tokenize_into_pieces
from sylvamix.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_without_clashing_columns,
    with_clashing_columns,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
TEXT_FRAGMENTS = [*"aB Σ1'.~\n\t\x0b\x1c\x85\xa0é́漢🌲", "'s", "<|endoftext|>"]


def reference_bin_sizes(lengths, capacity):
    large = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large:
        bins.append([large.pop()])
        if candidates := [
            length for length in large if length + bins[-1][0] <= capacity
        ]:
            large.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if open_bins := [
            contents for contents in bins if sum(contents) + length <= capacity
        ]:
            max(open_bins, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(map(sum, bins))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_bin_plan_matches_sequential_packing(lengths):
    plan = plan_bins(Counter(lengths), 30)

    bin_sizes = [30 - group.room for group in plan for _ in range(group.count)]
    packed = [
        n
        for group in plan
        for n, per_bin in group.contents
        for _ in range(per_bin * group.count)
    ]
    assert sorted(bin_sizes) == reference_bin_sizes(lengths, 30) and sorted(
        packed
    ) == sorted(lengths)


def test_all_pieces_are_packed_contiguously(spark):
    rng = random.Random(0)
    rows = [(i, 0, 7 if i % 3 == 0 else rng.randint(1, 64)) for i in range(1200)]
    rows += [(5, 0, 20)] * 3 + [(None, None, 64)]

    packed_rows = collect_without_clashing_columns(
        pack(
            with_clashing_columns(create_small_dataframe(spark, rows, PIECE_SCHEMA)), 64
        )
    )

    bin_sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == bin_sizes[row["sequence_id"]]
        bin_sizes[row["sequence_id"]] += row["length"]
    assert Counter(tuple(row.values())[:3] for row in packed_rows) == Counter(rows)
    assert sorted(bin_sizes) == list(range(len(bin_sizes)))
    assert sorted(bin_sizes.values()) == reference_bin_sizes(
        [row[2] for row in rows], 64
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(300)] + [
        "a " * 99,
        "a " * 100,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        100,
        end_id=0,
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for index, piece_ids in enumerate(np.split(ids, range(100, len(ids), 100))):
            expected[
                doc_id, index, 100 * index, len(piece_ids), piece_ids.tobytes()
            ] += 1
    assert Counter(map(tuple, pieces_df.collect())) == expected


def test_sequences_concatenate_pieces_in_order(spark):
    docs = documents(spark, [(i, prose(i, 1 + i)) for i in range(40)])
    packed_df = pack(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 50, end_id=0
        ),
        50,
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(create_small_dataframe(spark, [(1, 0, length)], PIECE_SCHEMA), 10)


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 10, end_id=0
    )

    assert pack(pieces_df, 10).collect() == []
