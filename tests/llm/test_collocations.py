"""Test collocation mining. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from sylvamix.llm import phrase_pieces
from sylvamix.llm.collocations import CollocationFinder
from sylvamix.llm.de_bruijn import PHRASE_SCHEMA, PhraseGraph
from sylvamix.llm.phrase_pieces import CELL_BITS, Pieces, Sieve
from sylvamix.operators import joins
from sylvamix.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support.compare import assert_same_rows

TEXT_SCHEMA = "lang string, text string"


def reference_phrase_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for size in range(1, max_words + 1):
                phrases = (
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                )
                counts["und" if lang is None else lang].update(phrases)
    return counts


def reference_top_phrases(rows, miner, n_best):
    """Rank phrases by brute force, checking every longer candidate and every split point."""
    for lang, freq in reference_phrase_counts(rows, miner.max_words).items():
        n = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            f" {' '.join(w)} ": w
            for w in freq
            if len(w) > 1 and freq[w] >= miner.min_count
        }
        scored = []
        for phrase, words in candidates.items():
            superphrase_counts = [
                freq[w]
                for other, w in candidates.items()
                if phrase in other and w != words
            ]
            if (
                100 * max(superphrase_counts, default=0)
                < miner.absorbing_percent * freq[words]
            ):
                splits = [
                    (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
                ]
                splits = [
                    (*split, n, 1000 * freq[words] * n // (split[0] * split[1]))
                    for split in splits
                ]
                scored.append(
                    (
                        phrase[1:-1],
                        freq[words],
                        *min(splits, key=lambda split: split[-1]),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:n_best], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fragments = [*"abcÉ🌲", "～", "A", "x\xa0y", "\x00", ".", "\v", "\t"]
    fragments += ["in so far as it goes on", "b b b"]

    def generate_text():
        words = rng.choices(
            [*fragments, *(f"rare{rng.random()}" for _ in range(3))], k=40
        )
        return " ".join(words[: rng.randrange(41)])

    return [
        (rng.choice(["aa", "aa", "b b", "", None, "und"]), generate_text())
        for _ in range(500)
    ]


@pytest.mark.parametrize(
    ("miner", "n_best", "broadcast_bytes"),
    [
        (CollocationFinder(min_count=6), 2000, joins.BROADCAST_BYTES),
        (
            CollocationFinder(
                max_words=3, min_count=4, absorbing_percent=40, cell_bits=4
            ),
            30,
            0,
        ),
        (
            CollocationFinder(max_words=2, min_count=9, cell_bits=12),
            2000,
            joins.BROADCAST_BYTES,
        ),
    ],
)
def test_top_phrases_match_brute_force(
    spark, rows, monkeypatch, miner, n_best, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)

    result_df = miner.best(
        create_small_dataframe(spark, rows, TEXT_SCHEMA).repartition(3), n_best
    )

    assert_same_rows(result_df, reference_top_phrases(rows, miner, n_best))


@pytest.mark.parametrize("hot_count", [30, phrase_pieces.HOT_COUNT])
def test_graph_counts_every_frequent_phrase(spark, rows, monkeypatch, hot_count):
    monkeypatch.setattr(phrase_pieces, "HOT_COUNT", hot_count)

    result_df = (
        CollocationFinder(min_count=2)
        .graph(create_small_dataframe(spark, rows, TEXT_SCHEMA))
        .phrases()
    )

    counts = reference_phrase_counts(rows, 5).items()
    expected = [
        (lang, " ".join(w), n)
        for lang, freq in counts
        for w, n in freq.items()
        if n >= 2
    ]
    assert_same_rows(result_df.select("lang", "phrase", "weight"), expected)


def test_unary_paths_stop_at_branches_and_segment_ends(spark):
    texts = [
        "a b c d e f g h i",
        "x y z w",
        "x y z v",
        "p q r s t",
        "p q r s",
        "o o o o",
    ] * 2

    graph = CollocationFinder(3, min_count=2).graph(documents(spark, enumerate(texts)))

    paths = {" ".join(row.words): row.weight for row in graph.paths.collect()}
    split_at_branch = {"x y z": 4, "y z w": 2, "y z v": 2}
    split_at_end = {"p q r s": 4, "r s t": 2}
    assert paths == {texts[0]: 2, **split_at_branch, **split_at_end, "o o o": 4}


def test_frequency_filter_splits_at_rare_unigrams_and_bigrams(spark):
    freq_filter = Sieve.of(
        create_small_dataframe(
            spark, [("aa", "a b c. " * 3 + "c a once")], TEXT_SCHEMA
        ),
        3,
        CELL_BITS,
    )

    positions, n_remaining, _ = freq_filter.sift(
        Pieces.of("aa", pa.array(["a b c a b once c", "a, b"]))
    )

    assert dict(zip(positions, n_remaining)) == {
        0: 3,
        1: 2,
        2: 1,
        3: 2,
        4: 1,
        6: 1,
        7: 1,
        8: 1,
    }
    assert not len(freq_filter.sift(Pieces.of("bb", pa.array(["a b c"])))[0])


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**12 + 1
    left_count = 3 * 10**12 + 3
    right_count = 10**13 + 7
    n = 3 * 10**14 + 209
    nodes = [
        ("aa", 1, "x", left_count),
        ("aa", 1, "y", right_count),
        ("aa", 2, "x y", phrase_count),
    ]
    graph = PhraseGraph(
        order=3,
        paths=create_small_dataframe(
            spark, [], "lang string, weight bigint, words array<string>"
        ),
        nodes=create_small_dataframe(spark, nodes, PHRASE_SCHEMA),
        totals=create_small_dataframe(spark, [("aa", n)], "lang string, n bigint"),
    )

    assert (
        CollocationFinder().score(graph).first().score
        == 1000 * phrase_count * n // (left_count * right_count)
        == 9_999
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS[5:] * 20, (1, "again " * 200_000)]
    miner = CollocationFinder(min_count=20)

    result_df = miner.best(with_clashing_columns(documents(spark, rows)), 100)

    assert_same_rows(
        result_df, reference_top_phrases([(None, text) for _, text in rows], miner, 100)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " . ")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        CollocationFinder(min_count=1).best(documents(spark, rows), 10).collect() == []
    )
