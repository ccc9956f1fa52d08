"""All words and misspellings in this module are synthetic test data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, col, explode

from sylvamix.llm import permuterm
from sylvamix.llm.chains import find_chain_ends
from sylvamix.llm.spelling import SpellingVariants, extract_words
from sylvamix.operators import joins
from sylvamix.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support.compare import assert_same_rows


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    prefix_length = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[prefix_length:] == b[prefix_length + 1 :]


def reference_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_variants(occurrences, min_length=5, min_count=3):
    """Yield the expected spelling variants by brute-force comparison of all word pairs."""
    counts = Counter(word for word in occurrences if len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    forms = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    for word, form in forms.items():
        yield word, form, find_root(word), counts[word], len(
            neighbors[word]
        ), counts.get(form)


def make_occurrences_frame(spark, counts):
    counts_df = create_small_dataframe(
        spark, counts.items(), "word string, n int"
    ).coalesce(2)
    return counts_df.select(explode(array_repeat("word", "n")).alias("word"))


def test_resolves_forms_roots_and_ties_in_small_vocabulary(spark):
    counts = {
        "letter": 40,
        "latter": 40,
        "leter": 20,
        "lxtter": 3,
        "leer": 90,
        "létér": 3,
    }
    counts |= {"letér": 6, "leters": 11, "rarely": 2, None: 5}

    assert_same_rows(
        SpellingVariants().group(make_occurrences_frame(spark, counts)),
        [
            ("letter", None, "letter", 40, 3, None),
            ("latter", None, "latter", 40, 2, None),
            ("lxtter", "latter", "latter", 3, 2, 40),
            ("leter", "letter", "letter", 20, 3, 40),
            ("leters", None, "leters", 11, 1, None),
            ("letér", "leter", "letter", 6, 2, 20),
            ("létér", "letér", "letter", 3, 1, 6),
        ],
    )


@pytest.mark.parametrize("max_spelled", [3, permuterm.MAX_SPELLED_PREFIX])
def test_dense_vocabulary_matches_brute_force(spark, monkeypatch, max_spelled):
    monkeypatch.setattr(permuterm, "MAX_SPELLED_PREFIX", max_spelled)
    rng = random.Random(max_spelled)
    words = {"".join(rng.choices("aé$🌲", k=rng.randint(1, 6))) for _ in range(900)}
    counts = {word: rng.choice([1, 2, 3, 4, 8, 16, 40, 100]) for word in sorted(words)}

    variants_df = SpellingVariants(min_length=1, min_count=2).group(
        make_occurrences_frame(spark, counts)
    )

    assert_same_rows(variants_df, reference_variants(Counter(counts).elements(), 1, 2))


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(0).choices("abc", k=60_000))
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 100] * 3
    rows += [
        (1, f"{long_word} " * 6 + f"{long_word[:777]}{long_word[778:]}," * 3),
        (2, "ÉCLAIR éclair×" * 3),
    ]

    variants_df = SpellingVariants().group(
        extract_words(with_clashing_columns(documents(spark, rows)))
    )

    assert_same_rows(
        variants_df,
        reference_variants(w for _, text in rows for w in reference_words(text)),
    )
    assert variants_df.filter(col("form") == long_word).count() == 1


def test_empty_input(spark):
    assert SpellingVariants().group(extract_words(documents(spark, []))).collect() == []


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="min_ratio"):
        SpellingVariants(min_ratio=1)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_chains_resolve_to_terminal_nodes(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    edges = [(node, node + 1) for node in range(11)] + [
        (node, 9) for node in range(100, 200)
    ]

    result_df = find_chain_ends(create_small_dataframe(spark, edges, "a int, b int"))

    expected = [(node, 11, 11 - next_node + 1) for node, next_node in edges]
    assert_same_rows(result_df, expected)
