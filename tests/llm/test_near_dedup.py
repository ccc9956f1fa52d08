import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sylvamix.llm import components, meetings, near_dedup
from sylvamix.llm.alignment import (
    find_similar_pairs,
    hash_ngram_occurrences,
    within_distance,
)
from sylvamix.llm.components import connected_components
from sylvamix.llm.crowds import compute_text_signatures
from sylvamix.llm.near_dedup import NearDuplicateDetector
from sylvamix.llm.order_minhash import OrderMinHash
from sylvamix.runtime import materialize_with_count, create_small_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    prose,
    replaced,
    collect_without_clashing_columns,
    with_clashing_columns,
)
from tests.support.plans import count_join_output_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def reference_class_ids(texts):
    words = [text.lower().replace(".", " ").split() for text in texts]
    class_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_distance = max(len(words[a]), len(words[b])) // 5
        if (
            class_ids[a] != class_ids[b]
            and edit_distance(words[a], words[b]) <= max_distance
        ):
            merged = class_ids[a], class_ids[b]
            class_ids = [
                min(merged) if class_id in merged else class_id
                for class_id in class_ids
            ]
    return class_ids


def compute_class_ids(spark, texts):
    marked_df = NearDuplicateDetector().mark(documents(spark, enumerate(texts)))
    return [row.class_id for row in sorted(marked_df.collect())]


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_banded_alignment_is_exact_at_distance_threshold(rng):
    def make_pair():
        a = rng.choices(range(rng.choice([2, 50])), k=rng.randrange(90))
        start = rng.randrange(40)
        b = [
            word if rng.random() < 0.9 else 99
            for word in a[start:] + a[: rng.randrange(40)]
        ]
        return sorted((np.array(a, np.uint32), np.array(b, np.uint32)), key=len)

    pairs = [make_pair() for _ in range(12)]
    distances = np.array([edit_distance(a.tolist(), b.tolist()) for a, b in pairs])

    assert within_distance(pairs, distances.tolist()).all()
    assert not within_distance(pairs, (distances - 1).tolist()).any()


@pytest.mark.parametrize("n_distinct", [2, 4, 50])
def test_pruning_bounds_have_no_false_negatives(n_distinct):
    rng = random.Random(n_distinct)
    base = rng.choices(range(n_distinct), k=30)
    texts = [
        [
            word if rng.random() < 0.9 else rng.randrange(n_distinct)
            for word in base[start:]
        ]
        for start in [*rng.choices(range(9), k=40), 28, 28, 29, 29]
    ]
    encoded = pa.array([np.array(text, np.uint32).tobytes() for text in texts])

    actual = find_similar_pairs(
        encoded, encoded, np.ones((len(texts), len(texts)), bool), 0.8
    )

    assert actual.tolist() == [
        [row, column]
        for row, a in enumerate(texts)
        for column, b in enumerate(texts)
        if edit_distance(a, b) <= max(len(a), len(b)) // 5
    ]


def test_sketches_are_sensitive_to_order_and_repetition(spark):
    first, second = prose(1, 400), prose(2, 400)
    texts = [f"{first} {second}", f"{first.upper()}\n{second}", f"{second} {first}"]
    texts += ["a b c d e " * 10, "a b c d e " * 200]
    sketch = OrderMinHash(n_sketches=400).sketch(col("text"))["buckets"]

    buckets = np.array(documents(spark, enumerate(texts)).select(sketch).collect())

    assert np.mean(buckets[0] == buckets[1]) == 1
    assert np.mean(buckets[0] == buckets[2]) == pytest.approx(0.5, abs=0.1)
    assert np.mean(buckets[3] == buckets[4]) < 0.05


@pytest.mark.parametrize("links_per_task", [40, components.LINKS_PER_TASK])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(900, leaf) for leaf in range(100, 400)]

    actual = connected_components(
        create_small_dataframe(spark, edges, "high bigint, low bigint")
    ).collect()

    expected_star = [(node, 100) for node in [*range(101, 400), 900]]
    assert sorted(actual) == [(node, 0) for node in range(1, 40)] + expected_star


def test_class_ids_match_brute_force_alignment(spark):
    texts = [prose(seed, 80) for seed in range(25)]
    texts += [
        apply_random_edits(texts[seed % 8], 1 + seed % 3, seed) for seed in range(20)
    ]
    for seed in range(10):
        texts.append(apply_random_edits(texts[-1], 3, 100 + seed))
    texts += [texts[9], f"{texts[10]} {texts[11]}", f"{texts[11]} {texts[10]}"]
    random.Random(0).shuffle(texts)

    assert compute_class_ids(spark, texts) == reference_class_ids(texts)


def test_finds_duplicates_when_bucket_leader_has_no_match(spark, monkeypatch):
    monkeypatch.setattr(meetings, "TEXTS_PER_TILE", 10)
    passage = prose(0, 60)
    texts = [f"{passage} {prose(seed, 25, 'bb')}" for seed in range(1, 40)]
    texts += [passage, f"{passage} End."]

    assert (
        compute_class_ids(spark, texts)
        == reference_class_ids(texts)
        == [*range(40), 39]
    )


def test_finds_non_leader_duplicates_that_share_few_buckets(spark, monkeypatch):
    monkeypatch.setattr(meetings, "TEXTS_PER_TILE", 10)
    passages = [prose(seed, 60) for seed in range(10)]
    texts = [f"{passages[seed % 10]} {prose(seed, 25, 'bb')}" for seed in range(390)]
    texts += passages + [
        replaced(passage, 6, seed) for seed, passage in enumerate(passages)
    ]
    docs = documents(spark, enumerate(texts))
    minhash = OrderMinHash(n_sketches=32)

    marked_rows = sorted(NearDuplicateDetector(hashing=minhash).mark(docs).collect())

    sketch_rows = sorted(
        docs.select("doc_id", minhash.sketch(col("text"))["buckets"]).collect()
    )
    buckets = np.array([row[1] for row in sketch_rows])
    n_shared = (buckets[390:400] == buckets[400:]).sum(1)
    assert np.count_nonzero((n_shared > 0) & (n_shared < 8)) >= 5
    expected_ids = [390 + i if n else 400 + i for i, n in enumerate(n_shared)]
    assert [row.class_id for row in marked_rows[400:]] == expected_ids
    assert [row.class_id for row in marked_rows[:400]] == list(range(400))


def test_recall_with_scattered_edits_up_to_threshold(spark):
    originals = [prose(seed, 200) for seed in range(900)]
    n_edits = [20] * 300 + [30] * 300 + [40] * 300
    copies = [replaced(originals[seed], n_edits[seed], seed) for seed in range(900)]

    class_ids = np.array(compute_class_ids(spark, originals + copies))

    assert class_ids[:900].tolist() == list(range(900))
    recalls = (class_ids[900:] == class_ids[:900]).reshape(3, 300).mean(1)
    assert (recalls >= [1, 0.99, 0.97]).all(), recalls


def test_recall_for_short_texts_at_threshold(spark):
    sizes = [5, 10, 15, 20, 30, 40]
    originals = [prose(seed, sizes[seed // 100]) for seed in range(600)]
    copies = [
        replaced(text, sizes[seed // 100] // 5, seed)
        for seed, text in enumerate(originals)
    ]

    class_ids = np.array(compute_class_ids(spark, originals + copies))

    assert class_ids[:600].tolist() == list(range(600))
    recalls = (class_ids[600:] == class_ids[:600]).reshape(6, 100).mean(1)
    assert recalls.min() >= 0.9, recalls


def test_large_cluster_needs_few_alignments_and_boilerplate_does_not_match(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = NearDuplicateDetector._confirmed

    def confirmed_spy(self, pairs, words):
        pair_counts.append(pairs.count())
        return original_confirmed(self, pairs, words)

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", confirmed_spy)
    texts = [apply_random_edits(prose(0, 150), 3, seed) for seed in range(1000)]
    texts += [f"{prose(1, 60)} {prose(seed, 100)}" for seed in range(1000, 2000)]

    assert compute_class_ids(spark, texts) == [0] * 1000 + list(range(1000, 2000))
    assert sum(pair_counts) < 5 * len(texts)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 300),
    st.floats(0, 0.7),
    st.sampled_from([3, 10**6]),
    st.integers(0, 10**6),
)
def test_near_duplicates_share_signature_if_either_is_bounded(
    n_words, boilerplate_ratio, n_distinct, seed
):
    rng = random.Random(seed)
    longer = rng.choices(range(n_distinct), k=n_words)
    shorter = list(longer)
    # Space the edits apart and outside the boilerplate so they change the most bigrams.
    for i in range(n_words - 2, -1, -2)[: n_words // 5]:
        shorter[i : i + 1] = [10**7 + i] * (rng.random() < seed % 3 / 2)
    texts = [np.array(words, np.uint32) for words in (longer, shorter)]
    boilerplate = np.sort(
        hash_ngram_occurrences(texts[0][: int(n_words * boilerplate_ratio)], 2)
    )

    (sigs, is_bounded), (other_sigs, other_is_bounded) = (
        compute_text_signatures(x, boilerplate, 0.8) for x in texts
    )

    assert np.isin(sigs, other_sigs).any() or not (is_bounded or other_is_bounded)
    assert is_bounded or boilerplate_ratio > 0.4 or n_words < 20


def test_shared_boilerplate_needs_few_tile_assignments_and_preserves_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(meetings, "MAX_PLAIN_CROWD", 100)
    monkeypatch.setattr(meetings, "TEXTS_PER_TILE", 20)
    monkeypatch.setattr(near_dedup, "LEADERS_TRIED_FIRST", 0)
    n_assignments = []
    boilerplate = prose(0, 60)
    rng = random.Random(0)

    def assignment_spy(*args):
        assignments_df, n_rows = materialize_with_count(meetings.seats(*args))
        n_assignments.append(n_rows)
        return assignments_df

    def make_text(n_extra_words):
        return " ".join(
            [boilerplate, *(f"w{rng.randrange(5000)}" for _ in range(n_extra_words))]
        )

    monkeypatch.setattr(near_dedup, "seats", assignment_spy)
    originals = [
        make_text(n_extra_words) for n_extra_words in (25, 45, 55, 65, 100, 300)
    ]
    duplicates = originals + [
        apply_random_edits(text, 10, seed) for seed, text in enumerate(originals)
    ]
    expected = reference_class_ids(duplicates)
    for size in (1000, 4000):
        class_ids = compute_class_ids(
            spark, duplicates + [make_text(100) for _ in range(size)]
        )
        assert (
            class_ids == [*expected, *range(12, 12 + size)]
            and expected == [*range(6)] * 2
        )

    # An all-pairs comparison would need 50,000 and 800,000 tile assignments, respectively.
    assert (
        n_assignments[0] < 2000 and n_assignments[1] < 2 * n_assignments[0]
    ), n_assignments


def test_large_cluster_joins_candidates_per_block(spark):
    texts_df = spark.range(2001).selectExpr(
        "id", "50 n_words", "id div 2000 class_id", "id div 200 strip", "array(7) keys"
    )

    candidates_df = meetings._find_candidate_blocks(texts_df, 0.8).selectExpr(
        "id", "sort_array(partners)"
    )

    assert count_join_output_rows(candidates_df) == 11
    assert dict(candidates_df.collect()) == {
        **dict.fromkeys(range(2000), [10]),
        2000: [*range(10)],
    }


def test_scripts_without_spaces_are_compared_by_character(spark):
    rng = random.Random(0)
    ideographs = [chr(code) for code in range(0x4E00, 0x5A00)]
    originals = ["".join(rng.choices(ideographs, k=300)) for _ in range(50)]
    copies = [
        "".join(x if rng.random() < 0.9 else "字" for x in text) for text in originals
    ]

    assert compute_class_ids(spark, originals + copies) == [*range(50)] * 2


def test_edge_case_rows_deduplicate_to_one_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (950, apply_random_edits(LONG_TEXT, 30, 0)),
        (None, "the SMALLEST id that there is"),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    marked_rows = collect_without_clashing_columns(NearDuplicateDetector().mark(docs))
    deduped_rows = collect_without_clashing_columns(NearDuplicateDetector().drop(docs))

    assert (
        len(marked_rows) == len(rows)
        and len({row["class_id"] for row in marked_rows}) == len(deduped_rows) == 7
    )
    assert {row["doc_id"] for row in deduped_rows} == {
        901,
        903,
        904,
        905,
        906,
        None,
        -(2**63),
    }


def test_empty_input(spark):
    assert NearDuplicateDetector().drop(documents(spark, [])).collect() == []
