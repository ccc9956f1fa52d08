import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sylvamix.operators import joins, lemmatizer
from sylvamix.operators.joins import Lookup
from sylvamix.operators.lemmatizer import tag_and_lemmatize
from sylvamix.operators.viterbi import BOUNDARY_TAG, viterbi_decode
from sylvamix.runtime import create_small_dataframe
from tests.support.plans import physical_plan, stored_frames

DICTIONARY = [
    ("the", "the", "DET"),
    ("they", "they", "PRON"),
    ("saw", "see", "VERB"),
    ("saw", "saw", "NOUN"),
    *((noun, noun, "NOUN") for noun in ["dog", "tree", "berry"]),
    *((f"{stem}ies", f"{stem}y", "NOUN") for stem in ["cit", "pon", "stor"]),
    *((f"{verb}ed", verb, "VERB") for verb in ["walk", "paint", "open"]),
    *((f"{verb}d", verb, "VERB") for verb in ["like", "move", "love"]),
]
BACKGROUND_TEXT = (
    "They painted the tree. The dog liked the berry. They walked the dog. " * 5
)


@pytest.fixture(scope="module")
def tagged(spark):
    text = "They saw the saw. They jumped. They chased the berries. They chase Rex 3 times."
    documents = create_small_dataframe(
        spark, [(1, text), (2, BACKGROUND_TEXT), (3, "")], "id int, text string"
    )
    dictionary = create_small_dataframe(
        spark, DICTIONARY, "form string, lemma string, tag string"
    )
    return (
        tag_and_lemmatize(documents, "id", dictionary)
        .filter("id = 1")
        .orderBy("pos")
        .collect()
    )


def get_token_analyses(tagged, token):
    return [(row.lemma, row.tag, row.basis) for row in tagged if row.token == token]


def test_context_disambiguates_dictionary_entries(tagged):
    assert get_token_analyses(tagged, "saw") == [
        ("see", "VERB", "dictionary"),
        ("saw", "NOUN", "dictionary"),
    ]


def test_out_of_vocabulary_forms_use_lemma_attested_in_corpus(tagged):
    assert get_token_analyses(tagged, "berries") == [("berry", "NOUN", "ending")]
    assert get_token_analyses(tagged, "chased") == [("chase", "VERB", "ending")]


def test_proper_nouns_and_numbers_are_unchanged(tagged):
    assert get_token_analyses(tagged, "Rex") == [("Rex", "NAME", "token")]
    assert get_token_analyses(tagged, "3") == [("3", "NUM", "token")]
    assert set(get_token_analyses(tagged, "They")) == {("they", "PRON", "dictionary")}


def test_untagged_dictionary_falls_back_to_inflection_classes(spark):
    documents = create_small_dataframe(
        spark, [(1, "They jumped")], "id int, text string"
    )
    untagged = [(form, lemma, None) for form, lemma, _ in DICTIONARY]
    dictionary = create_small_dataframe(
        spark, untagged, "form string, lemma string, tag string"
    )

    rows = tag_and_lemmatize(documents, "id", dictionary).orderBy("pos").collect()

    assert rows[0].tag == "BASE" and rows[1].tag in ("-ed", "-d")


def test_token_positions_are_consecutive_across_sentences(tagged):
    assert [row.pos for row in tagged] == list(range(15))
    assert [row.sentence_no for row in tagged] == [0] * 4 + [1] * 2 + [2] * 4 + [3] * 5


def test_tokens_are_joined_to_candidate_analyses_once(spark, monkeypatch):
    join_keys, original_attach = [], Lookup.attach

    def spy_attach(lookup, df, how="inner"):
        join_keys.append(lookup.key)
        return original_attach(lookup, df, how)

    monkeypatch.setattr(Lookup, "attach", spy_attach)
    documents = create_small_dataframe(
        spark, [(1, "They saw the saw " * 5000)], "id int, text string"
    )
    dictionary = create_small_dataframe(
        spark, DICTIONARY, "form string, lemma string, tag string"
    )

    tokens_df = tag_and_lemmatize(documents, "id", dictionary)

    assert join_keys.count("token") == 1 and len(tokens_df.collect()) == 20_000
    assert not re.search("Join|Sort|Exchange", physical_plan(tokens_df))


def test_candidate_analyses_are_looked_up_per_distinct_token(
    spark, tagged, monkeypatch
):
    row_counts_by_key = {}
    original_attach = Lookup.attach

    def spy_attach(lookup, df, how="inner"):
        row_counts_by_key[lookup.key] = df.count()
        return original_attach(lookup, df, how)

    monkeypatch.setattr(Lookup, "attach", spy_attach)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    rows = [
        (1, "They saw the saw."),
        (2, BACKGROUND_TEXT * 100),
        (3, None),
        (None, "The dog"),
    ]
    documents = create_small_dataframe(spark, rows, "id int, text string")
    dictionary = create_small_dataframe(
        spark, DICTIONARY, "form string, lemma string, tag string"
    )

    tokens_df = tag_and_lemmatize(documents, "id", dictionary)

    assert row_counts_by_key["token"] < 20 and tokens_df.count() == 6506
    assert tokens_df.filter("id = 1").orderBy("pos").collect() == tagged[:4]


def test_candidate_analyses_are_not_materialized_per_occurrence(
    spark, tagged, monkeypatch
):
    monkeypatch.setattr(lemmatizer, "TOKENS_PER_BLOCK", 1000)
    rows = [
        (1, "They saw the saw."),
        *((doc_id, BACKGROUND_TEXT * 10) for doc_id in range(2, 12)),
    ]
    documents = create_small_dataframe(spark, rows, "id int, text string")
    dictionary = create_small_dataframe(
        spark, DICTIONARY, "form string, lemma string, tag string"
    )

    with stored_frames(spark) as materialized_dfs:
        tokens_df = tag_and_lemmatize(documents, "id", dictionary)

    candidate_dfs = [
        df for df in materialized_dfs if "evidence" in df.schema.simpleString()
    ]
    assert max(df.count() for df in candidate_dfs) < 100
    assert (tokens_df.count(), tokens_df.rdd.getNumPartitions()) == (6504, 7)
    assert tokens_df.filter("id = 1").orderBy("pos").collect() == tagged[:4]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=6), max_size=4), st.integers(0, 99)
)
def test_viterbi_path_matches_brute_force(sentences, seed):
    rng = np.random.default_rng(seed)
    sizes = [n for sentence in sentences for n in sentence]
    tags = rng.integers(1, 5, sum(sizes))
    scores = rng.normal(size=sum(sizes))
    transitions = rng.normal(size=(5, 5))
    token_offsets = np.cumsum([0, *sizes])
    sentence_offsets = np.cumsum([0, *map(len, sentences)])

    def score_path(candidates):
        path = [BOUNDARY_TAG, *tags[list(candidates)], BOUNDARY_TAG]
        return scores[list(candidates)].sum() + transitions[path[:-1], path[1:]].sum()

    decoded = token_offsets[:-1] + viterbi_decode(
        tags, scores, token_offsets, sentence_offsets, transitions
    )

    for start, stop in pairwise(sentence_offsets):
        all_paths = product(
            *(range(*token_offsets[i : i + 2]) for i in range(start, stop))
        )
        assert tuple(decoded[start:stop]) == max(all_paths, key=score_path)
