import math

import pytest
from pyspark.sql import functions as F

from sylvamix.operators.terms import Lexicon, bags_of_words, term_counts
from sylvamix.operators.weighting import Corpus
from sylvamix.runtime import create_small_dataframe, shrink_and_repartition
from tests.support.compare import assert_same_rows
from tests.support.plans import physical_plan


def documents(spark, *texts):
    return create_small_dataframe(spark, enumerate(texts), "id int, text string")


@pytest.fixture(scope="module")
def lexicon(spark):
    forms = [("mice", "mouse"), ("mouse", "rodent"), ("was", "be"), ("These", "this")]
    stop_words = create_small_dataframe(
        spark, zip(["the", "this", "this", None, " cat"]), "word string"
    )
    return Lexicon.of(
        create_small_dataframe(spark, forms, "form string, lemma string"), stop_words
    )


def test_lemmatizes_once_and_removes_stop_words_before_lowercasing(spark, lexicon):
    documents_df = documents(spark, "The the mice Mice was These cat abc1 of Größe")

    counts_df = term_counts(bags_of_words(documents_df, lexicon)).select("term", "n")

    assert dict(counts_df.collect()) == dict.fromkeys(
        ["the", "mouse", "mice", "cat", "größe"], 1
    )


def test_tokens_are_counted_without_being_shuffled(spark, lexicon):
    bags_df = bags_of_words(
        shrink_and_repartition(documents(spark, "one", "two"), "id"), lexicon
    )

    assert physical_plan(bags_df).count("Exchange hashpartitioning") == 1


def test_tf_idf_uses_relative_term_frequency_without_smoothing(spark):
    corpus = Corpus.of(
        bags_of_words(documents(spark, "spark spark data", "data tree"), Lexicon())
    )

    assert_same_rows(
        corpus.weights().select("id", "term", "weight"),
        [(0, "spark", 0.462098), (0, "data", 0), (1, "data", 0), (1, "tree", 0.346574)],
        tolerance=1e-6,
    )


def test_idf_counts_documents_without_terms(spark):
    corpus = Corpus.of(bags_of_words(documents(spark, "word", None, "1 2"), Lexicon()))

    assert corpus.weights().agg(F.sum("weight")).first()[0] == pytest.approx(
        math.log(3)
    )
