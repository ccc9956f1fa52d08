from collections import Counter

import pytest
from pyspark.sql.functions import col

from sylvamix.llm.language import LanguageProfiles
from sylvamix.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    prose,
    collect_without_clashing_columns,
    with_clashing_columns,
)

PROFILE_SIZE = 60
TRAINING_ROWS = [
    (language, prose(seed, 80, language))
    for language in SYLLABLES
    for seed in range(20)
]


def make_labelled_frame(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


def reference_profile(texts):
    counts = Counter()
    for text in texts:
        for word in "".join(
            c.lower()[0] if c.isalpha() else " " for c in text or ""
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(word) + 3 - n)
            )
    del counts[" "]
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[
        :PROFILE_SIZE
    ]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


def reference_nearest_language(text):
    if not (doc_profile := reference_profile([text])):
        return "und", 0
    distances = {}
    for language in SYLLABLES:
        lang_profile = reference_profile(
            text for lang, text in TRAINING_ROWS if lang == language
        )
        distances[language] = sum(
            abs(lang_profile[g] - r) if g in lang_profile else PROFILE_SIZE
            for g, r in doc_profile.items()
        )
    nearest = min(distances, key=distances.get)
    return nearest, pytest.approx(
        1 - distances[nearest] / (PROFILE_SIZE * len(doc_profile))
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.fit(
        make_labelled_frame(spark, [*TRAINING_ROWS, (None, "zzz"), ("aa", None)]),
        PROFILE_SIZE,
    )


def test_predictions_and_scores_match_reference(spark, profiles):
    ideograph_text = " ".join(map(chr, range(0x4E00, 0x5E00)))
    rows = [
        (1, prose(50, 7, "bb")),
        (2, prose(51, 300, "cc")),
        (3, ideograph_text),
        *EDGE_CASE_ROWS,
    ]

    actual = collect_without_clashing_columns(
        profiles.identify(with_clashing_columns(documents(spark, rows)))
    )

    assert len(actual) == len(rows)
    for row in actual:
        assert (row["lang_pred"], row["score"]) == reference_nearest_language(
            row["text"]
        )


def test_held_out_texts_are_identified(spark, profiles):
    rows = [
        (lang, prose(seed, 8, lang)) for lang in SYLLABLES for seed in range(100, 200)
    ]

    assert (
        profiles.identify(make_labelled_frame(spark, rows))
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_filtering_rejects_other_scripts_and_unwanted_languages(spark, profiles):
    texts = [prose(7, 40, "aa"), prose(7, 40, "bb"), "αβγ δεζ ηθι", "12 34", None]
    docs_df = documents(spark, enumerate(texts))

    assert profiles.keep_identified(docs_df, 0.1).collect() == docs_df.take(2)
    assert profiles.keep_identified(docs_df, 0.1, ["bb"]).collect() == [(1, texts[1])]


def test_language_ties_break_alphabetically(spark):
    identical_profiles = LanguageProfiles.fit(
        make_labelled_frame(spark, [("y", "same"), ("x", "same")])
    )

    assert identical_profiles.identify(documents(spark, [(1, "same")])).first()[2:] == (
        "x",
        1.0,
    )


def test_profile_round_trip_preserves_predictions(spark, profiles):
    profiles_df = profiles.to_table(spark)
    docs_df = make_labelled_frame(spark, TRAINING_ROWS)

    loaded = LanguageProfiles.from_table(profiles_df, PROFILE_SIZE)

    assert loaded.identify(docs_df).collect() == profiles.identify(docs_df).collect()
    ngram_ranks = (
        profiles_df.filter("lang = 'aa'").select("spelled", col("place") - 1).collect()
    )
    assert dict(ngram_ranks) == reference_profile(
        text for lang, text in TRAINING_ROWS if lang == "aa"
    )


def test_empty_training_data_and_empty_input(spark):
    empty_profiles = LanguageProfiles.fit(make_labelled_frame(spark, []))

    assert empty_profiles.identify(documents(spark, [(1, "text")])).first()[2:] == (
        "und",
        0.0,
    )
    assert empty_profiles.identify(documents(spark, [])).collect() == []
