"""Generate candidate readings (lemma and tag pairs) for words from a dictionary and a corpus.

Tags are the dictionary's parts of speech, and a form may have several entries. An untagged word
may belong to any open class, i.e. one that covers a large enough fraction of the lemmas. Only when
the dictionary has no parts of speech at all do tags fall back to inflection classes: 'BASE',
'IRREGULAR' or a suffix such as '-ing'.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    rank,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from sylvamix.operators.joins import Lookup
from sylvamix.runtime import materialize

BASE = "BASE"
IRREGULAR = "IRREGULAR"
NAME = "NAME"
NUMBER_TAG = "NUM"

MIN_STEM_LENGTH = 2
MAX_SUFFIX_LENGTH = 6
MIN_LEMMAS_PER_RULE = 3
MIN_OPEN_CLASS_FRACTION = 0.1

# Prior weights of a reading, expressed as pseudocounts of corpus occurrences.
DICTIONARY_EVIDENCE = 5.0
UNCHANGED_EVIDENCE = 0.1


def generate_candidate_readings(
    token_counts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return each `token` with its count `n` and its `readings`, sorted by descending `evidence`.

    `token_counts` has one row per distinct token, with its total count `n` and its count `n_inside`
    of non-sentence-initial occurrences. `dictionary` has the columns `form`, `lemma` and `tag`.

    A token found in the dictionary, by exact match or else in lowercase, gets its dictionary
    readings. An unknown token gets readings from suffix rules and readings with itself as the
    lemma, including a proper name reading if it is mostly capitalized mid-sentence.
    """
    open_classes = _open_class_priors(dictionary)
    entries = materialize(_with_suffix_rules(dictionary, list(open_classes)))
    token = col("token")
    lower_token = lower("token")
    matches = token_counts.withColumn("form", explode(array(token, lower_token))).join(
        entries, "form"
    )
    match_rank = rank().over(Window.partitionBy("token").orderBy(col("form") != token))
    best_matches = matches.withColumn("closeness", match_rank).filter(
        col("closeness") == 1
    )
    known = _build_readings(
        best_matches, "dictionary", evidence=lit(DICTIONARY_EVIDENCE)
    ).distinct()

    unknown = materialize(token_counts.join(known, "token", "left_anti"))
    is_number = token.rlike(r"\p{N}")
    guessed = _build_readings(
        _guess_unknown_readings(unknown.filter(~is_number), token_counts, entries),
        "ending",
    )
    default_priors = _to_map_literal(open_classes or {BASE: 1.0})
    tag_priors = when(is_number, _to_map_literal({NUMBER_TAG: 1.0})).otherwise(
        default_priors
    )
    with_priors = unknown.select("*", explode(tag_priors).alias("tag", "share"))
    evidence = UNCHANGED_EVIDENCE * col("share")
    unchanged = _build_readings(
        with_priors, "token", lemma=lower_token, evidence=evidence
    )

    lowercase_counts = token_counts.select(
        token.alias("word"), col("n").alias("n_lower")
    )
    capitalized = (
        unknown.filter(token.rlike(r"\A\p{Lu}\p{L}*\z"))
        .join(lowercase_counts, lower_token == col("word"), "left")
        .filter(col("n_inside") > zeroifnull("n_lower"))
    )
    proper_names = _build_readings(
        capitalized, "token", lemma=token, tag=lit(NAME), evidence=col("n_inside")
    )

    ranked = sort_array(collect_list("reading"), asc=False).alias("readings")
    return (
        known.union(guessed)
        .union(unchanged)
        .union(proper_names)
        .groupBy("token", "n")
        .agg(ranked)
    )


def _build_readings(df: DataFrame, basis: str, **overrides: Column) -> DataFrame:
    """Select `token`, `n` and a `reading` struct, with fields from `overrides` or else `df`."""
    evidence = col("evidence").cast("double").alias("evidence")
    reading = struct(evidence, "lemma", "tag", lit(basis).alias("basis"))
    return df.withColumns(overrides).select("token", "n", reading.alias("reading"))


def _open_class_priors(dictionary: DataFrame) -> dict[str, float]:
    """Map each open class (a likely part of speech for unknown words) to its fraction of lemmas."""
    tagged = dictionary.filter(~col("tag").isin(NAME, NUMBER_TAG))
    lemma_counts = tagged.groupBy("tag").agg(count_distinct("lemma").alias("n"))
    fraction = col("n") / F.sum("n").over(Window.partitionBy())
    priors = lemma_counts.select("tag", fraction.alias("share"))
    return dict(
        sorted(priors.filter(col("share") >= MIN_OPEN_CLASS_FRACTION).collect())
    )


def _to_map_literal(mapping: dict[str, float]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))


def _with_suffix_rules(dictionary: DataFrame, open_classes: list[str]) -> DataFrame:
    """Fill in missing tags, and add each form's `ending` and its `replacement` in the lemma."""
    form, lemma = lower("form"), lower("lemma")
    lengths = sequence(lit(0), least(length(form), length(lemma)))
    common_prefix_len = array_max(
        F.filter(lengths, lambda n: left(form, n) == left(lemma, n))
    )
    stem_len = col("stem")
    is_regular = (stem_len >= MIN_STEM_LENGTH) & (length(form) - stem_len).between(
        1, MAX_SUFFIX_LENGTH
    )
    suffix = when(is_regular, substr(form, stem_len + 1))
    inflection = when(form == lemma, BASE).otherwise(concat(lit("-"), suffix))
    default_tags = array(
        [*map(lit, open_classes)] or [coalesce(inflection, lit(IRREGULAR))]
    )
    tags = when(col("tag").isNull(), default_tags).otherwise(array("tag"))
    return dictionary.withColumn("stem", common_prefix_len).select(
        "form",
        "lemma",
        explode(tags).alias("tag"),
        suffix.alias("ending"),
        substr(lemma, stem_len + 1).alias("replacement"),
    )


def _guess_unknown_readings(
    unknown: DataFrame, token_counts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Apply the dictionary's suffix rules to unknown tokens.

    A reading's `evidence` increases with the frequency of both its rule and its lemma.
    """
    suffix_window = Window.partitionBy("ending")
    rules = (
        entries.filter(col("ending").isNotNull())
        .groupBy("ending", "replacement", "tag")
        .agg(count_distinct("lemma").alias("n_lemmas"))
        .filter(col("n_lemmas") >= MIN_LEMMAS_PER_RULE)
        .withColumn("share", col("n_lemmas") / F.sum("n_lemmas").over(suffix_window))
    )
    lower_token = lower("token")
    stem = left(lower_token, length(lower_token) - col("cut"))
    candidate_suffixes = (
        unknown.withColumn("cut", explode(sequence(lit(1), lit(MAX_SUFFIX_LENGTH))))
        .filter(length(stem) >= MIN_STEM_LENGTH)
        .withColumn("ending", right(lower_token, col("cut")))
    )
    lemma_counts = (
        token_counts.select(lower_token.alias("lemma"), "n")
        .union(entries.select("lemma", lit(DICTIONARY_EVIDENCE)).distinct())
        .groupBy("lemma")
        .agg(F.sum("n").alias("n_attested"))
    )
    return (
        Lookup.of(rules, "ending")
        .attach(candidate_suffixes)
        .withColumn("lemma", concat(stem, "replacement"))
        .join(lemma_counts, "lemma", "left")
        .withColumn("evidence", col("share") * (1 + zeroifnull("n_attested")))
    )
