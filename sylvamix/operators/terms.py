"""Text preprocessing: tokenization, lemmatization, stop word removal and term counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    struct,
    when,
)

from sylvamix.functions.words import is_word, tokens
from sylvamix.operators.joins import Lookup


@dataclass(frozen=True)
class Lexicon:
    """Optional lemma and stop word lookup tables, sized once and reused across joins."""

    forms: Lookup | None = None
    stop_words: Lookup | None = None
    ignore_stop_case: bool = False

    @classmethod
    def of(
        cls,
        forms: DataFrame | None,
        stop_words: DataFrame | None,
        ignore_stop_case: bool = False,
    ) -> "Lexicon":
        """Build a lexicon from `forms` (unique `form`, `lemma`) and `stop_words` (`word`).

        Stop words are matched against lemmas case-sensitively by default, so the stop word 'the'
        does not remove 'The'.
        """
        if forms is not None:
            forms = Lookup.of(
                forms.select(col("form").alias("token"), "lemma"), "token"
            )
        if stop_words is not None:
            join_key = lower("word") if ignore_stop_case else col("word")
            flagged = stop_words.select(
                join_key.alias("_word"), lit(True).alias("_is_stop")
            )
            stop_words = Lookup.of(flagged.distinct(), "_word")
        return cls(forms, stop_words, ignore_stop_case)

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add `lemma` and `term` columns for each `token`.

        The lemma defaults to the token when it is not in the dictionary. The term is the lowercased
        lemma, or null if it is a stop word, has fewer than three characters or has a non-letter.
        """
        columns, lemma = df.columns, col("token")
        if self.forms:
            df = self.forms.attach(df, "left")
            lemma = coalesce("lemma", "token")
        is_term = is_word(lemma)
        if self.stop_words:
            join_key = lower(lemma) if self.ignore_stop_case else lemma
            df = self.stop_words.attach(df.withColumn("_word", join_key), "left")
            is_term = col("_is_stop").isNull() & is_term
        term = when(is_term, lower(lemma))
        return df.select(*columns, lemma.alias("lemma"), term.alias("term"))


def bags_of_words(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace each document's `text` with `terms`, an array of (`term`, `n`), and its `length`.

    The remaining columns must uniquely identify the document. Documents with no terms are kept.
    If `documents` is partitioned by its key, e.g. by `shrink_and_repartition`, counting tokens
    requires no shuffle.
    """
    return collect_bags(count_terms(documents, lexicon))


def count_terms(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize `text` and return one row per document and `term`, with its count `n`.

    Filtered tokens are grouped under a null term, so every document has at least one row.
    """
    keys = [name for name in documents.columns if name != "text"]
    token = explode_outer(tokens("text")).alias("token")
    tokenized = documents.select(*keys, token)
    return lexicon.annotate(tokenized).groupBy(*keys, "term").agg(count("*").alias("n"))


def collect_bags(counts: DataFrame) -> DataFrame:
    """Aggregate (`term`, `n`) rows into `bags_of_words` format, grouping by all other columns."""
    is_term = col("term").isNotNull()
    return counts.groupBy(counts.drop("term", "n").columns).agg(
        collect_list(when(is_term, struct("term", "n"))).alias("terms"),
        F.sum(when(is_term, col("n")).otherwise(0)).alias("length"),
    )


def term_counts(bags: DataFrame) -> DataFrame:
    """Explode `terms` into one (`term`, `n`) row per document and term, keeping other columns."""
    return bags.select(
        *(name for name in bags.columns if name != "terms"), inline("terms")
    )


def term_totals(bags: DataFrame, *group_cols: str) -> DataFrame:
    """Compute document frequency `df` and total count `n_total` per `group_cols` and `term`."""
    aggregations = count("*").alias("df"), F.sum("n").alias("n_total")
    return term_counts(bags).groupBy(*group_cols, "term").agg(*aggregations)


def count_term_occurrences(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the occurrences `n` of each `term` across the `text` of all documents.

    Tokens are aggregated before the lexicon join, so each distinct token is looked up only once.
    """
    token_counts = (
        documents.select(explode(tokens("text")).alias("token"))
        .groupBy("token")
        .count()
    )
    terms = lexicon.annotate(token_counts).filter(col("term").isNotNull())
    return terms.groupBy("term").agg(F.sum("count").alias("n"))
