"""Term counts and TF-IDF weights for pages and documents.

A term is a token's lowercased dictionary lemma, provided it is alphabetic, has at least three
characters and is not a stop word. Its weight in a page is its relative term frequency times
ln(total pages / pages containing the term).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_from_entries, sort_array, zeroifnull

from sylvamix.datasets import wiki
from sylvamix.functions.columns import bigint
from sylvamix.functions.wikitext import plain_text, strip_markup
from sylvamix.operators.terms import (
    Lexicon,
    collect_bags,
    bags_of_words,
    count_terms,
    count_term_occurrences,
)
from sylvamix.operators.weighting import Corpus
from sylvamix.runtime import (
    materialize,
    materialize_with_metrics,
    input_split_count,
    ensure_parallelism,
    shrink_and_repartition,
)
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths, read_optional, read_table, read_unkeyed


def wiki_term_counts(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    ignore_stop_case: bool = False
) -> DataFrame:
    """Count each term in each page. Empty and malformed pages are skipped and reported.

    The counts are not materialized, because that would cost more than a second scan.
    """
    output = Output(spark, out, "wiki_term_counts")
    wiki.report_outcomes(read_unkeyed(spark, data, "wiki_pages"), output)
    texts = wiki.extract_page_texts(
        read_table(spark, data, "wiki_pages"), wiki.title()
    ).drop("outcome")
    counts = count_terms(texts, wiki.read_lexicon(spark, data, ignore_stop_case))
    return counts.dropna(subset="term").select("page_id", "term", "title", "n")


def wiki_term_bags(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return one row per valid page, with a possibly empty map of term counts."""
    counts = map_from_entries(sort_array("terms")).alias("counts")
    return wiki.read_corpus(spark, data).bags.select("page_id", "length", counts)


def wiki_tf_idf(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    ignore_stop_case: bool = False
) -> DataFrame:
    """Compute TF-IDF per page and term. Empty and malformed pages are skipped and reported."""
    output = Output(spark, out, "wiki_tf_idf")
    lexicon = wiki.read_lexicon(spark, data, ignore_stop_case)
    corpus = wiki.read_corpus(spark, data, lexicon=lexicon, output=output)
    return corpus.weights().select("page_id", "term", "tf", "df", "weight")


def wiki_context_tf_idf(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    ignore_stop_case: bool = False
) -> DataFrame:
    """Compute term counts and TF-IDF for `wiki_articles` using context-aware lemmatization.

    `tagged_forms` lists a word form's candidate POS tags and lemmas, which are disambiguated by
    context. They are inferred for other forms. Empty and malformed articles are skipped and reported.
    """
    output = Output(spark, out, "wiki_context_tf_idf")
    articles = wiki.parse_pages(
        ensure_parallelism(read_table(spark, data, "wiki_articles"))
    )
    texts = articles.select("page_id", "outcome", plain_text("text").alias("text"))
    texts, n_valid_pages = wiki.materialize_valid_pages(texts, output)
    tagged_tokens = wiki.tag_words(spark, data, texts)
    lexicon = Lexicon.of(
        None, read_optional(spark, data, "stop_words"), ignore_stop_case
    )
    terms = lexicon.annotate(
        tagged_tokens.select("page_id", col("lemma").alias("token"))
    )
    terms_by_page = terms.dropna(subset="term").repartition(
        input_split_count(tagged_tokens), "page_id"
    )
    bags = collect_bags(
        terms_by_page.groupBy("page_id", "term").agg(count("*").alias("n"))
    )
    corpus = Corpus(materialize(bags), n_valid_pages)
    return corpus.weights().select("page_id", "term", "n", "df", "weight")


def document_tf_idf(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute TF-IDF for plain-text `documents` in any language, with no dictionary or stop list."""
    documents = shrink_and_repartition(read_table(spark, data, "documents"), "doc_id")
    corpus = Corpus.of(bags_of_words(documents, Lexicon()))
    return corpus.weights().select("doc_id", "term", "n", "df", "weight")


def wiki_vocabulary(
    spark: SparkSession, data: InputPaths, out: str | None = None
) -> DataFrame:
    """Write the `vocabulary` table: each term with a contiguous index, its frequencies and its IDF."""
    vocabulary = wiki.read_corpus(spark, data).numbered_vocabulary()
    return Output(spark, out, "wiki_vocabulary").table("vocabulary", vocabulary)


def wiki_new_page_weights(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute TF-IDF for newly exported pages against the existing corpus, without updating it.

    Out-of-vocabulary terms count towards the page length but have no weight.
    """
    lexicon = wiki.read_lexicon(spark, data)
    corpus = wiki.read_corpus(spark, data, lexicon=lexicon)
    pages = wiki.parse_exports(read_table(spark, data, "wiki_dumps"))
    bags = materialize(
        wiki.build_page_bags_of_words(pages, ["dump_id", "page_no"], lexicon)
    )
    return corpus.weigh_outside(bags).select(
        "dump_id", "page_no", "term", "n", "df", "weight"
    )


def wiki_frequent_terms(
    spark: SparkSession, data: InputPaths, *, one_in: int = 1000
) -> DataFrame:
    """Find stop word candidates: terms that account for at least 1 / `one_in` of all occurrences.

    Partial aggregation keeps this as cheap as a sketch, so `n_estimate` is in fact exact.
    """
    texts = wiki.read_valid_pages(spark, data).select(
        strip_markup("text").alias("text")
    )
    counts = count_term_occurrences(texts, wiki.read_lexicon(spark, data))
    counts, totals = materialize_with_metrics(counts, n=zeroifnull(F.sum("n")))
    return counts.filter(col("n") * one_in >= totals["n"]).select(
        "term", col("n").alias("n_estimate"), bigint(totals["n"]).alias("n_all")
    )
