"""Top-N rankings by TF-IDF weight: keywords, category terms and search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sylvamix.datasets import wiki
from sylvamix.functions.columns import rounded_sort_key
from sylvamix.operators.joins import Lookup
from sylvamix.operators.ranking import top_per_group
from sylvamix.operators.terms import bags_of_words, term_counts
from sylvamix.operators.weighting import compute_tf_idf
from sylvamix.sources.tables import InputPaths, read_table

# Round weights to this many decimals so floating-point summation order cannot change a ranking.
DECIMALS = 9


def wiki_page_keywords(
    spark: SparkSession, data: InputPaths, *, top: int = 10
) -> DataFrame:
    """Return the terms with the highest TF-IDF weight in each page."""
    order_by = [rounded_sort_key("weight", DECIMALS).desc(), "term"]
    keywords = top_per_group(
        wiki.read_corpus(spark, data).weights(), ["page_id"], order_by, top
    )
    return keywords.select("page_id", "place", "term", "weight")


def wiki_category_terms(
    spark: SparkSession, data: InputPaths, *, top: int = 20
) -> DataFrame:
    """Return each category's top terms by mean TF-IDF weight over all its pages."""
    corpus = wiki.read_corpus(spark, data, "category")
    bags = corpus.bags.filter(col("category").isNotNull())
    category_sizes = Lookup.of(
        bags.groupBy("category").count(), "category", frequency="count"
    )
    term_totals = (
        compute_tf_idf(bags, corpus.vocabulary)
        .groupBy("category", "term")
        .agg(count("*").alias("n_pages"), F.sum("weight").alias("weight"))
    )
    mean_weights = category_sizes.attach(term_totals).withColumn(
        "mean_weight", col("weight") / col("count")
    )
    order_by = [rounded_sort_key("mean_weight", DECIMALS).desc(), "term"]
    top_terms = top_per_group(mean_weights, ["category"], order_by, top)
    return top_terms.select("category", "place", "term", "n_pages", "mean_weight")


def wiki_search_ranking(
    spark: SparkSession, data: InputPaths, *, top: int = 10
) -> DataFrame:
    """Rank pages for each saved search by the summed TF-IDF weight of its distinct query terms."""
    lexicon = wiki.read_lexicon(spark, data)
    corpus = wiki.read_corpus(spark, data, lexicon=lexicon)
    searches = read_table(spark, data, "wiki_searches").withColumnRenamed(
        "phrase", "text"
    )
    query_terms = term_counts(bags_of_words(searches, lexicon)).select(
        "search_id", "term"
    )
    matched_terms = corpus.vocabulary.attach(query_terms).select(
        "term", "search_id", "idf"
    )
    scores = (
        compute_tf_idf(corpus.bags, Lookup.of(matched_terms, "term"))
        .groupBy("search_id", "page_id")
        .agg(count("*").cast("int").alias("n_matched"), F.sum("weight").alias("score"))
        .filter(col("score") > 0)
    )
    order_by = [rounded_sort_key("score", DECIMALS).desc(), "page_id"]
    top_pages = top_per_group(scores, ["search_id"], order_by, top)
    return top_pages.select("search_id", "place", "page_id", "n_matched", "score")
