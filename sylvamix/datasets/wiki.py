"""Wiki pages in XML, subsequent export files, and the associated dictionary and stop word list."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from sylvamix.functions.columns import ColumnOrName, unpack_struct
from sylvamix.functions.times import parse_utc_time
from sylvamix.functions.wikitext import strip_markup
from sylvamix.functions.xml import element_text
from sylvamix.operators.lemmatizer import tag_and_lemmatize
from sylvamix.operators.records import OK, is_ok
from sylvamix.operators.terms import Lexicon, bags_of_words
from sylvamix.operators.weighting import Corpus
from sylvamix.runtime import (
    materialize_with_metrics,
    ensure_parallelism,
    shrink_and_repartition,
)
from sylvamix.sources.exports import split_into_pages
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths, read_optional, read_table

log = logging.getLogger(__name__)

VISIBLE_CHARACTER = r"[^ \t\r\n]"
# In plain text, a sentence may begin with a lowercase link or name.
SENTENCE_BREAK = "[.!?] "
OUTCOMES = (OK, "empty", "broken")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Extract the markup from each page's `xml` as `text`, and add an `outcome`.

    A page is 'broken' without a complete text element, 'empty' if that contains only whitespace,
    and otherwise 'ok'. Elements are extracted independently, so a truncated page keeps its complete
    elements.
    """
    text = col("text")
    outcome = (
        when(text.isNull(), "broken")
        .when(text.rlike(VISIBLE_CHARACTER), OK)
        .otherwise("empty")
    )
    markup = unpack_struct(struct(element_text("xml", "text").alias("text")))
    return pages.select("*", markup).withColumn("outcome", outcome)


def title() -> Column:
    """Extract `title` from a page's `xml`, or null if it is missing."""
    return element_text("xml", "title").alias("title")


def revised_at() -> Column:
    """Extract the `revised_at` timestamp from a page's `xml`, or null if missing or invalid."""
    return parse_utc_time(element_text("xml", "timestamp")).alias("revised_at")


def build_page_bags_of_words(
    pages: DataFrame, keys: Sequence[ColumnOrName], lexicon: Lexicon
) -> DataFrame:
    """Strip the markup from parsed pages and build their bags of words, keeping `keys`."""
    return bags_of_words(
        pages.select(*keys, strip_markup("text").alias("text")), lexicon
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse export files into pages numbered by `page_no`, deduplicating repeated files."""
    return parse_pages(split_into_pages(exports).dropDuplicates(["dump_id", "page_no"]))


def read_valid_pages(
    spark: SparkSession, data: InputPaths, table: str = "wiki_pages"
) -> DataFrame:
    """Read and parse the pages in `table`, dropping empty and broken ones."""
    return parse_pages(ensure_parallelism(read_table(spark, data, table))).filter(
        is_ok()
    )


def tag_words(spark: SparkSession, data: InputPaths, texts: DataFrame) -> DataFrame:
    """Tag and lemmatize each page's plain `text` in sentence context, using `tagged_forms`."""
    dictionary = read_table(spark, data, "tagged_forms")
    return tag_and_lemmatize(texts, "page_id", dictionary, SENTENCE_BREAK)


def read_lexicon(
    spark: SparkSession, data: InputPaths, ignore_stop_case: bool = False
) -> Lexicon:
    """Load a lexicon from `lemma_forms` and `stop_words`. An input mapping may omit either."""
    tables = (
        read_optional(spark, data, table) for table in ("lemma_forms", "stop_words")
    )
    return Lexicon.of(*tables, ignore_stop_case)


def read_corpus(
    spark: SparkSession,
    data: InputPaths,
    *columns: ColumnOrName,
    lexicon: Lexicon | None = None,
    output: Output | None = None,
) -> Corpus:
    """Build a corpus from the valid pages in `wiki_pages`, with `page_id` and any extra `columns`.

    Empty and broken pages are skipped. Their counts are logged, and reported to `output` if given.
    """
    texts = extract_page_texts(read_table(spark, data, "wiki_pages"), *columns)
    bags = bags_of_words(texts, lexicon or read_lexicon(spark, data))
    return Corpus(*materialize_valid_pages(bags, output))


def extract_page_texts(pages: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `page_id`, `outcome`, `columns` and `text` without markup, partitioned by page."""

    def extract(df: DataFrame) -> DataFrame:
        text = strip_markup("text").alias("text")
        return parse_pages(df).select("page_id", "outcome", *columns, text)

    return shrink_and_repartition(pages, "page_id", extract)


def report_outcomes(pages: DataFrame, output: Output) -> None:
    """Report page counts by outcome, without stripping markup or materializing the pages."""
    counts = [count.alias(name) for name, count in _outcome_counts().items()]
    output.report(
        "page_counts",
        parse_pages(ensure_parallelism(pages)).agg(*counts).first().asDict(),
    )


def materialize_valid_pages(
    pages: DataFrame, output: Output | None
) -> tuple[DataFrame, int]:
    """Materialize `pages`, report counts by outcome, and return the valid pages and their count."""
    materialized, counts = materialize_with_metrics(pages, **_outcome_counts())
    if output:
        output.report("page_counts", counts)
    else:
        log.info("page counts: %s", counts)
    return materialized.filter(is_ok()).drop("outcome"), counts[OK]


def _outcome_counts() -> dict[str, Column]:
    return {name: count_if(col("outcome") == name) for name in OUTCOMES}
