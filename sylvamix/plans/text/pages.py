"""Parse XML exports into pages, and convert markup to text and tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, posexplode, zeroifnull

from sylvamix.datasets import wiki
from sylvamix.functions.wikitext import plain_text, rendered_text, strip_markup
from sylvamix.functions.words import tokens
from sylvamix.runtime import ensure_parallelism
from sylvamix.sources import exports
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths, is_parquet, read_table, table_path


def wiki_dump_pages(
    spark: SparkSession, data: InputPaths, out: str | None = None
) -> DataFrame:
    """Split export files into pages and return each page's title, revision time and text length.

    `wiki_dumps` may be a table with one file per row, or a directory of XML files of any size.
    Truncated files are listed in the `broken_files` table; their complete pages are still returned.
    """
    output = Output(spark, out, "wiki_dump_pages")
    path = table_path(data, "wiki_dumps")

    def extract_metadata(pages: DataFrame) -> DataFrame:
        metadata_cols = (
            wiki.title(),
            wiki.revised_at(),
            zeroifnull(length("text")).alias("text_chars"),
        )
        return wiki.parse_pages(pages).select(
            *pages.drop("xml").columns, *metadata_cols
        )

    if is_parquet(spark, path):
        files = read_table(spark, data, "wiki_dumps").select("dump_id", "xml")
        truncated_files = (
            files.filter(~exports.closes_export(col("xml")))
            .select("dump_id")
            .distinct()
        )
        pages = extract_metadata(
            exports.split_into_pages(ensure_parallelism(files))
        ).distinct()
    else:
        truncated_files = exports.find_broken_files(spark, path)
        pages = exports.read_export_records(spark, path, extract_metadata)
    output.report(
        "file_counts", {"broken": output.table("broken_files", truncated_files).count()}
    )
    return pages


def wiki_plain_text(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return the title and single-line text of each non-empty page, with markup stripped."""
    pages = wiki.read_valid_pages(spark, data)
    return pages.select("page_id", wiki.title(), plain_text("text").alias("plain_text"))


def wiki_rendered_text(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Render each page as display text, preserving paragraphs, lists, tables and captions."""
    pages = wiki.read_valid_pages(spark, data)
    return pages.select(
        "page_id", wiki.title(), rendered_text("text").alias("rendered_text")
    )


def wiki_token_lemmas(
    spark: SparkSession, data: InputPaths, *, ignore_stop_case: bool = False
) -> DataFrame:
    """Return each page's tokens with their position, lemma and, unless filtered out, term."""
    exploded_tokens = posexplode(tokens(strip_markup("text"))).alias("pos", "token")
    lexicon = wiki.read_lexicon(spark, data, ignore_stop_case)
    return lexicon.annotate(
        wiki.read_valid_pages(spark, data).select("page_id", exploded_tokens)
    )


def wiki_context_lemmas(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Split `wiki_articles` into sentences, then POS-tag and lemmatize each token in context.

    One row per token, with its position `pos` in the article and its `sentence_no`. Word forms in
    `tagged_forms` get one of their listed tags and lemmas; for other forms, both are inferred.
    """
    articles = wiki.read_valid_pages(spark, data, "wiki_articles")
    tagged_tokens = wiki.tag_words(
        spark, data, articles.withColumn("text", plain_text("text"))
    )
    return tagged_tokens.select(
        "page_id", "pos", "sentence_no", "token", "tag", "lemma"
    )
