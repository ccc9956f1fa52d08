"""Readers for wiki XML exports, stored as files of any size or as one export per table row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    substring_index,
    when,
    xxhash64,
)

from sylvamix.functions.xml import spans
from sylvamix.sources.keys import with_content_keys

PAGE_START = "<page>"
PAGE_END = "</page>"


def scan_export_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the `xml` of each page at `path` in a single scan, with null for truncated pages."""
    return _read_page_fragments(spark, path).filter("is_page").select("xml")


def read_export_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the export files at `path` as one row per page, with `page_id` and `xml`.

    Truncated pages are kept with a null `xml` so that jobs can count them. IDs are derived from
    page content and do not depend on the source file. Unique pages are not shuffled.
    """
    return with_content_keys(scan_export_pages(spark, path), "page_id").select(
        "page_id", "xml"
    )


def read_export_records(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda pages: pages,
) -> DataFrame:
    """Read the complete pages of the export files at `path` as `dump_id`, `page_no` and `xml`.

    `dump_id` is a hash of the file path. Pages are numbered within each file split and offset by
    the page count of earlier splits, so no task has to process a whole file. Numbering requires a
    shuffle. To reduce its size, `transform` can first replace `xml` with just the required fields;
    it must leave the other columns unchanged.
    """
    pages = _read_page_fragments(spark, path).filter(col("xml").isNotNull())
    cumulative_window = Window.partitionBy("dump_id").orderBy("split")
    offsets = (
        pages.groupBy("dump_id", "split")
        .count()
        .select(
            "dump_id",
            "split",
            (F.sum("count").over(cumulative_window) - col("count")).alias("offset"),
        )
    )
    index_in_split = (
        row_number().over(Window.partitionBy("dump_id", "split").orderBy("piece")) - 1
    )
    page_no = (col("offset") + index_in_split).cast("int").alias("page_no")
    position_cols = ["dump_id", "split", "piece"]
    transformed_df = transform(pages.select(*position_cols, "xml"))
    payload_cols = transformed_df.drop(*position_cols).columns
    return transformed_df.join(offsets, ["dump_id", "split"]).select(
        "dump_id", page_no, *payload_cols
    )


def find_broken_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `dump_id` and `file` for exports at `path` with a truncated page or no closing tag."""
    return (
        _read_page_fragments(spark, path)
        .groupBy("dump_id", "file")
        .agg(
            bool_or(col("is_page") & col("xml").isNull()).alias("unfinished"),
            bool_or("closes_export").alias("closed"),
        )
        .filter(col("unfinished") | ~col("closed"))
        .select("dump_id", "file")
    )


def split_into_pages(exports: DataFrame) -> DataFrame:
    """Explode each export's `xml` into one row per complete page, numbered by `page_no`."""
    other_cols = [name for name in exports.columns if name != "xml"]
    return exports.select(
        *other_cols, posexplode(spans("xml", "page")).alias("page_no", "xml")
    )


def closes_export(xml: Column) -> Column:
    """Return whether the last complete page is followed by the export's closing tag."""
    tail = substring_index(xml, PAGE_END, -1)
    closing_tag = r"</(?!siteinfo>|sitename>)[^<>]+>\s*\z"
    return coalesce(~tail.contains(PAGE_START) & tail.rlike(closing_tag), lit(False))


def _read_page_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read files delimited by the page start tag, so Spark can split large files across tasks.

    The separator omits the tag's last character. Page fragments therefore start with that
    character, which distinguishes them from the file header.
    """
    separator = PAGE_START[:-1]
    marker = PAGE_START[-1]
    fragment = col("value")
    is_page = fragment.startswith(marker)
    page_xml = concat(
        lit(separator), substring_index(fragment, PAGE_END, 1), lit(PAGE_END)
    )
    return spark.read.text(path, lineSep=separator).select(
        col("_metadata.file_path").alias("file"),
        xxhash64("_metadata.file_path").alias("dump_id"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("piece"),
        is_page.alias("is_page"),
        when(is_page & fragment.contains(PAGE_END), page_xml).alias("xml"),
        closes_export(fragment).alias("closes_export"),
    )
