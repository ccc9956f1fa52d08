"""Readers for plain text inputs with one record or word per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sylvamix.sources.keys import with_content_keys


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a `line` column in a single scan."""
    return spark.read.text(path).toDF("line")


def read_lines(spark: SparkSession, path: str, key: str = "line_id") -> DataFrame:
    """Read a file, directory or glob as one row per `line`, with a `key` from `with_content_keys`.

    Unique lines are not shuffled.
    """
    return with_content_keys(scan_lines(spark, path), key).select(key, "line")


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct lines of a word list as `word`, without trimming or case folding."""
    return spark.read.text(path).select(col("value").alias("word")).distinct()
