"""Data quality checks to run on raw inputs before model training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sylvamix.functions.fields import count_fields
from sylvamix.sources.tables import InputPaths, read_unkeyed

LINE_TABLES = ("cover_lines", "cover_requests", "connection_lines", "reading_lines")


def line_width_audit(
    spark: SparkSession, data: InputPaths, *, tables: tuple[str, ...] = LINE_TABLES
) -> DataFrame:
    """Count the lines of each delimited input by field count to detect inconsistent row widths."""
    n_fields = count_fields("line").alias("n_fields")
    field_counts = [
        read_unkeyed(spark, data, table).select(lit(table).alias("source"), n_fields)
        for table in tables
    ]
    return (
        reduce(DataFrame.union, field_counts)
        .groupBy("source", "n_fields")
        .agg(count("*").alias("n_lines"))
        .withColumn(
            "share",
            col("n_lines") / F.sum("n_lines").over(Window.partitionBy("source")),
        )
    )
