"""Helpers for evaluating a column expression on a list of values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from sylvamix.runtime import create_small_dataframe


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Sequence,
    dtype="string",
) -> list:
    df = create_small_dataframe(spark, enumerate(values), f"number int, value {dtype}")
    rows = df.select("number", expression(col("value"))).collect()
    return [result for _, result in sorted(rows)]


def assert_maps(
    spark: SparkSession, expression: Callable[[Column], Column], cases: dict
) -> None:
    """Assert that `expression` maps each string key in `cases` to its expected value."""
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases
