"""Column expressions and join helpers shared by the corpus operators."""

import base64
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from sylvamix.functions.columns import ColumnOrName, deterministic_uniform
from sylvamix.operators.joins import Lookup

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def fingerprint(value: ColumnOrName) -> Column:
    """Return a 16-byte hash, wide enough to make collisions negligible over trillions of texts."""
    return unhex(substring(sha2(value, 256), 1, 32))


def json_literal(value: object, schema: str) -> Column:
    """Build a large literal from a single JSON string, which Spark constant-folds at plan time."""
    as_json = json.dumps(value, default=lambda raw: base64.b64encode(raw).decode())
    return from_json(lit(as_json), schema, {"mode": "FAILFAST"})


def unused_name(stem: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"{stem}_{uuid.uuid4().hex[:12]}"


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join a narrow `lookup_df` to a wide `df` on `key`, adding its value as `output_col`.

    `lookup_df` has a unique key column followed by a value column. Its size is measured so that it
    can be broadcast when small enough, which avoids shuffling `df`.
    """
    temp_names = [f"column_{index}" for index in range(len(df.columns))]
    keyed = df.select("*", key).toDF(*temp_names, "key")
    joined = Lookup.of(lookup_df.toDF("key", "value"), "key").attach(keyed, "left")
    return joined.select(*temp_names, "value").toDF(*df.columns, output_col)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` per `key`, for joining to a DataFrame with skewed keys.

    Spark's skew join optimisation requires both sides to be shuffled, and a side grouped by only
    the join key would skip that shuffle. Also grouping by one bit of the key's hash forces it.
    """
    hash_bit_col = unused_name("bit")
    return (
        df.groupBy(key, (F.hash(key) < 0).alias(hash_bit_col))
        .agg(*aggregates)
        .drop(hash_bit_col)
    )


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample about `limit` rows deterministically by `key`, or return all rows if within it."""
    random_value = deterministic_uniform(seed, key)
    return (
        df.filter(random_value < 1.1 * limit / max(df.count(), 1))
        .orderBy(random_value)
        .limit(limit)
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends, instead of on garbage collection.

    Useful for a chain of steps that each materialize their result, where disk usage would
    otherwise accumulate.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
