"""Network connection records and stored sets of cluster centers.

A connection has 42 fields: a duration, three text fields, 37 more numeric fields and a label.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from sylvamix.operators.centers import Centers, load_center_sets
from sylvamix.operators.records import is_ok, parse_records, keep_valid_records
from sylvamix.operators.statistics import Scaler
from sylvamix.runtime import ensure_parallelism
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths, read_table

TEXT_FIELDS = {"protocol": 1, "service": 2, "flag": 3}
NUMERIC_FIELDS = (0, *range(4, 41))
LABEL = 41
FITTED_SET = "fitted"


def parse_connections(lines: DataFrame) -> DataFrame:
    """Add `outcome`, the 38 `features`, the three text fields and the raw `label`."""
    text_positions = {**TEXT_FIELDS, "label": LABEL}
    return parse_records(lines, [LABEL + 1], NUMERIC_FIELDS).select(
        *lines.columns,
        "outcome",
        *(get("fields", pos).alias(name) for name, pos in text_positions.items()),
        col("values").alias("features"),
    )


def read_connections(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Read and parse `connection_lines`, including invalid lines."""
    return parse_connections(
        ensure_parallelism(read_table(spark, data, "connection_lines"))
    )


def read_valid_connections(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Read only the valid connections. Intended for single-pass jobs."""
    return read_connections(spark, data).filter(is_ok())


def validate_connections(
    spark: SparkSession, data: InputPaths, output: Output, *columns: str
) -> DataFrame:
    """Return `conn_id`, `features` and `columns` of the valid connections, for multi-pass jobs.

    Invalid lines are counted and quarantined in `output`.
    """
    return keep_valid_records(
        read_connections(spark, data), ["conn_id"], ["features", *columns], output
    )


def read_centers(spark: SparkSession, data: InputPaths, set_name: str) -> Centers:
    """Read the named set from `connection_centers`, or return an empty set if it is missing."""
    table = read_table(spark, data, "connection_centers").filter(
        col("set_name") == set_name
    )
    return load_center_sets(table).get(set_name, Centers.numbered([]))


def save_centers(centers: Centers, output: Output) -> None:
    """Save fitted centers to the `centers` table, in the format `read_centers` expects."""
    output.table("centers", centers.to_table(output.spark, FITTED_SET))


def standardize(df: DataFrame, output: Output) -> DataFrame:
    """Standardize `df`, and save the means and standard deviations to the `scaling` table."""
    scaler = Scaler.fit(df).steadied()
    output.table("scaling", scaler.to_table(output.spark))
    return scaler.standardize(df)


def read_scaling(
    spark: SparkSession, path: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Return the standardization transform saved at `path`, or the identity if `path` is None."""
    if path is None:
        return lambda df: df
    return Scaler.from_moments(spark.read.parquet(path)).standardize
