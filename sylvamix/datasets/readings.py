"""Readings from tightening machines, and the stored mixture model that describes them.

A reading has five numeric fields and an optional machine timestamp. The first field is the `value`
(final torque) and the third is the `status`. A run has passed if its status truncates to zero.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, when

from sylvamix.functions.times import parse_slashed_time
from sylvamix.functions.vectors import select_elements
from sylvamix.operators.mixture import Mixture
from sylvamix.operators.records import is_ok, parse_records
from sylvamix.runtime import ensure_parallelism
from sylvamix.sources.tables import InputPaths, read_table

VALUE = 0
STATUS = 2
TIMESTAMP = 5
NUMERIC_FIELDS = range(5)
NOMINAL_FIELDS = range(2)

PASSED = 0
FAILED = 1
N_STATUS_GROUPS = 2


def parse_values(lines: DataFrame) -> DataFrame:
    """Add `outcome`, `value`, `status`, `status_group`, `measured_at` and one-element `features`.

    Only the value and the status must be numeric; other fields are not validated.
    """
    value = col("values")[0]
    status = col("values")[1]
    return parse_records(lines, numeric=[VALUE, STATUS]).select(
        *lines.columns,
        "outcome",
        value.alias("value"),
        status.alias("status"),
        status_group(status).alias("status_group"),
        parse_slashed_time(get("fields", TIMESTAMP)).alias("measured_at"),
        array(value).alias("features"),
    )


def parse_vectors(lines: DataFrame, fields: range = NUMERIC_FIELDS) -> DataFrame:
    """Add `outcome`, `status_group` and `fields` as `features`. Requires all five numeric fields."""
    return parse_records(lines, [TIMESTAMP, TIMESTAMP + 1], NUMERIC_FIELDS).select(
        *lines.columns,
        "outcome",
        status_group(col("values")[STATUS]).alias("status_group"),
        select_elements("values", fields).alias("features"),
    )


def status_group(status: Column) -> Column:
    """Return `PASSED` for a status strictly between -1 and 1, otherwise `FAILED`."""
    return when(F.abs(status) < 1, PASSED).otherwise(FAILED)


def read_values(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Read `reading_lines` and parse every line with `parse_values`."""
    return parse_values(ensure_parallelism(read_table(spark, data, "reading_lines")))


def read_vectors(
    spark: SparkSession, data: InputPaths, fields: range = NUMERIC_FIELDS
) -> DataFrame:
    """Read `reading_lines` and parse every line with `parse_vectors`."""
    return parse_vectors(
        ensure_parallelism(read_table(spark, data, "reading_lines")), fields
    )


def read_nominal_mixture(spark: SparkSession, data: InputPaths) -> Mixture:
    """Load the mixture model over `NOMINAL_FIELDS` from `nominal_mixture`."""
    return Mixture.from_table(read_table(spark, data, "nominal_mixture"))


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return `reading_id` and `columns` of the valid readings, dropping duplicate deliveries."""
    return readings.filter(is_ok()).select("reading_id", *columns).distinct()
