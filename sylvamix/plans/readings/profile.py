"""Summary statistics for machine readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, sqrt, when

from sylvamix.datasets import readings
from sylvamix.functions import aggregates
from sylvamix.functions.times import day_of
from sylvamix.operators.records import is_ok
from sylvamix.operators.statistics import group_moments
from sylvamix.sources.tables import InputPaths


def reading_status_moments(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return the proportion, mean and variance of passed and failed runs, to initialize a mixture."""
    valid_df = readings.read_values(spark, data).filter(is_ok())
    return group_moments(valid_df, "value", "status_group").withColumn(
        "stddev", sqrt("variance")
    )


def machine_daily_status(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each machine's daily failure rate and the mean and standard deviation of passed runs.

    Days are based on the machine's own clock, so readings without a valid timestamp are dropped.
    """
    timestamped_df = readings.read_values(spark, data).dropna(
        subset=["machine_id", "measured_at"]
    )
    passed_value = when(col("status_group") == readings.PASSED, col("value"))
    return (
        readings.deduplicate_readings(
            timestamped_df, "machine_id", "measured_at", "status_group", "value"
        )
        .groupBy("machine_id", day_of("measured_at").alias("clock_day"))
        .agg(
            count("*").alias("n"),
            (count_if(passed_value.isNull()) / count("*")).alias("failed_share"),
            aggregates.mean(passed_value).alias("passed_mean"),
            aggregates.population_stddev(passed_value).alias("passed_stddev"),
        )
    )
