"""Incremental tables of machine readings, deduplicated to handle at-least-once delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sylvamix.datasets import readings
from sylvamix.functions.times import hour_start
from sylvamix.operators.records import is_ok
from sylvamix.operators.statistics import partial_moments, pool_moments, with_weight
from sylvamix.runtime import cached, ensure_parallelism
from sylvamix.sources.output import Output
from sylvamix.sources.store import Store, Table
from sylvamix.sources.tables import InputPaths, read_parquet
from sylvamix.streaming.merging import insert_if_absent, sum_by_key
from sylvamix.streaming.runner import (
    FILES_PER_BATCH,
    apply_deliveries,
    apply_stream,
    read_stream,
)

MOMENT_KEYS = ("machine_id", "status_group")
REJECTED_TABLE = Table(
    "reading_id bigint, outcome string, line string", lambda df: df.distinct()
)

READING_TABLES = {
    "readings": Table(
        "reading_id bigint, machine_id bigint, received_at timestamp_ntz, value double, "
        "status double, status_group int, measured_at timestamp_ntz"
    ),
    "rejected": REJECTED_TABLE,
}
MOMENT_TABLES = {
    "readings": Table(
        "reading_id bigint, machine_id bigint, status_group int, value double"
    ),
    "moments": Table(
        "machine_id bigint, status_group int, n bigint, mean double, variance double, "
        "low double, high double",
        partial(pool_moments, keys=MOMENT_KEYS),
    ),
    "rejected": REJECTED_TABLE,
}
COMPONENT_HOUR_TABLES = {
    "readings": Table(
        "reading_id bigint, received_at timestamp_ntz, status_group int, component_id bigint, "
        "log_density double"
    ),
    "hours": Table(
        "hour_start timestamp_ntz, component_id bigint, n bigint, n_failed bigint, "
        "log_density double",
        sum_by_key("hour_start", "component_id"),
    ),
    "rejected": REJECTED_TABLE,
}


def reading_load_merge(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    days_per_delivery: int = 14,
) -> DataFrame:
    """Merge deliveries of readings into a typed, deduplicated table.

    Invalid lines are written to the `rejected` table. The load is idempotent.
    """
    store = Output(spark, out, "reading_load_merge").store(READING_TABLES)

    def process_batch(batch_df: DataFrame) -> None:
        _add_new_readings(store, readings.parse_values(ensure_parallelism(batch_df)))

    lines = read_parquet(spark, data, "reading_lines")
    apply_deliveries(
        lines, "reading_id", "received_at", days_per_delivery, store, process_batch
    )
    return store.read("readings")


def stream_machine_moments(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain weight, mean and variance per machine and status group to initialize a mixture."""
    store = Output(spark, out, "stream_machine_moments").store(MOMENT_TABLES)

    def process_batch(batch_df: DataFrame) -> None:
        new_readings = _add_new_readings(store, readings.parse_values(batch_df))
        store.add(
            "moments",
            partial_moments(
                new_readings.dropna(subset="machine_id"), "value", MOMENT_KEYS
            ),
        )

    apply_stream(
        read_stream(spark, data, "reading_lines", files_per_batch), store, process_batch
    )
    moments = with_weight(store.read("moments"), ["machine_id"])
    return moments.select(*MOMENT_KEYS, "n", "weight", "mean", "variance")


def stream_reading_component_hours(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly reading counts, failure counts and mean log density per mixture component."""
    store = Output(spark, out, "stream_reading_component_hours").store(
        COMPONENT_HOUR_TABLES
    )
    mixture = readings.read_nominal_mixture(spark, data)
    count_cols = {
        "hour_start": hour_start("received_at"),
        "n": lit(1),
        "n_failed": col("status_group") == readings.FAILED,
    }

    def process_batch(batch_df: DataFrame) -> None:
        scored_df = mixture.assign(
            readings.parse_vectors(batch_df, readings.NOMINAL_FIELDS)
        )
        store.add("hours", _add_new_readings(store, scored_df).withColumns(count_cols))

    apply_stream(
        read_stream(spark, data, "reading_lines", files_per_batch), store, process_batch
    )
    hourly_df = store.read("hours").withColumn(
        "mean_log_density", col("log_density") / col("n")
    )
    return hourly_df.drop("log_density")


def _add_new_readings(store: Store, parsed_df: DataFrame) -> DataFrame:
    """Quarantine invalid lines, then insert and return the readings that are not yet stored."""
    columns = store.read("readings").columns
    rejected_line = when(~is_ok(), col("line")).alias("line")
    with cached(parsed_df.select(*columns, "outcome", rejected_line)) as df:
        store.add("rejected", df.filter(~is_ok()))
        return insert_if_absent(
            store, "readings", df.filter(is_ok()).select(columns), "reading_id"
        )
