"""Streaming counts, alerts and incremental k-means for network connections."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, sha2

from sylvamix.datasets.connections import parse_connections, read_centers, read_scaling
from sylvamix.functions.times import day_of, hour_start
from sylvamix.operators.batches import sum_batches
from sylvamix.operators.lloyd import Progress, absorb
from sylvamix.operators.periods import MAX_PERIODS
from sylvamix.operators.records import is_ok, validate_records
from sylvamix.runtime import cached, collect_bounded, ensure_parallelism
from sylvamix.sources.output import Output
from sylvamix.sources.store import Table
from sylvamix.sources.tables import InputPaths
from sylvamix.streaming.merging import insert_if_absent, sum_by_key
from sylvamix.streaming.runner import (
    FILES_PER_BATCH,
    MISSING_DATE_SENTINEL,
    apply_stream,
    process_available_batches,
    read_stream,
)

LABEL_HOUR_TABLES = {
    "counts": Table(
        "sensor_id bigint, hour_start timestamp_ntz, label string, n bigint",
        sum_by_key("sensor_id", "hour_start", "label"),
    ),
    "rejected": Table("conn_id bigint, outcome string, line string"),
}
ALERT_TABLES = {
    "alerts": Table(
        "alert_id string, sensor_id bigint, captured_at timestamp_ntz, line string, "
        "center_id bigint, distance double, capture_day date",
        partition_by="capture_day",
    ),
}
POINT_SCHEMA = "features array<double>, n int"


def stream_connection_label_hours(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain connection counts per sensor, label and capture hour.

    Malformed lines and lines without a timestamp are written to the `rejected` table.
    """
    store = Output(spark, out, "stream_connection_label_hours").store(LABEL_HOUR_TABLES)

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = validate_records(
            parse_connections(batch_df), col("captured_at").isNotNull(), "time"
        )
        with cached(parsed_df.select(*batch_df.columns, "outcome", "label")) as df:
            store.add("rejected", df.filter(~is_ok()))
            count_cols = {"hour_start": hour_start("captured_at"), "n": lit(1)}
            store.add("counts", df.filter(is_ok()).withColumns(count_cols))

    apply_stream(
        read_stream(spark, data, "connection_lines", files_per_batch),
        store,
        process_batch,
    )
    return store.read("counts")


def stream_connection_alerts(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    center_set: str = "watch",
    scaling: str | None = None,
    min_distance: float = 10_000.0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise an alert for each connection farther than `min_distance` from every stored center.

    Alerts are deduplicated by sensor, timestamp and line, however late a replay arrives. They are
    partitioned by capture day, and each batch is checked only against the matching partitions.
    If the centers were fitted on standardized features, pass the path of their saved `scaling`.
    """
    store = Output(spark, out, "stream_connection_alerts").store(ALERT_TABLES)
    centers = read_centers(spark, data, center_set)
    rescale = read_scaling(spark, scaling)
    timestamp = col("captured_at").cast("string")
    alert_id = format_string(
        "%s/%s/%s", timestamp, "sensor_id", sha2("line", 256)
    ).alias("alert_id")
    capture_day = coalesce(day_of("captured_at"), lit(MISSING_DATE_SENTINEL)).alias(
        "capture_day"
    )

    def process_batch(batch_df: DataFrame) -> None:
        assigned_df = centers.assign(
            rescale(parse_connections(batch_df).filter(is_ok()))
        )
        outliers = assigned_df.filter(col("distance") > min_distance).select(
            alert_id,
            "sensor_id",
            "captured_at",
            "line",
            "center_id",
            "distance",
            capture_day,
        )
        with cached(outliers) as alerts:
            insert_if_absent(store, "alerts", alerts, "alert_id")

    apply_stream(
        read_stream(spark, data, "connection_lines", files_per_batch),
        store,
        process_batch,
    )
    return store.read("alerts").drop("alert_id", "capture_day")


def stream_kmeans_centers(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    center_set: str = "watch",
) -> DataFrame:
    """Update stored k-means centers with each day's connections, without reprocessing history.

    Each day's connections are assigned to the centers from before that day, and each center
    becomes the running mean of all points assigned to it. New lines are parsed once and staged
    under `arrivals`, partitioned by day. Pending days are then applied and checkpointed one at a
    time, oldest first, so a resumed run reads only the days still pending. Late records for an
    earlier day are applied when they arrive.
    """
    output = Output(spark, out, "stream_kmeans_centers")
    journal = output.journal("days", center_set=center_set)
    if not journal.last():
        initial_progress = Progress.start(read_centers(spark, data, center_set))
        journal.append({"batch_no": -1, "waiting": {}, **initial_progress.to_json()})

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = journal.last()
        staging_dir = f"arrivals/{uuid.uuid4().hex}"
        if batch_id <= state["batch_no"]:
            return
        valid_df = (
            parse_connections(ensure_parallelism(batch_df))
            .filter(is_ok())
            .dropna(subset="captured_at")
        )
        points = valid_df.select(
            day_of("captured_at").alias("day"), "features", lit(1).alias("n")
        )
        staged_df = output.table(
            staging_dir, points.hint("rebalance", "day"), partition_by=["day"]
        )
        for (day,) in collect_bounded(
            staged_df.select("day").distinct(), MAX_PERIODS, "days"
        ):
            state["waiting"].setdefault(day.isoformat(), []).append(
                f"{staging_dir}/day={day}"
            )
        journal.append(state | {"batch_no": batch_id})

    process_available_batches(
        read_stream(spark, data, "connection_lines", FILES_PER_BATCH),
        output.folder,
        stage_batch,
    )
    state = journal.last()
    progress = Progress.from_json(state)
    for day in sorted(state["waiting"]) if len(progress.centers) else ():
        partition_paths = map(output.path, state["waiting"].pop(day))
        points = spark.read.schema(POINT_SCHEMA).parquet(*partition_paths)
        (progress,) = absorb(partial(sum_batches, points), [progress])
        journal.append(state | progress.to_json())
    return progress.centers.coordinates(spark, progress.sizes)
