"""Incremental ingestion into a store from a file stream or a backlog of batch deliveries."""

import posixpath
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from sylvamix.functions.times import period_start
from sylvamix.operators.periods import iter_periods
from sylvamix.runtime import ensure_parallelism
from sylvamix.sources.files import FileSystemClient
from sylvamix.sources.store import Store
from sylvamix.sources.tables import SCHEMAS, InputPaths, table_path

FILES_PER_BATCH = 1_000
MISSING_DATE_SENTINEL = date(1970, 1, 1)

# Callback that writes one batch's changes to the store.
UpdateFn = Callable[[DataFrame], object]


def read_stream(
    spark: SparkSession,
    input_paths: InputPaths,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet input with its declared schema, picking up new files as they arrive."""
    path = table_path(input_paths, table)
    if FileSystemClient(spark).is_file(path):
        # The file source only accepts directories and globs, so wrap the file name in a glob.
        path = posixpath.join(
            posixpath.dirname(path), f"{{{posixpath.basename(path)}}}"
        )
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def process_available_batches(
    stream: DataFrame, folder: str, on_batch: Callable[[DataFrame, int], object]
) -> None:
    """Call `on_batch` for each available micro-batch. A restart may replay the last batch."""
    writer = stream.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()


def apply_stream(stream: DataFrame, store: Store, update_fn: UpdateFn) -> None:
    """Apply every new micro-batch of `stream` to `store` exactly once."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.apply("stream", batch_id, lambda: update_fn(ensure_parallelism(batch_df)))

    process_available_batches(stream, store.folder, on_batch)


def apply_deliveries(
    df: DataFrame,
    key: str,
    time_col: str,
    period_days: int,
    store: Store,
    update_fn: UpdateFn,
) -> None:
    """Split `df` by `time_col` into deliveries of `period_days` days and commit each separately.

    A delivery is skipped if its row count and key checksum are unchanged since it was last applied.
    A changed delivery is reapplied in full, so `update_fn` must ignore rows already in the store.
    """
    delivery_start = coalesce(
        period_start(time_col, period_days), lit(MISSING_DATE_SENTINEL)
    )
    for period, batch_df in iter_periods(
        df, delivery_start, F.sum(F.hash(key)).alias("checksum")
    ):
        version = f"{period['n_staged']}:{period['checksum']}"
        store.apply(period["start"].isoformat(), version, partial(update_fn, batch_df))
