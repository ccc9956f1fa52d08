"""Utilities for checkpointing, caching, parallelism and moving small data to and from the driver."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
DEFAULT_SEED = 42
MAX_CONCURRENT_JOBS = 8
TASKS_PER_SLOT = 3
TASKS_PER_SMALL_FIT = 8

# A word count task needs roughly 40 times the on-disk size of its text in memory.
STORED_BYTES_PER_TASK = 4 * 2**20
MAX_TASKS_PER_SPLIT = 64

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sylvamix-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_partitioning(frame: DataFrame) -> DataFrame:
    """Materialize `frame`, preserving its partitioning and sort order to avoid downstream shuffles.

    Checkpointing an adaptive plan loses both, so AQE is disabled and `frame` must set its own
    partitioning.
    """
    conf = frame.sparkSession.conf
    previous_aqe_setting = conf.get(AQE_ENABLED_KEY)
    conf.set(AQE_ENABLED_KEY, "false")
    try:
        return materialize(frame.select("*"))
    finally:
        conf.set(AQE_ENABLED_KEY, previous_aqe_setting)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `frame` and return it with aggregate metrics computed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(frame, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within a `with` block, unpersisting it on exit unless it was already cached."""
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def partition_count(frame: DataFrame) -> int:
    """Return the number of partitions in a scan or materialized DataFrame."""
    return frame.rdd.getNumPartitions()


def input_split_count(frame: DataFrame) -> int:
    """Return the number of splits in the primary (first) input of `frame`, without running a job.

    Calling `getNumPartitions` on a DataFrame with a join or shuffle would execute those stages.
    """
    node = frame._jdf.queryExecution().sparkPlan()
    while node.children().nonEmpty():
        if node.nodeName() in ("Coalesce", "Exchange"):
            return node.outputPartitioning().numPartitions()
        node = node.children().head()
    return node.execute().getNumPartitions()


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the primary input's size in bytes: exact for files, often far too high otherwise."""
    source = frame._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    return int(str(source.stats().sizeInBytes()))


def task_slots(frame: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return frame.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_underpartitioned(scan: DataFrame) -> bool:
    """Return whether a scan has too few splits to keep the cores busy."""
    return 2 * input_split_count(scan) <= task_slots(scan)


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits; otherwise return it unchanged."""
    return scan.repartition(task_slots(scan)) if is_underpartitioned(scan) else scan


def shrink_and_repartition(
    scan: DataFrame,
    key: str,
    shrink_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply `shrink_fn` and partition by a unique `key`, so per-key operations need no shuffle.

    `shrink_fn` runs first to reduce shuffle size, unless the scan is underpartitioned.
    The partition count scales with the input to keep partition size stable.
    """
    n_splits = input_split_count(scan)
    n_partitions_by_size = estimate_input_bytes(scan) // STORED_BYTES_PER_TASK + 1
    n_partitions = max(
        task_slots(scan),
        n_splits,
        min(n_partitions_by_size, MAX_TASKS_PER_SPLIT * n_splits),
    )
    if is_underpartitioned(scan):
        return shrink_fn(scan.repartition(n_partitions, key))
    return shrink_fn(scan).repartition(n_partitions, key)


def repartition_deterministically(
    frame: DataFrame, key: Column, n_rows: int, rows_per_task: range, n_fits: int = 1
) -> DataFrame:
    """Partition and sort by `key` independently of cluster size, so seeded fits are reproducible.

    An iterative fit incurs overhead per partition on every iteration, so `n_fits` concurrent fits
    share `TASKS_PER_SMALL_FIT` tasks, subject to the partition size bounds in `rows_per_task`.
    """
    target_partitions = math.ceil(TASKS_PER_SMALL_FIT / n_fits)
    min_partitions = math.ceil(n_rows / rows_per_task.stop)
    max_partitions = math.ceil(n_rows / rows_per_task.start)
    return frame.repartition(
        max(min(target_partitions, max_partitions), min_partitions, 1), key
    ).sortWithinPartitions(key)


def run_concurrently(
    shared_df: DataFrame, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    Each call launches Spark jobs that read `shared_df`, and the pool is sized to keep all cores
    busy. If one call saturates the cluster, as on large data, calls run sequentially so that only
    one working copy of the data is cached at a time.
    """
    target_concurrency = math.ceil(
        TASKS_PER_SLOT * task_slots(shared_df) / max(partition_count(shared_df), 1)
    )
    inherit_session = inheritable_thread_target(shared_df.sparkSession)
    pool = ThreadPoolExecutor(min(target_concurrency, MAX_CONCURRENT_JOBS))
    try:
        futures = [pool.submit(inherit_session(func), item) for item in items]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `frame` to the driver, raising `ValueError` if it has more than `limit` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}: too many for one model")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side `rows`, using Arrow to avoid Python worker tasks."""
    spark_schema = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(spark_schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(spark_schema)), spark_schema
    )
