from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id

from sylvamix import runtime


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(cluster_session)


def test_checkpoints_use_configured_dir(spark):
    runtime.materialize(spark.range(1))

    assert runtime.get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert runtime.get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_ensure_parallelism_only_repartitions_underpartitioned_input(spark):
    df = spark.range(100, numPartitions=64)

    assert runtime.ensure_parallelism(df) is df
    assert runtime.partition_count(
        runtime.ensure_parallelism(df.coalesce(1))
    ) == runtime.task_slots(df)


def test_partition_size_stays_bounded_as_input_grows(spark, out, monkeypatch):
    monkeypatch.setattr(runtime, "STORED_BYTES_PER_TASK", 2**14, raising=False)

    def get_max_partition_rows(n_rows):
        df = spark.range(n_rows, numPartitions=1).withColumn("text", md5(F.hex("id")))
        df.write.parquet(f"{out}/{n_rows}")
        repartitioned_df = runtime.shrink_and_repartition(
            spark.read.parquet(f"{out}/{n_rows}"), "id"
        )
        return (
            repartitioned_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_partition_rows(20_000) < 2 * get_max_partition_rows(2_000)


@pytest.mark.parametrize("slots", [2, 500])
@pytest.mark.parametrize(
    ("n_rows", "n_fits", "partitions"),
    [(0, 1, 1), (25, 1, 3), (150, 1, 8), (150, 2, 4), (2000, 2, 20)],
)
def test_partition_count_is_independent_of_task_slots(
    spark, monkeypatch, slots, n_rows, n_fits, partitions
):
    monkeypatch.setattr(runtime, "task_slots", lambda df: slots)

    repartitioned_df = runtime.repartition_deterministically(
        spark.range(10), col("id"), n_rows, range(10, 100), n_fits
    )

    assert runtime.partition_count(repartitioned_df) == partitions


def test_collect_bounded_raises_when_limit_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        runtime.collect_bounded(spark.range(4), 3, "things")
