from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from sylvamix.llm.frames import SHUFFLE_CLEANUP, aggregate_by_key, short_lived_shuffles
from sylvamix.runtime import materialize
from tests.support.plans import setting


def test_aggregate_by_key_allows_skew_join_splitting(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100).alias("key")
    skewed_df = spark.range(30_000, numPartitions=4).select(
        key, xxhash64("id").alias("load")
    )

    def collect_hot_key_rows(counts_df):
        joined_df = skewed_df.join(counts_df, "key").withColumn(
            "task", spark_partition_id()
        )
        return joined_df.toArrow().to_pandas().query("key == -1")

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
        ),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"),
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
    ):
        split_pdf = collect_hot_key_rows(
            aggregate_by_key(skewed_df, "key", count("*").alias("count"))
        )
        baseline_pdf = collect_hot_key_rows(skewed_df.groupBy("key").count())

    assert (
        split_pdf["count"].tolist()
        == baseline_pdf["count"].tolist()
        == [10_000] * 10_000
    )
    assert split_pdf["task"].nunique() == 4 and baseline_pdf["task"].nunique() == 1


def test_materialized_results_are_readable_after_shuffle_cleanup(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)

    with short_lived_shuffles(spark):
        materialized_df = materialize(spark.range(100).groupBy(col("id") % 7).count())

    assert (
        materialized_df.count() == 7
        and spark.conf.get(SHUFFLE_CLEANUP) == original_setting
    )
