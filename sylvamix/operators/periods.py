"""Iteration over a DataFrame by time period."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count

from sylvamix.runtime import collect_bounded
from sylvamix.sources.output import Output

MAX_PERIODS = 100_000


def iter_periods(
    df: DataFrame, period_start: Column, *agg_exprs: Column
) -> Iterator[tuple[Row, DataFrame]]:
    """Yield a summary row and a DataFrame for each period, in chronological order.

    The summary holds the `start` date, the row count `n_staged` and the results of `agg_exprs`.
    Rows with a null period are dropped. The rest are staged once, partitioned by period, so that
    each period scans only its own partition.
    """
    dated_df = (
        df.withColumn("start", period_start)
        .dropna(subset="start")
        .hint("rebalance", "start")
    )
    staged_df = Output.scratch(df.sparkSession).table(
        "periods", dated_df, partition_by=["start"]
    )
    summary_df = staged_df.groupBy("start").agg(
        count("*").alias("n_staged"), *agg_exprs
    )
    for period in sorted(collect_bounded(summary_df, MAX_PERIODS, "periods")):
        yield period, staged_df.filter(col("start") == period["start"]).drop("start")
