"""Ranking and percentiles that avoid processing a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    inline,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from sylvamix.functions.columns import ColumnOrName
from sylvamix.runtime import materialize

PERCENTILE_ACCURACY = 10_000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit map-side, so even a heavily skewed group shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum column for each entry in `amounts`, ordered by `order_by`.

    Rows are range-partitioned. Each partition is summed independently and offset by the total of
    the preceding partitions. The offsets are broadcast, one row per shuffle partition.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset = struct(
        *(zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in amounts)
    )
    joined_df = partitioned_df.join(
        broadcast(totals_df.select("_range", offset.alias("_offset"))), "_range"
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col("_offset")[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return joined_df.withColumns(running_totals).drop("_range", "_offset")


def with_global_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a consecutive 1-based row number as `place`. `order_by` must not produce ties."""
    return with_running_totals(df, order_by, {"place": lit(1)})


def lowest_percent(df: DataFrame, score: Column, key: str, percent: int) -> DataFrame:
    """Return exactly the lowest-scoring `percent` of rows, rounded up, breaking ties by `key`.

    An approximate percentile gives a guaranteed upper bound on the cutoff, so only rows up to that
    bound are sorted. `df` is scanned more than once.
    """
    upper_quantile = min(1.0, percent / 100 + 10 / PERCENTILE_ACCURACY)
    n_rows, upper_bound = df.agg(
        count("*"), percentile_approx(score, upper_quantile, PERCENTILE_ACCURACY)
    ).first()
    limit = (n_rows * percent + 99) // 100
    candidates_df = df.filter(score <= lit(upper_bound))
    return (
        with_global_rank(candidates_df, [score, key])
        .filter(col("place") <= limit)
        .drop("place")
    )


def upper_cutoff(df: DataFrame, value_col: str, percent: int) -> float | None:
    """Return the smallest value exceeded by at most `percent` of rows, or None if `df` is empty.

    Only distinct values at or above a conservative lower bound are sorted. `df` is scanned twice.
    """
    lower_quantile = max(0.0, 1 - percent / 100 - 10 / PERCENTILE_ACCURACY)
    n_rows, lower_bound = df.agg(
        count("*"), percentile_approx(value_col, lower_quantile, PERCENTILE_ACCURACY)
    ).first()
    tail_counts_df = (
        df.filter(col(value_col) >= lit(lower_bound)).groupBy(value_col).count()
    )
    cumulative_df = with_running_totals(
        tail_counts_df, [desc(value_col)], {"reached": col("count")}
    )
    n_above = col("reached") - col("count")
    return (
        cumulative_df.filter(n_above <= n_rows * percent // 100)
        .agg(F.min(value_col))
        .first()[0]
    )


def approx_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of `value_col`, with a rank error of at most 0.01%.

    The result has one row per group and `percent`, and includes the group size `n`.
    """
    quantiles = [percent / 100 for percent in percents]
    percentiles_df = df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        percentile_approx(value_col, quantiles, PERCENTILE_ACCURACY).alias(value_col),
    )
    pairs = arrays_zip(lit(list(percents)).alias("percent"), value_col)
    return percentiles_df.select(*group_cols, "n", inline(pairs))
