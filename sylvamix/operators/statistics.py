"""Value counts, moments and feature standardization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    grouping,
    lit,
    posexplode,
    when,
)

from sylvamix.functions import aggregates
from sylvamix.operators.ranking import with_global_rank
from sylvamix.runtime import (
    collect_bounded,
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

MAX_FEATURES = 10_000


def value_counts(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct value's count `n`, `share` of rows and rank (`place`) by descending count."""
    counts_df = df.groupBy(value_col).agg(count("*").alias("n"))
    counts_df, metrics = materialize_with_metrics(counts_df, n=F.sum("n"))
    share = (col("n") / lit(metrics["n"])).alias("share")
    ranked_df = with_global_rank(counts_df, [desc("n"), value_col])
    return ranked_df.select(value_col, "n", share, col("place").cast("int"))


def feature_moments(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `total`, `total_squares`, `mean` and `stddev` per `by` and feature index `pos`.

    `stddev` is the population standard deviation. It is computed incrementally, because deriving it
    from the two sums causes catastrophic cancellation for large values.
    """
    value = col("value")
    return (
        df.select(*by, posexplode("features").alias("pos", "value"))
        .groupBy(*by, "pos")
        .agg(
            count("*").alias("n"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("total_squares"),
            aggregates.mean(value).alias("mean"),
            aggregates.population_stddev(value).alias("stddev"),
        )
    )


def feature_profile(df: DataFrame, group_col: str) -> DataFrame:
    """Compute `n`, `mean`, `stddev` and the mean's z-score `mean_z` per group and feature `pos`.

    Per-group and overall moments are computed in a single scan.
    """
    moments_df = materialize(
        df.select(group_col, posexplode("features").alias("pos", "value"))
        .groupingSets([[group_col, "pos"], ["pos"]], group_col, "pos")
        .agg(
            (grouping(group_col) == 1).alias("is_overall"),
            count("*").alias("n"),
            aggregates.mean("value").alias("mean"),
            aggregates.population_stddev("value").alias("stddev"),
        )
    )
    scaler = Scaler.from_moments(moments_df.filter("is_overall"))
    overall_mean = get(lit(scaler.means).cast("array<double>"), "pos")
    overall_stddev = get(lit(scaler.deviations).cast("array<double>"), "pos")
    mean_z = when(
        overall_stddev > 0, (col("mean") - overall_mean) / overall_stddev
    ).otherwise(0.0)
    return (
        moments_df.filter(~col("is_overall"))
        .drop("is_overall")
        .withColumn("mean_z", mean_z)
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the mean and population standard deviation of each feature."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Fit a scaler to the `features` column in a single pass."""
        return cls.from_moments(feature_moments(df))

    @classmethod
    def from_moments(cls, moments_df: DataFrame) -> "Scaler":
        """Build a scaler from a DataFrame with `pos`, `mean` and `stddev` columns."""
        stats_df = moments_df.select("pos", "mean", "stddev")
        rows = sorted(collect_bounded(stats_df, MAX_FEATURES, "features"))
        return cls([row["mean"] for row in rows], [row["stddev"] for row in rows])

    def steadied(self) -> "Scaler":
        """Return a copy rounded at the 12th significant digit of each standard deviation.

        Use it before fitting a model: the low-order bits depend on summation order and could make
        the fit nondeterministic.
        """
        decimals = [
            11 - math.floor(math.log10(stddev or 1)) for stddev in self.deviations
        ]
        return Scaler(
            [*map(round, self.means, decimals)],
            [*map(round, self.deviations, decimals)],
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace `features` with z-scores. Zero-variance features are only centered."""
        # Build one SQL expression to avoid several JVM calls per feature.
        z_scores_sql = ", ".join(
            f"(features[{pos}] - double('{mean}')) / double('{stddev or 1.0}')"
            for pos, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        )
        return df.withColumn(
            "features", expr(f"array({z_scores_sql})").cast("array<double>")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the scaler to a DataFrame that `from_moments` can read."""
        rows = zip(range(len(self.means)), self.means, self.deviations)
        return create_small_dataframe(
            spark, rows, "pos int, mean double, stddev double"
        )


def standardize_features(df: DataFrame) -> DataFrame:
    """Fit a scaler to `df` and replace `features` with z-scores. `df` is scanned twice."""
    return Scaler.fit(df).standardize(df)


def group_moments(
    df: DataFrame, value_col: str, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `weight`, `mean` and population `variance` of `value_col` per `by` and group.

    `weight` is the group's fraction of the rows with the same `by` key. `group_col` should have low
    cardinality, such as passed/failed, while `by` may have any cardinality.
    """
    return with_weight(partial_moments(df, value_col, [*by, group_col]), by).select(
        *by, group_col, "n", "weight", "mean", "variance"
    )


def with_weight(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `weight`, each row's fraction of the total `n` for its `by` key. Assumes few rows per key."""
    return counts_df.withColumn(
        "weight", col("n") / F.sum("n").over(Window.partitionBy(*by))
    )


def partial_moments(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute `n`, `mean`, `variance`, `low` and `high` per key, for merging with `pool_moments`."""
    return df.groupBy(*keys).agg(
        count("*").alias("n"),
        aggregates.mean(value_col).alias("mean"),
        aggregates.variance(value_col).alias("variance"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )


def pool_moments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `partial_moments` rows into overall moments per key. Assumes few rows per key.

    The variance is the sum of the within-group and between-group variances, which avoids
    catastrophic cancellation.
    """
    n = col("n")
    key_window = Window.partitionBy(*keys)
    pooled_mean = F.sum(n * col("mean")).over(key_window) / F.sum(n).over(key_window)
    mean_sq_deviation = col("variance") + (col("mean") - col("pooled_mean")) ** 2
    is_constant = F.min("low") == F.max("high")
    return (
        parts.withColumn("pooled_mean", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            when(is_constant, F.min("low"))
            .otherwise(F.max("pooled_mean"))
            .alias("mean"),
            when(is_constant, 0.0)
            .otherwise(F.sum(n * mean_sq_deviation) / F.sum(n))
            .alias("variance"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
