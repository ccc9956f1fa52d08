"""Load, decode, split and profile land plots before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from sylvamix.datasets import cover
from sylvamix.functions.vectors import select_elements
from sylvamix.operators.cuts import find_best_splits
from sylvamix.operators.ranking import approx_percentiles
from sylvamix.operators.records import is_ok, load_records
from sylvamix.runtime import DEFAULT_SEED
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths


def cover_load(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse plot lines into a typed table and quarantine invalid lines with a reason.

    Returns one row per line, with an `outcome` of 'empty', 'width', 'number', 'class' or 'ok'.
    Only 'ok' rows have a `label` and 54 `features`. With `strict`, any invalid line fails the job.
    """
    output = Output(spark, out, "cover_load")
    plots = cover.read_plots(spark, data)
    return load_records(plots, ["plot_id"], ["label", "features"], output, strict)


def cover_decode_categories(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Decode one-hot blocks into category codes, reducing each plot from 54 features to 12.

    A code is the index of the first 1 in its block, or -1 if there is none.
    """
    plots = cover.decode_categories(cover.read_plots(spark, data).filter(is_ok()))
    return plots.select("plot_id", "area_code", "soil_code", "features", "label")


def cover_random_split(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    split: tuple[float, ...] = cover.SPLIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split plots into training, validation and test sets for reuse by downstream jobs.

    Each set is written with its features to the partition `plots/subset=<name>`. The split is
    deterministic: a plot's subset depends only on its ID and the seed.
    """
    plots = (
        cover.read_plots(spark, data)
        .filter(is_ok())
        .select("plot_id", "label", "features")
    )
    output = Output(spark, out, "cover_random_split")
    saved_plots = output.table(
        "plots", cover.split_plots(plots, split, seed), partition_by=["subset"]
    )
    return saved_plots.drop("features")


def cover_feature_percentiles(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Estimate percentiles 1 to 99 of each numeric feature for equal-frequency binning."""
    values = posexplode(select_elements("features", cover.MEASUREMENTS)).alias(
        "pos", "cut"
    )
    measurements = cover.read_plots(spark, data).filter(is_ok()).select(values)
    percentiles = approx_percentiles(measurements, ["pos"], "cut", range(1, 100))
    return percentiles.select("pos", "percent", col("n").alias("n_rows"), "cut")


def cover_feature_gains(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute the information gain of each feature's best single split.

    Returns one row per feature and impurity measure. Constant features get gain 0 and no threshold.
    """
    return find_best_splits(
        cover.read_plots(spark, data).filter(is_ok()), cover.N_CLASSES
    )
