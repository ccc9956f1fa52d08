"""Land plots labelled by forest cover type, prediction requests, and the stored forest model.

A plot has 55 numeric fields: ten measurements, a one-hot area, a one-hot soil type and a class from
1 to 7. A request has 12: the ten measurements, the area code and the soil code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, least, when

from sylvamix.functions.fields import is_integer_in_range
from sylvamix.functions.vectors import decode_one_hot, select_elements
from sylvamix.operators.forest import Forest
from sylvamix.operators.records import (
    is_ok,
    parse_records,
    validate_records,
    keep_valid_records,
)
from sylvamix.operators.sampling import random_split
from sylvamix.operators.trees import FeatureLayout
from sylvamix.runtime import ensure_parallelism
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths, read_table

MEASUREMENTS = range(0, 10)
AREA = range(10, 14)
SOIL = range(14, 54)
CLASS = 54
N_CLASSES = 7

ONE_HOT = FeatureLayout(n_features=54, n_classes=N_CLASSES)
CATEGORICAL = FeatureLayout(
    n_features=12, n_classes=N_CLASSES, categories={10: len(AREA), 11: len(SOIL)}
)

SUBSETS = ("train", "validation", "test")
SPLIT = (0.8, 0.1, 0.1)


def parse_plots(lines: DataFrame) -> DataFrame:
    """Add `outcome`, the 54 `features` and the `label`, which is the class minus 1."""
    cover_class = col("values")[CLASS]
    records = parse_records(lines, [CLASS + 1])
    return validate_records(
        records, is_integer_in_range(cover_class, 1, N_CLASSES), "class"
    ).select(
        *lines.columns,
        "outcome",
        (cover_class - 1).try_cast("int").alias("label"),
        select_elements("values", range(CLASS)).alias("features"),
    )


def decode_categories(plots: DataFrame) -> DataFrame:
    """Decode the one-hot blocks into category codes, reducing `features` to 12 values.

    The original 54 values are kept as `one_hot`. A block without a 1 decodes to -1.
    """
    codes = array("area_code", "soil_code").cast("array<double>")
    return (
        plots.withColumnRenamed("features", "one_hot")
        .withColumn("area_code", decode_one_hot("one_hot", AREA))
        .withColumn("soil_code", decode_one_hot("one_hot", SOIL))
        .withColumn("features", concat(select_elements("one_hot", MEASUREMENTS), codes))
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Add `outcome` and the 12 `features`, which are null for a malformed request."""
    records = parse_records(lines, [CATEGORICAL.n_features])
    for pos, n_codes in CATEGORICAL.categories.items():
        records = validate_records(
            records, is_integer_in_range(col("values")[pos], 0, n_codes - 1), "code"
        )
    features = when(is_ok(), col("values")).alias("features")
    return records.select(*lines.columns, "outcome", features)


def read_plots(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Read and parse `cover_lines`, including invalid lines."""
    return parse_plots(ensure_parallelism(read_table(spark, data, "cover_lines")))


def read_decoded_plots(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Read plots decoded to 12 features. A one-hot block without a 1 gives outcome 'one_hot'."""
    decoded = decode_categories(read_plots(spark, data))
    return validate_records(decoded, least("area_code", "soil_code") >= 0, "one_hot")


def read_requests(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Read and parse `cover_requests`, including invalid lines."""
    return parse_requests(ensure_parallelism(read_table(spark, data, "cover_requests")))


def read_stored_forest(spark: SparkSession, data: InputPaths) -> Forest:
    """Load the forest model from `cover_trees`."""
    return Forest.from_table(
        read_table(spark, data, "cover_trees"), CATEGORICAL.n_features
    )


def validate_plots(plots: DataFrame, output: Output, *columns: str) -> DataFrame:
    """Return `plot_id`, `label`, `features` and `columns` of the valid plots, for multi-pass jobs.

    Invalid lines are counted and quarantined in `output`.
    """
    return keep_valid_records(
        plots, ["plot_id"], ["label", "features", *columns], output
    )


def split_plots(plots: DataFrame, split: tuple[float, ...], seed: int) -> DataFrame:
    """Assign each plot to a `subset`, deterministically for a given `split` and `seed`."""
    weights = dict(zip(SUBSETS, split, strict=True))
    return plots.withColumn("subset", random_split("plot_id", weights, seed))
