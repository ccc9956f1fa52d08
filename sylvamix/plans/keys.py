"""Deterministic surrogate keys for input files without an ID column."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sylvamix.datasets.cover import SPLIT, SUBSETS
from sylvamix.operators.sampling import in_sample, random_split
from sylvamix.runtime import DEFAULT_SEED
from sylvamix.sources.keys import with_content_keys
from sylvamix.sources.tables import InputPaths, read_unkeyed

KEY_COLUMNS = {
    "cover_lines": "plot_id",
    "connection_lines": "conn_id",
    "reading_lines": "reading_id",
}


def raw_line_keys(
    spark: SparkSession,
    data: InputPaths,
    *,
    split: tuple[float, ...] = SPLIT,
    fraction: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each input line a deterministic key, subset and sample membership flag.

    These depend only on `source`, `line` and `copy_no` (its index among duplicate lines). `row_key`
    is the ID that every job assigns to the line when reading raw files and uses to split the data.
    """

    def read_with_keys(table: str) -> DataFrame:
        lines = read_unkeyed(spark, data, table).fillna("")
        return with_content_keys(lines, KEY_COLUMNS[table]).select(
            lit(table), "line", "copy_no", KEY_COLUMNS[table]
        )

    keyed_df = reduce(DataFrame.union, map(read_with_keys, KEY_COLUMNS)).toDF(
        "source", "line", "copy_no", "row_key"
    )
    subset = random_split("row_key", dict(zip(SUBSETS, split, strict=True)), seed)
    is_sampled = in_sample("row_key", fraction, seed + 1)
    return keyed_df.withColumns({"subset": subset, "in_sample": is_sampled})
