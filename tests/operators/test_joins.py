import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, repeat, struct, when

from sylvamix.operators import joins
from tests.support.compare import assert_same_rows
from tests.support.plans import physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and some are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 40)
    return spark.range(600).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(30).select(
        col("id").alias("key"), (100 - col("id")).alias("count")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("frequency", [None, "count"])
def test_lookup_above_broadcast_limit_matches_plain_join(
    skewed, table, monkeypatch, how, frequency
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 50)

    joined_df = joins.Lookup.of(table, "key", frequency).attach(skewed, how)

    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(table, "key", how).toArrow())


def test_small_table_is_broadcast(skewed, table):
    assert "BroadcastHashJoin" in physical_plan(
        joins.Lookup.of(table, "key").attach(skewed)
    )


def test_size_estimate_includes_nested_values(spark):
    texts = array(struct(repeat(lit("é"), 500)))

    assert (
        10_000
        < joins.Lookup.of(spark.range(10).withColumn("t", texts), "id").n_bytes
        < 11_000
    )


def test_salting_bounds_hot_key_tile_size_on_both_sides(skewed):
    right_df = skewed.withColumnRenamed("id", "other_id")

    for salted_df in joins.tile(skewed, right_df, "key", rows_per_tile=50):
        assert (
            salted_df.groupBy("key", "tile").count().agg(F.max("count")).first()[0] < 75
        )
    joined_df = joins.salted_join(skewed, right_df, "key", rows_per_tile=50)
    assert_same_rows(joined_df, skewed.join(right_df, "key").toArrow())
