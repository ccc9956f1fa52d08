import pytest
from pyspark.sql.functions import col, desc

from sylvamix.operators.ranking import (
    lowest_percent,
    with_running_totals,
    top_per_group,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import physical_plan, setting


def test_running_totals_accumulate_across_range_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        totals_df = with_running_totals(
            spark.range(500), [desc("id")], {"sum": col("id")}
        )

        assert_same_rows(totals_df, [(i, sum(range(i, 500))) for i in range(500)])


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, []), (1, [0]), (200, [0, 2]), (201, [0, 2, 4])]
)
def test_lowest_percent_breaks_ties_by_key(spark, n_rows, expected):
    lowest_df = lowest_percent(spark.range(n_rows), col("id") % 2, "id", 1)

    assert sorted(row.id for row in lowest_df.collect()) == expected


def test_top_rows_are_limited_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(50).withColumn("odd", col("id") % 2), ["odd"], ["id"], 2
    )

    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
