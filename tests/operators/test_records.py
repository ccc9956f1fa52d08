import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sylvamix.operators.records import load_records, parse_records, keep_valid_records
from sylvamix.runtime import create_small_dataframe
from sylvamix.sources.output import Output
from tests.support.plans import physical_plan


def parse_lines(spark, lines, **parse_options):
    records_df = parse_records(
        create_small_dataframe(spark, zip(lines), "line string"), **parse_options
    )
    return [(row.outcome, row["values"]) for row in records_df.collect()]


def test_all_fields_are_numeric_by_default(spark):
    assert parse_lines(spark, ["1,2,,", "3", "1,,2", ""]) == [
        ("ok", [1, 2]),
        ("ok", [3]),
        ("number", None),
        ("empty", None),
    ]


def test_only_selected_fields_must_be_numeric(spark):
    assert parse_lines(spark, ["7,x,5,some text", "7,8", "x,1,2"], numeric=[0, 2]) == [
        ("ok", [7, 5]),
        ("width", None),
        ("number", None),
    ]


def test_field_count_is_validated_before_numeric_values(spark):
    assert parse_lines(spark, ["x,y,z"], widths=[2]) == [("width", None)]


def test_strict_mode_accepts_clean_input(spark):
    records_df = parse_records(
        create_small_dataframe(spark, [(1, "4,5")], "id int, line string")
    )

    loaded_df = load_records(
        records_df, ["id"], ["values"], Output.scratch(spark), strict=True
    )

    assert loaded_df.collect() == [(1, "ok", [4, 5])]


@pytest.mark.parametrize(
    ("good", "bad"), [(["4,5", "6"], ["x"]), ([], ["x"]), ([], [])]
)
def test_validated_records_are_counted_and_support_column_pruning(
    spark, out, good, bad
):
    lines_df = create_small_dataframe(
        spark, enumerate(good + bad), "id int, line string"
    ).repartition(2)

    valid_df = keep_valid_records(
        parse_records(lines_df), ["id"], ["values"], Output(spark, out, "screening")
    )

    ids_df = valid_df.select("id")
    counts = json.loads(Path(out, "line_counts.json").read_text())
    assert sorted(row.id for row in ids_df.collect()) == list(range(len(good)))
    assert pq.read_table(f"{out}/rejected")["line"].to_pylist() == bad
    assert counts == {"accepted": len(good), "rejected": len(bad)}
    assert "ReadSchema: struct<id:int,outcome:string>" in physical_plan(ids_df)
