import gzip
from collections import Counter

import pytest

from sylvamix.datasets.cover import SPLIT, split_plots
from sylvamix.plans import keys
from sylvamix.runtime import DEFAULT_SEED
from sylvamix.sources import exports
from sylvamix.sources.output import Output
from sylvamix.sources.tables import read_table
from tests.support.brute_force import is_within_binomial_tolerance
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import make_export_xml, page
from tests.support.plans import setting
from tests.support.tables import read_input


def test_lines_read_from_directory_have_unique_ids_and_full_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"1,2\r\n1,2\n\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"3,4"))

    rows = read_table(spark, {"reading_lines": tmp_path}, "reading_lines").collect()

    assert sorted(row.line for row in rows) == ["", "1,2", "1,2", "3,4"]
    assert len({row.reading_id for row in rows}) == 4
    assert {(row.machine_id, row.received_at) for row in rows} == {(None, None)}


def test_row_keys_are_independent_of_file_layout(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr("sylvamix.sources.keys.COPIES_PER_RUN", 2)
    inputs = {}
    for table in keys.KEY_COLUMNS:
        lines = [line or "" for line in read_input(data, table)["line"].to_pylist()][
            ::-1
        ]
        inputs[table] = tmp_path / table
        inputs[table].mkdir()
        for part in range(2):
            (inputs[table] / f"{part}.csv").write_text(
                "".join(f"{x}\n" for x in lines[part::2])
            )

    expected_df = keys.raw_line_keys(spark, data)

    assert_same_rows(keys.raw_line_keys(spark, inputs), expected_df.toArrow())
    cover_keys_df = expected_df.filter("source = 'cover_lines'").select(
        "row_key", "line", "subset"
    )
    plots_df = split_plots(
        read_table(spark, inputs, "cover_lines"), SPLIT, DEFAULT_SEED
    )
    assert_same_rows(plots_df, cover_keys_df.collect())


def test_duplicate_lines_are_numbered_and_split_independently(spark, tmp_path):
    (tmp_path / "flood.csv").write_text("1,2\n" * 25_000)

    rows = (
        keys.raw_line_keys(spark, dict.fromkeys(keys.KEY_COLUMNS, tmp_path))
        .toArrow()
        .to_pylist()
    )

    assert Counter(row["copy_no"] for row in rows) == dict.fromkeys(range(1, 25_001), 3)
    assert len({row["row_key"] for row in rows}) == len(rows)
    sample_counts = Counter(row["subset"] for row in rows if row["in_sample"])
    assert is_within_binomial_tolerance(sample_counts["train"], len(rows), 0.8 * 0.05)
    assert is_within_binomial_tolerance(sample_counts["test"], len(rows), 0.1 * 0.05)


def test_stop_words_preserve_whitespace_and_case(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("the\nThe\nthe\n and\n")

    words = read_table(
        spark, {"stop_words": tmp_path / "stop.txt"}, "stop_words"
    ).collect()

    assert sorted(row.word for row in words) == [" and", "The", "the"]


def test_missing_input_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="cover_trees"):
        read_table(spark, {}, "cover_trees")


def test_page_order_is_preserved_across_input_splits(spark, tmp_path):
    pages = [page("wörd " * page_no, f"Page {page_no}") for page_no in range(60)]
    (tmp_path / "wiki.xml").write_text(make_export_xml(*pages), encoding="utf-8")

    with setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        records = (
            exports.read_export_records(spark, str(tmp_path))
            .orderBy("page_no")
            .collect()
        )
        malformed_files = exports.find_broken_files(spark, str(tmp_path)).collect()

    assert [(row.page_no, row.xml) for row in records] == list(enumerate(pages))
    assert malformed_files == []


def test_existing_outputs_are_not_overwritten(spark, out):
    output = Output(spark, out, "test")
    output.table("numbers", spark.range(1))
    output.report("figures", {})

    with pytest.raises(Exception, match="already exists"):
        output.table("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        output.report("figures", {})


def test_resume_rejects_mismatched_job_or_settings(spark, out):
    Output(spark, out, "fit").journal("steps", k=2).append({"step": 1})

    assert Output(spark, out, "fit").journal("steps", k=2).last() == {"step": 1}
    for job, k in [("fit", 3), ("other", 2)]:
        with pytest.raises(ValueError, match="holds a run"):
            Output(spark, out, job).journal("steps", k=k)
