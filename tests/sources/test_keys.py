"""Tests for content keys of raw lines and pages, and their shuffle cost. All data is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from sylvamix.datasets import cover, wiki
from sylvamix.operators import bloom
from sylvamix.operators.bloom import BloomFilter
from sylvamix.plans.text.pages import wiki_dump_pages, wiki_plain_text
from sylvamix.runtime import create_small_dataframe
from sylvamix.sources.exports import read_export_pages
from sylvamix.sources.keys import with_content_keys
from sylvamix.sources.tables import read_table, read_unkeyed
from sylvamix.sources.text import read_lines
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import make_export_xml, page
from tests.support.plans import (
    get_shuffle_columns,
    no_jobs,
    physical_plan,
    measure_shuffle_bytes,
)

N_FILES = 4
LINES = [random.Random(seed).randbytes(1000).hex() for seed in range(400)]
DIGEST_BYTES = 32 * len(LINES)


def write_files(directory, records, serialize="\n".join):
    directory.mkdir(exist_ok=True)
    for part in range(N_FILES):
        (directory / f"{part}.txt").write_text(serialize(records[part::N_FILES]))
    return str(directory)


def write_exports(directory, texts):
    return write_files(
        directory, [page(text) for text in texts], lambda pages: make_export_xml(*pages)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "N_WORDS", 1000)
    bloom_filter = BloomFilter.of(spark.range(4000), xxhash64("id"))

    unmatched_df, matched_df = bloom_filter.split(spark.range(104_000), xxhash64("id"))

    assert bloom_filter.words.count() <= 1000
    assert (
        matched_df.filter("id < 4000").count() == 4000
        and 99_000 < unmatched_df.count() < 100_000
    )
    assert unmatched_df.union(matched_df).count() == 104_000


@pytest.mark.parametrize("n_words", [1, bloom.N_WORDS], ids=["saturated", "roomy"])
def test_duplicates_are_numbered_regardless_of_filter_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(bloom, "N_WORDS", n_words)
    monkeypatch.setattr("sylvamix.sources.keys.COPIES_PER_RUN", 3)
    lines = [
        *map(str, random.Random(0).choices(range(300), k=500)),
        None,
        None,
        "",
        *["a"] * 11,
    ]

    keyed_rows = with_content_keys(
        create_small_dataframe(spark, zip(lines), "line string"), "key"
    ).collect()

    expected = {
        (line, n + 1) for line, count in Counter(lines).items() for n in range(count)
    }
    assert {(row.line, row.copy_no) for row in keyed_rows} == expected
    assert len({row.key for row in keyed_rows}) == len(keyed_rows) == len(lines)


def test_line_keys_are_stable_when_duplicates_are_added(spark, tmp_path):
    before = read_lines(spark, write_files(tmp_path / "before", LINES[:9])).collect()
    after = read_lines(
        spark, write_files(tmp_path / "after", LINES[:9] + LINES[5:12])
    ).collect()

    assert set(before) < set(after) and len(after) == 16


def test_only_duplicate_lines_are_shuffled_once_per_task(spark, tmp_path):
    baseline_bytes = measure_shuffle_bytes(
        read_lines(spark, write_files(tmp_path / "unique", LINES))
    )
    skewed_df = read_lines(
        spark, write_files(tmp_path / "flooded", LINES + LINES[:1] * 200)
    )

    assert baseline_bytes <= DIGEST_BYTES
    assert (
        0
        < measure_shuffle_bytes(skewed_df)
        < DIGEST_BYTES + (N_FILES + 1) * len(LINES[0])
    )


def test_xml_of_unique_pages_is_not_shuffled(spark, tmp_path):
    texts = [*LINES[:-1], LINES[0]]
    data = dict.fromkeys(["wiki_pages", "wiki_dumps"], write_exports(tmp_path, texts))

    assert (
        0
        < measure_shuffle_bytes(wiki_plain_text(spark, data))
        < DIGEST_BYTES + 3 * len(LINES[0])
    )
    numbered_df = wiki_dump_pages(spark, data)
    shuffle_columns = set().union(*get_shuffle_columns(numbered_df))
    assert "title" in shuffle_columns and not shuffle_columns & {"xml", "text", "value"}
    assert Counter(row.page_no for row in numbered_df.collect()) == dict.fromkeys(
        range(100), N_FILES
    )


def test_duplicate_and_malformed_pages_get_unique_keys(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        make_export_xml(page("x"), page("y"), "<page><title>", page("x"))
    )
    (tmp_path / "b.xml").write_text(make_export_xml(page("x"))[:-20])

    rows = read_export_pages(spark, str(tmp_path)).collect()

    assert Counter(row.xml for row in rows) == {page("x"): 2, page("y"): 1, None: 2}
    assert len({row.page_id for row in rows}) == 5


def test_reading_raw_files_is_lazy(spark, tmp_path):
    data = dict.fromkeys(
        ["cover_lines", "wiki_pages"], write_exports(tmp_path, LINES[:8] * 2)
    )

    with no_jobs(spark):
        plots_df = cover.read_plots(spark, data)
        pages_df = wiki.read_valid_pages(spark, data)

    assert plots_df.count() > pages_df.count() == 16


def test_unkeyed_read_scans_once_without_shuffling(spark, tmp_path):
    data = dict.fromkeys(
        ["cover_lines", "wiki_pages"], write_exports(tmp_path, LINES[:8] * 2)
    )

    for table in data:
        unkeyed_df = read_unkeyed(spark, data, table)
        assert physical_plan(unkeyed_df).count(
            "FileScan"
        ) == 1 and not get_shuffle_columns(unkeyed_df)
        assert_same_rows(
            read_table(spark, data, table).select(unkeyed_df.columns),
            unkeyed_df.toArrow(),
        )
