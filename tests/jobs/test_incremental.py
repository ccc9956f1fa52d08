"""Incremental jobs must match batch results despite out-of-order data, interruptions and reruns."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sylvamix.statements import equivalent_sql
from sylvamix.streaming import connections, cover, readings, wiki
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_at_entry
from tests.support.odd_rows import connection, make_export_xml, page
from tests.support.tables import (
    like,
    read_input,
    override_input_path,
    override_input_rows,
)

INCREMENTAL_JOB_INPUTS = [
    (connections.stream_connection_label_hours, "connection_lines"),
    (connections.stream_connection_alerts, "connection_lines"),
    (cover.stream_request_prediction_upsert, "cover_requests"),
    (readings.stream_machine_moments, "reading_lines"),
    (readings.stream_reading_component_hours, "reading_lines"),
    (readings.reading_load_merge, "reading_lines"),
    (wiki.stream_wiki_daily_terms, "wiki_dumps"),
    (wiki.wiki_page_upsert, "wiki_dumps"),
    (wiki.wiki_vocabulary_refresh, "wiki_dumps"),
]


@pytest.mark.parametrize(("job", "table"), INCREMENTAL_JOB_INPUTS)
def test_job_recovers_after_interruption(
    spark, data, database, tmp_path, out, job, table
):
    # Sorting makes duplicates adjacent, so a round-robin split puts them in different files.
    rows = read_input(data, table)
    rows = rows.sort_by([(rows.column_names[0], "descending")])
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    inputs = override_input_path(data, table, input_dir)

    pq.write_table(rows.take(np.arange(0, len(rows), 2)), input_dir / "first.parquet")
    job(spark, inputs, out)
    pq.write_table(rows.take(np.arange(1, len(rows), 2)), input_dir / "second.parquet")
    with stopped_at_entry(1):
        job(spark, inputs, out)

    expected = database.table(equivalent_sql(job))
    assert_same_rows(job(spark, inputs, out), expected)
    assert_same_rows(job(spark, inputs, out), expected)


def test_counts_are_independent_of_micro_batch_size(spark, data, database, tmp_path):
    job = connections.stream_connection_label_hours
    rows = read_input(data, "connection_lines")
    for part in range(9):
        pq.write_table(rows[part::9], tmp_path / f"{part}.parquet")

    counts = job(
        spark,
        override_input_path(data, "connection_lines", tmp_path),
        files_per_batch=1,
    )

    assert_same_rows(counts, database.table(equivalent_sql(job)))


def corrupt_files(directories):
    """Corrupt the Parquet files in `directories` so that a job fails if it reads any of them."""
    paths = [path for directory in directories for path in directory.glob("*.parquet")]
    assert len(paths) > 5
    for path in paths:
        path.write_bytes(b"spoilt")


def test_alert_deduplication_reads_only_matching_day_partitions(
    spark, data, tmp_path, out
):
    table = read_input(data, "connection_lines")
    outlier = connection(sent=5_000_000)
    history = [(day, 1, datetime(2025, 3, day), outlier) for day in range(1, 29)]
    inputs = override_input_path(data, "connection_lines", tmp_path / "arrivals")
    (tmp_path / "arrivals").mkdir()
    pq.write_table(like(table, history), tmp_path / "arrivals" / "first.parquet")
    connections.stream_connection_alerts(spark, inputs, out)
    (first_batch_dir,) = Path(out, "alerts").iterdir()
    corrupt_files(sorted(first_batch_dir.glob("capture_day=*"))[1:])

    batch = [history[0], (99, 1, None, outlier)]
    pq.write_table(like(table, batch), tmp_path / "arrivals" / "second.parquet")
    connections.stream_connection_alerts(spark, inputs, out)

    (second_batch_dir,) = set(Path(out, "alerts").iterdir()) - {first_batch_dir}
    assert pq.read_table(second_batch_dir)["captured_at"].to_pylist() == [None]


def test_vocabulary_refresh_reads_stored_text_only_for_changed_titles(
    spark, data, tmp_path, out
):
    old_pages = [page("old words", f"Title {number}") for number in range(60)]
    inputs = override_input_rows(
        data,
        "wiki_pages",
        [(i, None, xml) for i, xml in enumerate(old_pages)],
        tmp_path,
    )
    inputs["wiki_dumps"] = override_input_rows(data, "wiki_dumps", [], tmp_path)[
        "wiki_dumps"
    ]
    wiki.wiki_vocabulary_refresh(spark, inputs, out)
    buckets = Path(out).glob("pages/*/bucket=*")
    corrupt_files(
        bucket
        for bucket in buckets
        if "Title 0" not in pq.read_table(bucket)["title"].to_pylist()
    )

    export_xml = make_export_xml(
        page("new", "Title 0", "2025-03-20T00:00:00Z"), *old_pages
    )
    override_input_rows(
        data, "wiki_dumps", [(1, datetime(2025, 3, 21), export_xml)], tmp_path
    )

    totals = wiki.wiki_vocabulary_refresh(spark, inputs, out)

    assert_same_rows(totals, [("new", 1, 1), ("old", 59, 59), ("words", 59, 59)])


def test_merge_includes_readings_with_null_timestamps(spark, data, tmp_path):
    inputs = override_input_rows(
        data, "reading_lines", [(1, None, None, "170,70,0")], tmp_path
    )

    assert_same_rows(
        readings.reading_load_merge(spark, inputs), [(1, None, None, 170, 0, 0, None)]
    )
