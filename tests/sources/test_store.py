import pytest

from sylvamix.runtime import create_small_dataframe
from sylvamix.sources import store as stores
from sylvamix.sources.journal import Journal
from sylvamix.sources.store import Store, Table
from sylvamix.streaming.merging import sum_by_key

SCHEMA = "key string, n bigint"
TABLES = {"totals": Table(SCHEMA, sum_by_key("key"))}


def add_one_row(spark, store):
    store.add("totals", create_small_dataframe(spark, [("a", 1)], SCHEMA))


def test_reopened_journal_returns_last_entry(spark, out):
    for number in range(1, 7):
        Journal(spark, out).append({"number": number, "value": 0.1 + 0.2})
        assert Journal(spark, out).last() == {"number": number, "value": 0.1 + 0.2}


def test_replayed_batch_is_ignored(spark, out):
    for version in (0, 1, 1):
        store = Store(spark, out, TABLES)
        store.apply("source", version, lambda store=store: add_one_row(spark, store))

    assert Store(spark, out, TABLES).read("totals").collect() == [("a", 2)]


def test_failed_batch_is_rolled_back(spark, out):
    store = Store(spark, out, TABLES)

    def fail_before_commit():
        add_one_row(spark, store)
        raise OSError("simulated stop")

    with pytest.raises(OSError):
        store.apply("source", 0, fail_before_commit)
    assert store.read("totals").collect() == []
    store.apply("source", 0, lambda: add_one_row(spark, store))
    assert store.read("totals").collect() == [("a", 1)]


def test_compaction_preserves_totals_and_limits_file_count(spark, out, monkeypatch):
    monkeypatch.setattr(stores, "PARTS_PER_COMPACTION", 2)
    store = Store(spark, out, TABLES)

    for version in range(5):
        store.apply("source", version, lambda: add_one_row(spark, store))

    assert store.read("totals").collect() == [("a", 5)]
    assert len(store.read("totals").inputFiles()) == 2
