"""Tests for land cover jobs that use model fitting, random sampling or approximation."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from sylvamix.plans.cover import preparation
from tests.support import brute_force
from tests.support.brute_force import is_within_binomial_tolerance
from tests.support.compare import assert_same_rows
from tests.support.tables import read_input, read_report, reverse_and_split_input


@pytest.fixture(scope="module")
def plots(database):
    return database.rows("cover", "FROM plots")


@pytest.fixture(scope="module")
def decoded_plots(database):
    return database.rows("cover", "FROM decoded_plots")


@pytest.fixture
def other_layout(data, tmp_path):
    return reverse_and_split_input(data, "cover_lines", tmp_path)


def test_load_reads_text_files_and_quarantines_bad_lines(
    spark, data, plots, tmp_path, out
):
    lines = [line or "" for line in read_input(data, "cover_lines")["line"].to_pylist()]
    (tmp_path / "plots.data").write_text("\n".join(lines))

    loaded = preparation.cover_load(
        spark, {"cover_lines": tmp_path / "plots.data"}, out
    ).collect()

    accepted = sorted(row.features for row in loaded if row.outcome == "ok")
    assert accepted == sorted(plot["features"] for plot in plots)
    counts = {"accepted": len(plots), "rejected": len(lines) - len(plots)}
    assert read_report(out, "line_counts") == counts
    assert set(pq.read_table(f"{out}/records/outcome=empty")["line"].to_pylist()) == {
        "",
        ",,,",
    }


def test_strict_load_fails_on_a_bad_line(spark, data):
    with pytest.raises(Exception, match="bad line"):
        preparation.cover_load(spark, data, strict=True)


def test_random_split_matches_ratios_and_ignores_file_layout(
    spark, data, other_layout, plots, out
):
    split = preparation.cover_random_split(spark, data, out).toArrow()

    sizes = Counter(split["subset"].to_pylist())
    assert sizes.total() == len(plots)
    for subset, fraction in {"train": 0.8, "validation": 0.1, "test": 0.1}.items():
        assert is_within_binomial_tolerance(sizes[subset], len(plots), fraction)
        assert len(pq.read_table(f"{out}/plots/subset={subset}")) == sizes[subset]
    assert_same_rows(preparation.cover_random_split(spark, other_layout), split)


def test_percentiles_are_within_rank_tolerance(spark, data, plots):
    values = np.array([plot["features"] for plot in plots])
    percentiles = preparation.cover_feature_percentiles(spark, data).collect()

    assert len(percentiles) == 990
    for pos, percent, n_rows, percentile in percentiles:
        assert n_rows == len(plots) and percentile in values[:, pos]
        assert np.mean(values[:, pos] < percentile) <= percent / 100 + 0.001
        assert np.mean(values[:, pos] <= percentile) >= percent / 100 - 0.001


def test_feature_gains_match_exhaustive_split_search(spark, data, plots):
    values = np.array([plot["features"] for plot in plots])
    labels = np.array([plot["label"] for plot in plots])

    def compute_gain(criterion, left_mask):
        children = [labels[left_mask].tolist(), labels[~left_mask].tolist()]
        child_impurity = sum(
            len(child) * brute_force.impurity(criterion, child) for child in children
        ) / len(labels)
        return brute_force.impurity(criterion, labels.tolist()) - child_impurity

    rows = preparation.cover_feature_gains(spark, data).collect()
    assert len(rows) == 108
    for pos, criterion, n_values, best_gain, threshold in rows:
        splits = np.unique(values[:, pos])[:-1]
        gains = {
            split: compute_gain(criterion, values[:, pos] <= split) for split in splits
        } or {None: 0.0}
        assert n_values == len(splits) + 1
        assert (
            best_gain
            == pytest.approx(max(gains.values()))
            == pytest.approx(gains[threshold])
        )
