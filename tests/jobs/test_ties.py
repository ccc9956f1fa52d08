"""Test ranking and tie-breaking against hand-computed results on small synthetic inputs."""

import math
from datetime import datetime

import pytest

from sylvamix.plans.connections.stored import (
    center_label_entropy,
    sensor_farthest_connections,
)
from sylvamix.plans.cover.stored import (
    stored_forest_size_curve,
    stored_tree_class_metrics,
)
from sylvamix.plans.readings.nominal import reading_unlikely_tail
from sylvamix.plans.text import ranking
from sylvamix.plans.text.weights import wiki_vocabulary
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import connection, page, plot

LN2 = math.log(2)


@pytest.fixture
def traffic(inputs):
    """Create cluster centers at 0, 0 and 100 bytes sent, and connections at 3, 97, 50 and 0."""
    centers = [
        (center_id, "fine", [0, sent, *[0] * 36])
        for center_id, sent in [(2, 0), (1, 0), (3, 100)]
    ]
    lines = [(8, 1, 3, "b."), (7, 1, 97, "b."), (9, 1, 50, "B."), (6, None, 0, "c.")]
    rows = [
        (line_id, sensor, None, connection(sent=n, label=label))
        for line_id, sensor, n, label in lines
    ]
    return inputs(connection_centers=centers, connection_lines=rows)


@pytest.fixture
def forest(inputs):
    """Create trees that always predict 2, 1 and 2, and plots with labels 1, 2 and 2."""
    trees = [
        (tree_id, 1, None, None, None, label)
        for tree_id, label in [(10, 2), (20, 1), (30, 2)]
    ]
    return inputs(
        cover_trees=trees, cover_lines=enumerate(plot(cover=c) for c in "233")
    )


@pytest.fixture
def wiki(inputs):
    """Create four readable pages, so IDF is ln 2 for a term in two pages and 2 ln 2 in one."""
    pages = [
        (5, "x", "bee ant"),
        (3, "x", "ant bee"),
        (4, None, "cat cat"),
        (9, "x", "a 1"),
    ]
    searches = [(1, "Ant ant bee"), (2, "dog"), (3, None)]
    rows = [
        (page_id, category, page(text))
        for page_id, category, text in [*pages, (7, "x", " ")]
    ]
    return inputs(wiki_pages=rows, wiki_searches=searches)


def test_distance_ties_break_by_connection_id_and_lowest_center_id(spark, traffic):
    expected = [(1, 1, 9, 1, 50), (1, 2, 7, 3, 3), (1, 3, 8, 1, 3)]

    assert_same_rows(sensor_farthest_connections(spark, traffic), expected)


def test_label_frequency_ties_break_by_code_point(spark, traffic):
    expected = [
        (1, "fine", 3, "B.", 1 / 3, math.log2(3)),
        (2, "fine", 0, None, None, None),
        (3, "fine", 1, "b.", 1, 0),
    ]

    assert_same_rows(center_label_entropy(spark, traffic), expected)


def test_tree_accuracy_ties_break_by_highest_id(spark, forest):
    metrics_df = stored_tree_class_metrics(spark, forest)

    expected = [
        (10, 2, 2, 3, 2, 2 / 3, 1, 2 / 3, 2),
        (20, 2, 2, 0, 0, 0, 0, 1 / 3, 3),
        (30, 2, 2, 3, 2, 2 / 3, 1, 2 / 3, 1),
    ]
    assert metrics_df.count() == 21
    assert_same_rows(metrics_df.filter("label = 2"), expected)


def test_vote_ties_break_by_lowest_label(spark, forest):
    expected = [(1, 2, 2 / 3), (2, 1, 1 / 3), (3, 2, 2 / 3)]

    assert_same_rows(stored_forest_size_curve(spark, forest), expected)


def test_tail_size_rounds_up_and_ties_break_by_id(spark, inputs):
    values = {50: 3, 40: -3, 30: 3} | dict.fromkeys(range(100, 198), 0)
    rows = [
        (reading_id, None, datetime(2025, 3, 1), f"{value},0,0,0,0")
        for reading_id, value in values.items()
    ]
    tables = inputs(
        reading_lines=rows * 2, nominal_mixture=[(1, 1, [0, 0], [[1, 0], [0, 1]])]
    )

    log_density = -math.log(2 * math.pi) - 4.5
    expected = [(30, None, 3, log_density), (40, None, -3, log_density)]
    assert_same_rows(reading_unlikely_tail(spark, tables), expected)


def test_keyword_weight_ties_break_by_term(spark, wiki):
    tied_rows = [
        (page_id, *term, LN2 / 2)
        for page_id in (3, 5)
        for term in [(1, "ant"), (2, "bee")]
    ]

    assert_same_rows(
        ranking.wiki_page_keywords(spark, wiki), [*tied_rows, (4, 1, "cat", 2 * LN2)]
    )


def test_category_means_include_pages_without_terms(spark, wiki):
    expected = [("x", 1, "ant", 2, LN2 / 3), ("x", 2, "bee", 2, LN2 / 3)]

    assert_same_rows(ranking.wiki_category_terms(spark, wiki), expected)


def test_search_score_ties_break_by_page_id(spark, wiki):
    expected = [(1, 1, 3, 2, LN2), (1, 2, 5, 2, LN2)]

    assert_same_rows(ranking.wiki_search_ranking(spark, wiki), expected)


def test_vocabulary_frequency_ties_break_by_term(spark, wiki):
    expected = [("ant", 0, 2, 2, LN2), ("bee", 1, 2, 2, LN2), ("cat", 2, 1, 2, 2 * LN2)]

    assert_same_rows(wiki_vocabulary(spark, wiki), expected)
