"""Check the full output of exact jobs against hand-computed results on small synthetic inputs."""

import math
from datetime import date, datetime

import pytest

from sylvamix.plans.connections import profile
from sylvamix.plans.connections.stored import center_set_scores
from sylvamix.plans.cover.preparation import cover_decode_categories
from sylvamix.plans.cover.stored import stored_forest_confusion_matrix
from sylvamix.plans.readings.nominal import nominal_mixture_assignment
from sylvamix.plans.readings.profile import machine_daily_status
from sylvamix.plans.text import weights
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import connection, page, plot

NOON = datetime(2025, 3, 1, 12)
SENT_BYTES_INDEX = 1
UNUSED_FEATURE_INDICES = [pos for pos in range(38) if pos != SENT_BYTES_INDEX]


def features_with_sent_bytes(n_bytes):
    return [0, n_bytes, *[0] * 36]


@pytest.fixture
def traffic(inputs):
    """Create connections of 2, 4, 4, 4, 5, 5, 7 and 9 bytes (mean 5, population stddev 2)."""
    sent_bytes = {"a.": [2, 4], "A.": [4, 4], "b.": [5, 5, 7, 9]}
    lines = [
        connection(sent=n, label=label)
        for label, sizes in sent_bytes.items()
        for n in sizes
    ]
    rows = [
        (key, 1, NOON, line)
        for key, line in enumerate([*lines, connection(sent="?"), None])
    ]
    centers = [(1, "two", 4), (2, "two", 4), (3, "two", 10), (4, "one", 5)]
    center_rows = [(key, name, features_with_sent_bytes(n)) for key, name, n in centers]
    return inputs(connection_lines=rows, connection_centers=center_rows)


@pytest.fixture
def wiki(inputs):
    texts = ["Ants [[x|ants]] ant the The {{ant}}", "bee ant", "a 1 the", " "]
    pages = [(key, None, page(text)) for key, text in enumerate(texts)]
    return inputs(
        wiki_pages=pages, lemma_forms=[("ants", "ant")], stop_words=[("the",), (None,)]
    )


def test_load_reports_first_validation_error_per_line(spark, inputs):
    lines = [
        connection(" 1e1 ", 7, " X. ", "") + ",,",
        None,
        connection(label=""),
        connection("?"),
    ]
    rows = [(key, key or None, NOON, line) for key, line in enumerate(lines)]

    assert_same_rows(
        profile.connection_load(spark, inputs(connection_lines=rows)),
        [
            (0, None, NOON, "ok", " X. ", [10, 7, *[0] * 36]),
            (1, 1, NOON, "empty", None, None),
            (2, 2, NOON, "width", None, None),
            (3, 3, NOON, "number", None, None),
        ],
    )


def test_label_counts_break_ties_in_code_point_order(spark, traffic):
    assert_same_rows(
        profile.connection_label_counts(spark, traffic),
        [("b.", 4, 0.5, 1), ("A.", 2, 0.25, 2), ("a.", 2, 0.25, 3)],
    )


def test_feature_moments_use_population_stddev(spark, traffic):
    assert_same_rows(
        profile.connection_feature_moments(spark, traffic),
        [
            (SENT_BYTES_INDEX, 8, 40, 232, 5, 2),
            *((pos, 8, 0, 0, 0, 0) for pos in UNUSED_FEATURE_INDICES),
        ],
    )


def test_z_scores_are_zero_for_constant_features(spark, traffic):
    scores = enumerate([-1.5, -0.5, -0.5, -0.5, 0, 0, 1, 2])

    assert_same_rows(
        profile.connection_standardize(spark, traffic),
        [
            (key, pos, z)
            for key, score in scores
            for pos, z in enumerate(features_with_sent_bytes(score))
        ],
    )


def test_label_profile_reports_raw_and_standardized_stats(spark, traffic):
    sent_stats = [
        ("a.", 2, 3, 1, -1),
        ("A.", 2, 4, 0, -0.5),
        ("b.", 4, 6.5, math.sqrt(2.75), 0.75),
    ]

    assert_same_rows(
        profile.connection_label_profile(spark, traffic),
        [(label, SENT_BYTES_INDEX, *stats) for label, *stats in sent_stats]
        + [
            (label, pos, n, 0, 0, 0)
            for label, n, *_ in sent_stats
            for pos in UNUSED_FEATURE_INDICES
        ],
    )


def test_label_spread_is_measured_from_label_centroid(spark, traffic):
    assert_same_rows(
        profile.connection_label_spread(spark, traffic),
        [("a.", 2, 0.5, 0.5), ("A.", 2, 0, 0), ("b.", 4, 0.75, 1.25)],
    )


def test_center_set_scores_use_unscaled_distances(spark, traffic):
    assert_same_rows(
        center_set_scores(spark, traffic),
        [("two", 3, 2, 8, (2 + 1 + 1 + 3 + 1) / 8, 16), ("one", 1, 1, 8, 12 / 8, 32)],
    )


def test_decode_categories_uses_first_active_index_in_block(spark, inputs):
    lines = [
        plot(area=(0, "1.0", 1, 0)),
        plot(soil=[0] * 40, cover="7"),
        plot(cover="8"),
    ]
    numeric_features = [2000, *range(10, 100, 10)]

    assert_same_rows(
        cover_decode_categories(spark, inputs(cover_lines=enumerate(lines))),
        [
            (0, 1, 0, [*numeric_features, 1, 0], 1),
            (1, 1, -1, [*numeric_features, 1, -1], 6),
        ],
    )


def test_confusion_matrix_includes_every_class_pair(spark, inputs):
    elevation_tree = [
        (1, 1, 0, 2000.0, None, None),
        (1, 2, *[None] * 3, 0),
        (1, 3, *[None] * 3, 5),
    ]
    lines = [
        plot(cover="1"),
        plot(),
        plot(),
        plot("2001", cover="7"),
        plot(soil=[0] * 40),
    ]
    data = inputs(
        cover_trees=[*elevation_tree, (2, 1, *[None] * 3, 3)],
        cover_lines=enumerate(lines),
    )
    counts = {(0, 0): 1, (1, 0): 2, (6, 3): 1}

    assert_same_rows(
        stored_forest_confusion_matrix(spark, data),
        [
            (label, pred, counts.get((label, pred), 0))
            for label in range(7)
            for pred in range(7)
        ],
    )


def test_mixture_assignment_scores_inliers_ties_and_outliers(spark, inputs):
    identity_cov = [[1, 0], [0, 1]]
    readings = [(key, 1, NOON, f"{key},0,0,0,0") for key in (0, 1, 1, 1002)]
    mixture = [(8, 0.5, [0, 0], identity_cov), (7, 0.5, [2, 0], identity_cov)]
    peak_log_density = math.log(0.5 / (2 * math.pi))

    assert_same_rows(
        nominal_mixture_assignment(
            spark, inputs(reading_lines=readings, nominal_mixture=mixture)
        ),
        [
            (
                0,
                8,
                1 / (1 + math.exp(-2)),
                peak_log_density + math.log(1 + math.exp(-2)),
            ),
            (1, 7, 0.5, peak_log_density + math.log(2) - 0.5),
            (1002, 7, 1, peak_log_density - 500_000),
        ],
    )


def test_daily_status_groups_by_machine_event_time(spark, inputs):
    runs = [
        (10, 0, "3/7 8:05"),
        (14, 0.9, "03/07 23:59"),
        (3, 5, "3/7 0:00"),
        (2, -1, "3/8 0:00"),
    ]
    runs += [(9, 0, "2/30 8:00")]
    rows = [
        (value, 1, NOON, f"{value},0,{status},0,0,2025/{time}")
        for value, status, time in runs
    ]

    assert_same_rows(
        machine_daily_status(spark, inputs(reading_lines=[*rows, rows[0]])),
        [
            (1, date(2025, 3, 7), 3, 1 / 3, 12, 2),
            (1, date(2025, 3, 8), 1, 1, None, None),
        ],
    )


def test_page_without_terms_has_empty_bag_of_words(spark, wiki):
    assert sorted(weights.wiki_term_bags(spark, wiki).collect()) == [
        (0, 4, {"ant": 2, "ants": 1, "the": 1}),
        (1, 2, {"ant": 1, "bee": 1}),
        (2, 0, {}),
    ]


def test_frequent_terms_meet_relative_frequency_threshold(spark, wiki):
    assert_same_rows(
        weights.wiki_frequent_terms(spark, wiki, one_in=2), [("ant", 3, 6)]
    )


def test_tf_idf_counts_documents_without_terms(spark, inputs):
    texts = ["Ant ant, été x2y to", "ANT", None, "12"]
    rows = [(key, text, None, None, None) for key, text in enumerate(texts)]

    assert_same_rows(
        weights.document_tf_idf(spark, inputs(documents=rows)),
        [
            (0, "ant", 2, 2, 2 / 3 * math.log(2)),
            (0, "été", 1, 1, 1 / 3 * math.log(4)),
            (1, "ant", 1, 2, math.log(2)),
        ],
    )
