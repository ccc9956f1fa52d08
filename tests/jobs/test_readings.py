"""Check the Gaussian mixture jobs against a reference expectation-maximization implementation."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from sylvamix.operators import batches, grouped_em
from sylvamix.plans.readings import nominal, status, unsupervised
from tests.support.brute_force import (
    em_history,
    is_within_binomial_tolerance,
    init_components_from_groups,
    weighted_densities,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_at_entry
from tests.support.tables import (
    Database,
    read_input,
    read_report,
    read_text_lines,
    override_input_rows,
)

VALID_READINGS_SQL = """
    SELECT reading_id, numbers[1:5] AS features FROM reading_fields
    WHERE len(fields) IN (5, 6) AND list_count(numbers[1:5]) = 5
"""


@pytest.fixture(scope="module")
def readings(database):
    return database.rows("readings", "FROM usable_readings")


def to_value_matrix(readings):
    return np.array([[row["value"]] for row in readings])


def initial_components(readings):
    groups = np.array([row["status_group"] for row in readings])
    return (
        init_components_from_groups(to_value_matrix(readings)[:, 0], groups)
        if len(set(groups)) == 2
        else None
    )


def fitted(readings, warm_start=None):
    return em_history(
        to_value_matrix(readings), warm_start or initial_components(readings)
    )[-1][0]


def flatten_components(components):
    return [(weight, mean.item(), cov.item()) for weight, mean, cov in components]


def predict_components(readings, components):
    log_scores = [
        math.log(weight / math.sqrt(variance))
        - (to_value_matrix(readings) - mean) ** 2 / (2 * variance)
        for weight, mean, variance in flatten_components(components)
    ]
    return np.hstack(log_scores).argmax(axis=1)


def group_readings(readings, key):
    groups = defaultdict(list)
    for row in readings:
        groups[key(row)].append(row)
    return groups


def test_assignment_writes_every_usable_line_with_its_component(
    spark, data, readings, out
):
    input_rows = read_input(data, "reading_lines").to_pylist()
    lines = {row["reading_id"]: row["line"] for row in input_rows}
    components = fitted(readings)
    expected = [
        (row["reading_id"], component, f"({lines[row['reading_id']]},{component})")
        for row, component in zip(readings, predict_components(readings, components))
    ]

    assert_same_rows(
        status.reading_status_mixture_assignment(spark, data, out), expected
    )
    assert sorted(read_text_lines(f"{out}/assignments")) == sorted(
        row[2] for row in expected
    )
    assert read_report(out, "status_groups")["n_rows"] == len(readings)
    reported_means = [
        params["mean"][0] for params in read_report(out, "fitted_components")
    ]
    assert reported_means == pytest.approx(
        [mean for _, mean, _ in flatten_components(components)]
    )


@pytest.mark.parametrize("histogram_limit", [0, batches.MAX_HISTOGRAM_ROWS])
def test_em_history_is_preserved_after_interruption(
    spark, data, readings, out, monkeypatch, histogram_limit
):
    monkeypatch.setattr(batches, "MAX_HISTOGRAM_ROWS", histogram_limit)
    history = em_history(to_value_matrix(readings), initial_components(readings))
    expected = [
        (iteration, component, *params, log_likelihood)
        for iteration, (components, log_likelihood) in enumerate(history)
        for component, params in enumerate(flatten_components(components))
    ]

    with stopped_at_entry(3):
        status.reading_status_mixture_model(spark, data, out)

    assert_same_rows(status.reading_status_mixture_model(spark, data, out), expected)


def test_weekly_mixtures_warm_start_from_previous_week(spark, data, readings, out):
    def get_week_start(row):
        return row["received_at"].date() - timedelta(row["received_at"].weekday())

    expected, components = [], None
    for week, rows in sorted(group_readings(readings, get_week_start).items()):
        components = fitted(rows, components)
        expected += [
            (week, i, len(rows), *params)
            for i, params in enumerate(flatten_components(components))
        ]

    partial_result = status.reading_weekly_mixtures(
        spark, data, out, before="2025-03-12"
    )
    assert_same_rows(partial_result, expected[:4])
    assert_same_rows(status.reading_weekly_mixtures(spark, data, out), expected)


@pytest.mark.parametrize(
    "job",
    [
        status.reading_status_mixture_assignment,
        status.reading_weekly_mixtures,
        status.machine_status_disagreement,
        unsupervised.reading_mixture_size_choice,
    ],
)
def test_distributed_fit_matches_driver_fit(spark, data, monkeypatch, job):
    driver_result = job(spark, data, max_iterations=2).toArrow()
    monkeypatch.setattr(batches, "MAX_HISTOGRAM_ROWS", 0)

    assert_same_rows(job(spark, data, max_iterations=2), driver_result, tolerance=1e-7)


def test_partial_week_is_refitted_on_resume(spark, data, tmp_path, out):
    rows = [
        tuple(row.values()) for row in read_input(data, "reading_lines").to_pylist()
    ]
    partial_rows = [row for row in rows if row[2] < datetime(2025, 3, 12)]
    status.reading_weekly_mixtures(
        spark, override_input_rows(data, "reading_lines", partial_rows, tmp_path), out
    )

    resumed = status.reading_weekly_mixtures(spark, data, out)

    assert_same_rows(resumed, status.reading_weekly_mixtures(spark, data).collect())


@pytest.mark.parametrize("points_in_task", [60, grouped_em.MAX_POINTS_IN_TASK])
def test_machine_mixtures_are_fitted_independently(
    spark, data, readings, monkeypatch, points_in_task
):
    monkeypatch.setattr(grouped_em, "MAX_POINTS_IN_TASK", points_in_task)
    expected = [
        (machine, component, len(rows), *params)
        for machine, rows in group_readings(
            readings, lambda row: row["machine_id"]
        ).items()
        if machine is not None and initial_components(rows)
        for component, params in enumerate(flatten_components(fitted(rows)))
    ]

    assert_same_rows(status.machine_mixtures(spark, data), expected, tolerance=1e-7)


def test_disagreement_counts_false_positives_and_false_negatives(spark, data, readings):
    pairs_by_machine = defaultdict(list)
    for row, component in zip(readings, predict_components(readings, fitted(readings))):
        pairs_by_machine[row["machine_id"]].append((row["status_group"], component))
    expected = [
        (
            machine,
            len(pairs),
            pairs.count((0, 1)),
            pairs.count((1, 0)),
            np.mean([label != pred for label, pred in pairs]),
        )
        for machine, pairs in pairs_by_machine.items()
    ]

    assert_same_rows(status.machine_status_disagreement(spark, data), expected)


@pytest.mark.parametrize(
    "job",
    [
        status.reading_status_mixture_assignment,
        status.reading_status_mixture_model,
        status.reading_weekly_mixtures,
        status.machine_mixtures,
        status.machine_status_disagreement,
    ],
)
def test_result_is_empty_without_failed_runs(spark, data, tmp_path, job):
    passed_runs = [
        (i, 1, datetime(2025, 3, 1), f"{170 + i},70,0,0,0") for i in range(3)
    ]

    assert (
        job(
            spark, override_input_rows(data, "reading_lines", passed_runs, tmp_path)
        ).collect()
        == []
    )


def test_refit_preserves_component_ids(spark, data, database):
    points = np.array(
        [row["features"][:2] for row in database.rows("readings", VALID_READINGS_SQL)]
    )
    stored = read_input(data, "nominal_mixture").to_pylist()
    warm_start = [
        (row["weight"], np.array(row["mean"]), np.array(row["cov"])) for row in stored
    ]
    components, _ = em_history(points, warm_start, ridge=1e-6)[-1]
    expected = [
        (row["component_id"], weight, *mean, *cov.diagonal(), cov[0, 1])
        for row, (weight, mean, cov) in zip(stored, components)
    ]

    assert_same_rows(
        nominal.nominal_mixture_refit(spark, data), expected, tolerance=1e-7
    )


def test_holdout_assignments_match_status(spark, training_data, out):
    input_rows = Database(training_data).rows("readings", VALID_READINGS_SQL)
    vectors = {row["reading_id"]: row["features"] for row in input_rows}

    rows = unsupervised.reading_holdout_mixture(spark, training_data, out).collect()

    assert is_within_binomial_tolerance(len(rows), len(input_rows), 0.2)
    assert sorted(read_text_lines(f"{out}/assignments")) == sorted(
        row.out_line for row in rows
    )
    for reading_id, component, line in rows:
        numbers, suffix = line.removeprefix("([").split("]")
        assert [float(number) for number in numbers.split(",")] == vectors[reading_id]
        assert suffix == f",{component})"
    assert (
        np.mean(
            [row.component == (abs(vectors[row.reading_id][2]) >= 1) for row in rows]
        )
        > 0.9
    )


def test_mixture_moments_match_empirical_moments(spark, training_data):
    input_rows = Database(training_data).rows("readings", VALID_READINGS_SQL)
    points = np.array([row["features"] for row in input_rows])

    rows = unsupervised.reading_mixture_components(spark, training_data).collect()

    params = np.array(sorted(rows))
    weights = params[::25, 3]
    means = params[::5, 4].reshape(2, 5)
    covariances = params[:, 5].reshape(2, 5, 5)
    assert means[0, 0] - means[1, 0] > 100
    assert np.linalg.eigvalsh(covariances).min() > 0
    assert weights @ means == pytest.approx(points.mean(axis=0))
    second_moments = weights @ (covariances.diagonal(axis1=1, axis2=2) + means**2)
    assert second_moments == pytest.approx(np.square(points).mean(axis=0), rel=1e-4)


def test_model_selection_reports_correct_log_likelihood_and_bic(spark, training_data):
    values = to_value_matrix(
        Database(training_data).rows("readings", "FROM usable_readings")
    )

    rows = unsupervised.reading_mixture_size_choice(spark, training_data).collect()

    baseline = rows[0]
    assert (baseline.mean, baseline.variance) == pytest.approx(
        (values.mean(), values.var())
    )
    for k, model_rows in group_readings(rows, lambda row: row.k).items():
        components = [
            (row.weight, np.array([row.mean]), np.array([[row.variance]]))
            for row in model_rows
        ]
        log_likelihood = np.log(
            weighted_densities(values, components).sum(axis=0)
        ).sum()
        assert [row.mean for row in model_rows] == sorted(
            row.mean for row in model_rows
        )
        assert model_rows[0].log_likelihood == pytest.approx(log_likelihood)
        penalty = (3 * k - 1) * math.log(len(values))
        assert model_rows[0].bic == pytest.approx(penalty - 2 * log_likelihood)
        assert model_rows[0].chosen == (
            model_rows[0].bic == min(row.bic for row in rows)
        )
        assert k == 1 or log_likelihood > baseline.log_likelihood + len(values) / 2
