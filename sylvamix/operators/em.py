"""Gaussian mixture fitting with expectation-maximization (EM).

`pyspark.ml` cannot be initialized from a given mixture, which most jobs here need. Each iteration
makes one pass over the weighted points and returns only their moments, regardless of how many
mixtures are being fitted.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sylvamix.operators.batches import SummationFn, to_matrix
from sylvamix.operators.mixture import Mixture
from sylvamix.runtime import DEFAULT_SEED

MAX_ITERATIONS = 100
TOLERANCE = 1e-4
MIN_VARIANCE = 1e-6

# Added to every weighted density, so that a point far from all components is shared among them.
DENSITY_FLOOR = 2.0**-52

RANDOM_STARTS = 6
TRIAL_ITERATIONS = 8

# Key used when fitting a single mixture.
DEFAULT_KEY = 0

# Splits a batch into (mixture key, rows to fit that mixture to) pairs.
RoutingFn = Callable[[pa.RecordBatch], Iterator[tuple[object, pa.RecordBatch]]]


class EmSettings(NamedTuple):
    """Stopping criteria and the `ridge` regularization added to the variances on each update.

    A fit converges when its total log-likelihood changes by at most `tolerance` between iterations.
    """

    max_iterations: int = MAX_ITERATIONS
    tolerance: float = TOLERANCE
    ridge: float = 0.0


@dataclass(frozen=True)
class Fit:
    """A mixture after `iteration` updates, with the log-likelihood from before the last update."""

    mixture: Mixture
    iteration: int = 0
    log_likelihood: float | None = None
    settled: bool = False

    @classmethod
    def from_json(cls, data: dict) -> "Fit":
        """Deserialize a fit from the output of `to_json`."""
        mixture = Mixture.from_components(data["components"])
        return cls(mixture, data["iteration"], data["log_likelihood"], data["settled"])

    def to_json(self) -> dict:
        """Serialize to a JSON-compatible dict that round-trips exactly."""
        return {
            "iteration": self.iteration,
            "log_likelihood": self.log_likelihood,
            "settled": self.settled,
            "components": self.mixture.components(),
        }


def weighted_moments(
    mixture: Mixture, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each component's weighted sum of outer products of (1, offset) over `points`.

    Each matrix holds the component's total weight and its first and second moments. Moments are
    centred on the current mean to avoid catastrophic cancellation.
    """
    offsets = mixture.offsets(points)
    augmented = np.concatenate([np.ones_like(offsets[..., :1, :]), offsets], axis=-2)
    return (augmented * weights[..., None, :]) @ augmented.swapaxes(-1, -2)


def e_step(
    mixture: Mixture, points: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute responsibilities and return the weighted moments and the total log-likelihood."""
    densities = np.exp(mixture.log_densities(points)) + DENSITY_FLOOR
    totals = densities.sum(axis=-2)
    responsibilities = densities * (counts / totals)[..., None, :]
    return weighted_moments(mixture, points, responsibilities), (
        counts * np.log(totals)
    ).sum(axis=-1)


def m_step(mixture: Mixture, moments: np.ndarray, ridge: float = 0.0) -> Mixture:
    """Re-estimate the mixture from `moments`, using population covariances and a variance floor."""
    mass = moments[..., 0, 0]
    moments = (moments + moments.swapaxes(-1, -2)) / (2 * mass[..., None, None])
    shifts = moments[..., 0, 1:]
    covariances = moments[..., 1:, 1:] - shifts[..., :, None] * shifts[..., None, :]
    diagonal = (..., *np.diag_indices(shifts.shape[-1]))
    covariances[diagonal] = np.maximum(covariances[diagonal] + ridge, MIN_VARIANCE)
    weights = mass / mass.sum(axis=-1, keepdims=True)
    return replace(
        mixture, weights=weights, means=mixture.means + shifts, covariances=covariances
    )


def zero_mean_mixture(*shape: int) -> Mixture:
    """Return a placeholder mixture with zero means of `shape`, for computing first moments."""
    return Mixture(np.ones(shape[:-1]), np.zeros(shape), np.zeros((*shape, shape[-1])))


def init_from_groups(
    sum_points: SummationFn, n_groups: int, width: int
) -> Mixture | None:
    """Initialize a mixture whose component g has the proportion and moments of `group` g.

    Returns None if any group is empty. The `group` column is optional when there is only one group.
    """
    return init_all_from_groups(sum_points, n_groups, width, [DEFAULT_KEY]).get(
        DEFAULT_KEY
    )


def init_all_from_groups(
    sum_points: SummationFn,
    n_groups: int,
    width: int,
    keys: Sequence,
    routing: RoutingFn | None = None,
) -> dict[object, Mixture]:
    """Initialize one mixture per key as in `init_from_groups`, omitting keys with empty groups."""

    def compute_stats(
        mixture: Mixture, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, float]:
        groups = rows["group"].to_numpy() if n_groups > 1 else 0
        weights = (np.arange(n_groups)[:, None] == groups) * rows["n"].to_numpy()
        return weighted_moments(mixture, _to_point_matrix(rows, mixture), weights), 0.0

    mixtures = dict.fromkeys(keys, zero_mean_mixture(n_groups, width))
    # The first pass computes the means, and the second the covariances around them.
    for _ in range(2):
        mixtures = {
            key: m_step(mixtures[key], moments)
            for key, (moments, _) in _aggregate_statistics(
                sum_points, mixtures, compute_stats, routing
            ).items()
            if moments[:, 0, 0].all()
        }
    return mixtures


def iterate_fits(
    sum_points: SummationFn,
    fits: Mapping[object, Fit],
    settings: EmSettings,
    routing: RoutingFn | None = None,
) -> Iterator[dict[object, Fit]]:
    """Run EM on all `fits` together, yielding them after each pass. Each stops independently.

    Every fit uses all points unless `routing` assigns it a subset.
    """

    def compute_stats(
        mixture: Mixture, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        return e_step(mixture, _to_point_matrix(rows, mixture), rows["n"].to_numpy())

    def update_fit(fit: Fit, moments: np.ndarray, log_likelihood: float) -> Fit:
        previous = fit.log_likelihood
        converged = (
            previous is not None
            and abs(log_likelihood - previous) <= settings.tolerance
        )
        mixture = m_step(fit.mixture, moments, settings.ridge)
        return Fit(mixture, fit.iteration + 1, log_likelihood, converged)

    while active := {
        key: fit.mixture
        for key, fit in fits.items()
        if not fit.settled and fit.iteration < settings.max_iterations
    }:
        stats = _aggregate_statistics(sum_points, active, compute_stats, routing)
        fits = {**fits, **{key: update_fit(fits[key], *stats[key]) for key in active}}
        yield fits


def run_to_completion(
    sum_points: SummationFn,
    fits: Mapping[object, Fit],
    settings: EmSettings,
    routing: RoutingFn | None = None,
) -> dict[object, Fit]:
    """Exhaust `iterate_fits` and return the final fits."""
    latest = dict(fits)
    for step in iterate_fits(sum_points, fits, settings, routing):
        latest = step
    return latest


def iterate_single_fit(
    sum_points: SummationFn, fit: Fit, settings: EmSettings
) -> Iterator[Fit]:
    """Run `iterate_fits` on a single fit, yielding it after each pass."""
    return (
        step[DEFAULT_KEY]
        for step in iterate_fits(sum_points, {DEFAULT_KEY: fit}, settings)
    )


def fit_from_initial(
    sum_points: SummationFn, initial: Mixture, settings: EmSettings
) -> Fit:
    """Fit one mixture starting from `initial`, preserving component order."""
    return run_to_completion(sum_points, {DEFAULT_KEY: Fit(initial)}, settings)[
        DEFAULT_KEY
    ]


def fit_with_random_starts(
    sum_points: SummationFn,
    width: int,
    ks: Sequence[int],
    settings: EmSettings,
    seed: int = DEFAULT_SEED,
) -> dict[int, Mixture]:
    """Fit a mixture for each component count in `ks`. The result is empty if there are no points.

    A single random initialization can stall, so several run for a few iterations and only the one
    with the highest log-likelihood continues (Biernacki, Celeux and Govaert, 2003).
    """
    global_mixture = init_from_groups(sum_points, 1, width)
    if global_mixture is None:
        return {}
    trials = {
        (k, attempt): Fit(
            _init_random_mixture(
                global_mixture, k, np.random.default_rng([seed, k, attempt])
            )
        )
        for k in ks
        for attempt in range(RANDOM_STARTS if k > 1 else 1)
    }
    trial_settings = settings._replace(
        max_iterations=min(TRIAL_ITERATIONS, settings.max_iterations)
    )
    trial_fits = run_to_completion(sum_points, trials, trial_settings)
    sorted_trials = sorted(
        trial_fits, key=lambda trial: trial_fits[trial].log_likelihood or 0.0
    )
    best_fits = {k: trial_fits[k, attempt] for k, attempt in sorted_trials}
    final_fits = run_to_completion(sum_points, best_fits, settings)
    return {k: final_fits[k].mixture for k in ks}


def log_likelihoods(
    sum_points: SummationFn, mixtures: Mapping[object, Mixture]
) -> dict[object, float]:
    """Return each mixture's total log-likelihood over all points, without the density floor."""

    def compute_stats(mixture: Mixture, rows: pa.RecordBatch) -> tuple[float, float]:
        log_densities = np.logaddexp.reduce(
            mixture.log_densities(_to_point_matrix(rows, mixture))
        )
        return 0.0, log_densities @ rows["n"].to_numpy()

    return {
        key: total
        for key, (_, total) in _aggregate_statistics(
            sum_points, mixtures, compute_stats, None
        ).items()
    }


def _init_random_mixture(
    global_mixture: Mixture, k: int, rng: np.random.Generator
) -> Mixture:
    """Initialize `k` diagonal-covariance components with random means centred on the data mean."""
    mean = global_mixture.means[0]
    covariance = global_mixture.covariances[0]
    variances = np.diag(np.diag(covariance))
    factor = np.linalg.cholesky(covariance + 1e-6 * variances)
    samples = rng.standard_normal((k, len(mean))) @ factor.T
    means = mean + samples - samples.mean(axis=0)
    return Mixture(np.full(k, 1 / k), means, np.array([variances / k] * k))


def _to_point_matrix(rows: pa.RecordBatch, mixture: Mixture) -> np.ndarray:
    return np.ascontiguousarray(to_matrix(rows["features"], mixture.means.shape[-1]).T)


def _aggregate_statistics(
    sum_points: SummationFn,
    mixtures: Mapping[object, Mixture],
    compute_stats: Callable[[Mixture, pa.RecordBatch], tuple],
    routing: RoutingFn | None,
) -> dict[object, tuple[np.ndarray, float]]:
    """Sum the moments and log-likelihoods returned by `compute_stats` for each mixture."""
    if not mixtures:
        return {}
    offsets = {key: 2 * index for index, key in enumerate(mixtures)}

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for key, rows in (
            routing(batch) if routing else ((key, batch) for key in mixtures)
        ):
            if key in mixtures:
                yield from enumerate(compute_stats(mixtures[key], rows), offsets[key])

    shapes = []
    for k, width in (mixture.means.shape for mixture in mixtures.values()):
        shapes += [(k, width + 1, width + 1), (1,)]
    totals = sum_points(compute_partial_sums, shapes)
    return {
        key: (totals[offset], totals[offset + 1].item())
        for key, offset in offsets.items()
    }
