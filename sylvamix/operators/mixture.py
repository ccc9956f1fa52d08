"""Gaussian mixture models: parameters, DataFrame serialization and row scoring."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, when

from sylvamix.runtime import collect_bounded, create_small_dataframe

MAX_COMPONENTS = 1_000
MIXTURE_SCHEMA = (
    "component_id bigint, weight double, mean array<double>, cov array<array<double>>"
)


@dataclass(frozen=True)
class Mixture:
    """k Gaussians over d variables: `weights` (k), `means` (k, d) and `covariances` (k, d, d).

    The numerical methods also support a batch of mixtures along an extra leading axis. Components
    are numbered from 0 unless ascending `ids` are given.
    """

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    ids: tuple[int, ...] | None = None

    @classmethod
    def from_table(cls, table: DataFrame) -> "Mixture":
        """Load a mixture from a table of `component_id`, `weight`, `mean` and `cov`."""
        return cls.from_components(collect_bounded(table, MAX_COMPONENTS, "components"))

    @classmethod
    def from_components(cls, components: Sequence[Mapping]) -> "Mixture":
        """Build a mixture from records in the format returned by `components`."""
        if not components:
            raise ValueError("a mixture needs at least one component")
        rows = sorted(components, key=lambda row: row["component_id"])
        arrays = [
            np.array([row[name] for row in rows]) for name in ("weight", "mean", "cov")
        ]
        return cls(*arrays, ids=tuple(row["component_id"] for row in rows))

    def components(self) -> list[dict]:
        """Return each component as a dict of Python values, keyed by column name."""
        parameters = zip(
            self.weights.tolist(), self.means.tolist(), self.covariances.tolist()
        )
        return [
            {"component_id": component_id, "weight": weight, "mean": mean, "cov": cov}
            for component_id, (weight, mean, cov) in zip(
                self._component_ids(), parameters
            )
        ]

    def univariate(self) -> list[tuple[float, float, float]]:
        """Return the weight, mean and variance of each component of a univariate mixture."""
        return [
            (row["weight"], row["mean"][0], row["cov"][0][0])
            for row in self.components()
        ]

    def ordered(self, descending: bool = False) -> "Mixture":
        """Return a copy with components sorted and renumbered by the first variable's mean."""
        order = np.argsort(self.means[:, 0] * (-1 if descending else 1), kind="stable")
        return Mixture(self.weights[order], self.means[order], self.covariances[order])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the mixture to a DataFrame that `from_table` can load."""
        return create_small_dataframe(
            spark, (row.values() for row in self.components()), MIXTURE_SCHEMA
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the most likely `component_id`, its `probability` and the mixture's `log_density`.

        Ties go to the lowest id. The computation runs in log space in the JVM, so outliers for
        which every density would underflow are still scored correctly.
        """
        col_names = [f"_log_density_{i}" for i in range(len(self.weights))]
        logs = [col(name) for name in col_names]
        max_log = col("_top")
        sum_exp = sum(exp(log - max_log) for log in logs)
        ids = self._component_ids()
        best_id = coalesce(*(when(log == max_log, id_) for log, id_ in zip(logs, ids)))
        return (
            df.withColumns(dict(zip(col_names, self._log_density_columns())))
            .withColumn("_top", greatest(lit(-math.inf), *logs))
            .select(
                *df.columns,
                best_id.cast("bigint").alias("component_id"),
                (1 / sum_exp).alias("probability"),
                (max_log + F.log(sum_exp)).alias("log_density"),
            )
        )

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        """Return the weighted log-densities (k, n) at the columns of `points` (d, n)."""
        whitening, log_coeffs = self._factorized()
        return (
            log_coeffs[..., None]
            - np.square(whitening @ self.offsets(points)).sum(axis=-2) / 2
        )

    def offsets(self, points: np.ndarray) -> np.ndarray:
        """Center the columns of `points` (d, n) on each component mean, giving shape (k, d, n)."""
        return points[..., None, :, :] - self.means[..., None]

    def _component_ids(self) -> tuple[int, ...]:
        return self.ids or tuple(range(len(self.weights)))

    def _factorized(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's whitening matrix and the weighted log-density at its mean.

        Collinear variables make a covariance matrix singular. The correlation eigenvalues are
        floored at machine epsilon so that such a mixture can still score rows.
        """
        eps = np.finfo(float).eps
        scales = np.sqrt(np.diagonal(self.covariances, axis1=-2, axis2=-1).clip(eps**2))
        correlations = self.covariances / (scales[..., :, None] * scales[..., None, :])
        spectrum, eigenvectors = np.linalg.eigh(correlations)
        spectrum = np.sqrt(spectrum.clip(eps))
        whitening = eigenvectors.swapaxes(-1, -2) / (
            spectrum[..., :, None] * scales[..., None, :]
        )
        log_normalizers = np.log(spectrum * scales * math.sqrt(2 * math.pi)).sum(
            axis=-1
        )
        return whitening, np.log(self.weights) - log_normalizers

    def _log_density_columns(self) -> list[Column]:
        columns = []
        for mean, whitening, log_coeff in zip(self.means.tolist(), *self._factorized()):
            offsets = [col("features")[pos] - center for pos, center in enumerate(mean)]
            whitened = [
                sum(x * w for x, w in zip(offsets, row)) for row in whitening.tolist()
            ]
            columns.append(float(log_coeff) - sum(z * z for z in whitened) / 2)
        return columns


def with_component(df: DataFrame, mixture: Mixture | None) -> DataFrame:
    """Add each row's most likely `component` id. Return an empty DataFrame if `mixture` is None."""
    if mixture is None:
        return df.limit(0).withColumn("component", lit(None).cast("int"))
    component = col("component_id").cast("int").alias("component")
    return mixture.assign(df).select(*df.columns, component)
