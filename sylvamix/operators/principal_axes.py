"""Principal component analysis (PCA) of dense vectors using a single-pass covariance matrix."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sylvamix.operators.batches import map_vectors, sum_batches, to_matrix

# When choosing an axis's sign, magnitudes equal to this many decimal places count as ties.
DECIMALS = 9


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model.

    `axes` holds one unit vector per row, sorted by explained variance (`variances`) in descending
    order. `total_variance` is the variance summed over all input features.
    """

    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, df: DataFrame, n_features: int, n_components: int) -> "PrincipalAxes":
        """Compute the top principal axes of `features`, which must already be centered.

        Each axis is oriented so that its largest-magnitude entry (the first, on ties) is positive.
        """

        def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            vectors = to_matrix(batch["features"], n_features)
            yield from enumerate([len(vectors), vectors.T @ vectors])

        count, gram_matrix = sum_batches(
            df.select("features"), compute_moments, [(1,), (n_features, n_features)]
        )
        covariance = gram_matrix / count.clip(1)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        axes = eigenvectors.T[::-1][:n_components]
        largest_entries = np.take_along_axis(
            axes, abs(axes).round(DECIMALS).argmax(1)[:, None], 1
        )
        return cls(
            axes * np.sign(largest_entries),
            eigenvalues[::-1][:n_components].clip(0),
            covariance.trace(),
        )

    def coordinates(self) -> Column:
        """Project `features` onto the principal axes, returning an array column."""
        axes = self.axes
        projection = map_vectors(
            "features", axes.shape[1], lambda x: [x @ axes.T], "all array<double>"
        )
        return projection["all"]

    def describe(self) -> list[dict]:
        """Return each axis's `variance`, explained variance ratio (`share`) and `entries`."""
        return [
            {
                "variance": variance,
                "share": variance / (self.total_variance or 1),
                "entries": axis,
            }
            for variance, axis in zip(self.variances.tolist(), self.axes.tolist())
        ]
