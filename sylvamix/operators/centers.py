"""Assign vectors to their nearest cluster center and evaluate clustering quality."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    posexplode,
)

from sylvamix.functions.columns import unpack_struct
from sylvamix.operators.batches import map_vectors
from sylvamix.operators.statistics import feature_moments
from sylvamix.runtime import collect_bounded, create_small_dataframe

MAX_CENTERS = 100_000
SCORES_PER_BLOCK = 2**17
# Relative tolerance, well above the floating-point error of a vector norm.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Centers:
    """Cluster centers, stored as the rows of `matrix` in ascending order of `ids`."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def numbered(cls, vectors: Sequence[Sequence[float]]) -> "Centers":
        """Create centers with sequential ids starting at 0."""
        matrix = np.array(vectors, float) if len(vectors) else np.empty((0, 0))
        return cls(np.arange(len(matrix)), matrix)

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        """The number of features."""
        return self.matrix.shape[1]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `center_id` nearest to `features` and its `distance`; ties go to the lowest id.

        The centers are sent to the executors to avoid a shuffle. With no centers, returns no rows.
        """

        def find_nearest(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices, distances = self.nearest(points)
            return self.ids[indices], distances

        assignment = map_vectors(
            "features", self.width, find_nearest, "center_id bigint, distance double"
        )
        return df.filter(lit(len(self) > 0)).select("*", unpack_struct(assignment))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each point's nearest center and the Euclidean distance to it."""
        indices = self.nearest_slots(points)
        return indices, np.sqrt(squared_norms(points - self.matrix[indices]))

    def nearest_slots(self, points: np.ndarray) -> np.ndarray:
        """Return the row index in `matrix` of each point's nearest center."""
        indices = np.empty(len(points), np.int64)
        step = max(SCORES_PER_BLOCK // len(self), 1)
        for start in range(0, len(points), step):
            indices[start : start + step] = self._nearest_in_block(
                points[start : start + step]
            )
        return indices

    def to_table(self, spark: SparkSession, set_name: str) -> DataFrame:
        """Return one row per center, in the schema that `load_center_sets` expects."""
        rows = zip(self.ids.tolist(), [set_name] * len(self), self.matrix.tolist())
        return create_small_dataframe(
            spark, rows, "center_id bigint, set_name string, center array<double>"
        )

    def coordinates(self, spark: SparkSession, sizes: Sequence[float]) -> DataFrame:
        """Return the `value` and cluster size `n_rows` for each `center_id` and feature `pos`."""
        rows = zip(self.ids.tolist(), self.matrix.tolist(), map(int, sizes))
        centers_df = create_small_dataframe(
            spark, rows, "center_id bigint, center array<double>, n_rows bigint"
        )
        return centers_df.select(
            "center_id", posexplode("center").alias("pos", "value"), "n_rows"
        )

    @cached_property
    def _distinct_slots(self) -> np.ndarray:
        return np.sort(np.unique(self.matrix, axis=0, return_index=True)[1])

    @cached_property
    def _scoring(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct centers, and the matrix that scores them for a point with a 1 appended."""
        centers = self.matrix[self._distinct_slots]
        return centers, np.vstack([-2 * centers.T, squared_norms(centers)])

    def _within_reach(self, max_norm: float) -> np.ndarray:
        """Return the indices of the distinct centers to consider for points within `max_norm`.

        A center is pruned if it cannot be as close to such a point as the smallest-norm center.
        """
        norms = np.sqrt(self._scoring[1][-1])
        return np.flatnonzero(
            ~(norms > (2 * max_norm + norms.min()) * (1 + ROUNDING_MARGIN))
        )

    def _nearest_in_block(self, points: np.ndarray) -> np.ndarray:
        """Rank centers with one matrix product, and resolve near ties using exact differences.

        The product loses precision for large norms, so it is only trusted when the best score's
        margin exceeds the rounding tolerance.
        """
        rows = np.arange(len(points))
        sq_norms = squared_norms(points)
        candidates = self._within_reach(np.sqrt(sq_norms.max()))
        centers, scoring_matrix = self._scoring
        centers = centers[candidates]
        scoring_matrix = scoring_matrix[:, candidates]
        scores = np.column_stack([points, np.ones(len(points))]) @ scoring_matrix
        best_indices = scores.argmin(axis=1)
        min_scores = scores[rows, best_indices]
        tolerance = (
            32 * self.width * np.finfo(float).eps * (sq_norms + np.abs(min_scores))
        )
        scores[rows, best_indices] = np.inf
        # On short rows, NumPy's argmin is much faster than min.
        near_ties = np.flatnonzero(
            ~(scores[rows, scores.argmin(axis=1)] > min_scores + tolerance)
        )
        best_indices[near_ties] = squared_norms(
            points[near_ties, None] - centers
        ).argmin(axis=1)
        return self._distinct_slots[candidates[best_indices]]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the sum of squares along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def load_center_sets(df: DataFrame) -> dict[str, Centers]:
    """Load centers from a table of `center_id`, `set_name` and `center`, keyed by set name."""
    centers_df = df.select("center_id", "set_name", "center")
    centers_by_set = defaultdict(dict)
    for center_id, set_name, center in sorted(
        collect_bounded(centers_df, MAX_CENTERS, "centres")
    ):
        centers_by_set[set_name][center_id] = center
    return {
        set_name: Centers(
            np.array(list(centers)), np.array(list(centers.values()), float)
        )
        for set_name, centers in centers_by_set.items()
    }


def assign_to_center_sets(df: DataFrame, center_sets: Sequence[Centers]) -> DataFrame:
    """Like `Centers.assign` for several sets in one pass, returning each row once per set."""
    if not center_sets:
        return Centers.numbered([]).assign(df)

    def find_nearest(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices_per_set, distances = zip(
            *(centers.nearest(points) for centers in center_sets)
        )
        ids = [
            centers.ids[indices]
            for centers, indices in zip(center_sets, indices_per_set)
        ]
        return np.column_stack(ids), np.column_stack(distances)

    schema = "center_id array<bigint>, distance array<double>"
    return df.select(
        "*",
        unpack_struct(
            map_vectors("features", center_sets[0].width, find_nearest, schema)
        ),
    ).select(*df.columns, inline(arrays_zip("center_id", "distance")))


def silhouette_scores(df: DataFrame, centers: Centers) -> DataFrame:
    """Return each non-empty cluster's size `n` and mean `silhouette`, using squared distances.

    A point's mean squared distance to a whole cluster is its squared distance to the cluster's
    mean plus the cluster's variance, so two passes over `df` replace an all-pairs comparison.
    """
    moments = feature_moments(centers.assign(df), by=["center_id"])
    stats_df = moments.select("center_id", "pos", "n", "mean", "stddev")
    sizes, variances = np.zeros((2, len(centers)))
    means = np.zeros_like(centers.matrix)
    for center_id, pos, n, mean, stddev in collect_bounded(
        stats_df, means.size, "coordinates"
    ):
        index = np.searchsorted(centers.ids, center_id)
        sizes[index], means[index, pos] = n, mean
        variances[index] += stddev**2

    def score_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels, _ = centers.nearest(points)
        intra_dist = squared_norms(points - means[labels]) + variances[labels]
        intra_dist *= sizes[labels] / np.maximum(sizes[labels] - 1, 1)
        inter_dist = np.full(len(points), np.inf)
        for index in np.flatnonzero(sizes):
            cluster_dist = squared_norms(points - means[index]) + variances[index]
            np.minimum(inter_dist, cluster_dist, out=inter_dist, where=labels != index)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[labels] > 1) & np.isfinite(inter_dist) & (max_dist > 0)
        scores = np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(points)),
            where=is_defined,
        )
        return centers.ids[labels], scores

    score_struct = map_vectors(
        "features", centers.width, score_points, "center_id bigint, silhouette double"
    )
    return (
        df.filter(lit(len(centers) > 0))
        .select(unpack_struct(score_struct))
        .groupBy("center_id")
        .agg(count("*").alias("n"), avg("silhouette").alias("silhouette"))
    )


def drift(assigned_df: DataFrame, period_col: str) -> DataFrame:
    """Return each period's row count `n`, mean distance `score`, and `drift` from 0 to 1.

    Drift is the total variation distance: the fraction of the period's rows that would have to
    change cluster for its cluster distribution to match that of all periods combined.
    """
    counts = assigned_df.groupBy(period_col, "center_id").agg(
        count("*").alias("n"), F.sum("distance").alias("distance")
    )

    def count_rows(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*keys))

    excess = col("n") / count_rows(period_col) - count_rows("center_id") / count_rows()
    return (
        counts.withColumn("excess", greatest(excess, lit(0.0)))
        .groupBy(period_col)
        .agg(
            F.sum("n").alias("n"),
            (F.sum("distance") / F.sum("n")).alias("score"),
            F.sum("excess").alias("drift"),
        )
    )
