"""k-nearest-neighbor self-join by cosine similarity, for low-dimensional dense vectors.

Unit vectors are partitioned into Voronoi cells of a few hundred around pivot rows. Each query first
searches its own cell, which bounds the distance to its neighbors. It then probes the cells whose
boundary lies within that radius: all of them for an exact result, or only the nearest few. The
probe count for a target recall is calibrated by brute-force search on a sample of rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, transform, xxhash64

from sylvamix.functions.columns import rounded_sort_key, deterministic_uniform
from sylvamix.functions.vectors import length, scaled_to_unit_length
from sylvamix.operators.batches import to_matrix
from sylvamix.operators.centers import MAX_CENTERS, Centers
from sylvamix.operators.joins import Lookup, tile
from sylvamix.operators.ranking import top_per_group
from sylvamix.runtime import DEFAULT_SEED, materialize, materialize_with_count

ROWS_PER_CELL = 250
# Every row is compared with every pivot, so the pivot count grows at most with sqrt(row count).
CELLS_PER_ROOT = 4
ROWS_PER_TILE = 2_500
SCORES_PER_BLOCK = 2**20

N_RECALL_QUERIES = 2_000
MARGIN = 3

# Cosines are compared to this many decimal places, with ties broken by ascending key.
DECIMALS = 9
# Vectors with a smaller norm are rounding noise and have no meaningful direction.
MIN_NORM = 1e-9


def has_nonzero_norm() -> Column:
    """Return whether the norm of `features` exceeds `MIN_NORM`."""
    return length("features") > MIN_NORM


def nearest_neighbors(
    df: DataFrame, key: str, top: int, n_probes: int | None = None
) -> DataFrame:
    """Find the `top` nearest other rows for each unique `key`, by cosine similarity of `features`.

    Returns one row per `key` and rank `place`, with the `neighbor` and its exact `cosine`. Rows
    with the same direction share one query. The search is exact unless `n_probes` limits it.
    """
    return CellIndex.of(df, key, top).search(n_probes)


class ProbeCalibration(NamedTuple):
    """The number of cells to probe (None for all) and its `recall` on `n_trials` sampled rows."""

    n_probes: int | None = None
    recall: float = 1.0
    n_trials: int = 0


@dataclass(frozen=True)
class CellIndex:
    """An index of all nonzero `points`, with the candidates' cell assignments in `homes`."""

    key: str
    top: int
    points: DataFrame
    homes: DataFrame
    pivots: Centers

    @classmethod
    def of(cls, df: DataFrame, key: str, top: int) -> "CellIndex":
        """Index the `features` of each unique `key` to search for `top` neighbors."""
        normalized = scaled_to_unit_length("features").alias("features")
        rounded = transform(
            "features", lambda x: rounded_sort_key(x, DECIMALS).cast("bigint")
        )
        points = df.filter(has_nonzero_norm()).select(col(key).alias("key"), normalized)
        points = materialize(points.withColumn("direction", xxhash64(rounded)))
        # Ties go to the lower key, so only the first `top + 1` rows per direction can be neighbors.
        candidates, n = materialize_with_count(
            top_per_group(points, ["direction"], ["key"], top + 1)
        )
        n_cells = math.ceil(
            min(n / ROWS_PER_CELL, CELLS_PER_ROOT * math.sqrt(n), MAX_CENTERS)
        )
        pivot_rows = (
            candidates.filter(col("place") == 1).orderBy(xxhash64("key")).limit(n_cells)
        )
        pivots = Centers.numbered([row["features"] for row in pivot_rows.collect()])
        return cls(key, top, points, materialize(pivots.assign(candidates)), pivots)

    def search(self, n_probes: int | None = None) -> DataFrame:
        """Find the neighbors of every indexed point. See `nearest_neighbors` for the output."""
        matches = self._probe(
            self.top + 1, len(self.pivots) if n_probes is None else n_probes
        )
        by_direction = Lookup.of(
            matches.withColumnRenamed("key", "direction"), "direction"
        )
        point_matches = by_direction.attach(self.points.select("key", "direction"))
        neighbors = _best(point_matches.filter(col("key") != col("neighbor")), self.top)
        return neighbors.select(
            col("key").alias(self.key), "place", "neighbor", "cosine"
        )

    def calibrate(
        self,
        min_recall: float,
        n_trials: int = N_RECALL_QUERIES,
        seed: int = DEFAULT_SEED,
    ) -> ProbeCalibration:
        """Find the smallest probe count that achieves a recall of at least `min_recall`.

        Up to `n_trials` random rows are compared with all rows in one pass. Their mean recall must
        exceed `min_recall` by `MARGIN` standard errors. A `min_recall` of 1 selects exact search.
        """
        if not 0 < min_recall <= 1:
            raise ValueError(f"a recall lies above 0 and up to 1, not at {min_recall}")
        probe_counts = (
            self._probes_needed(n_trials, seed) if min_recall < 1 else np.empty(0)
        )
        for n_probes in np.unique(probe_counts):
            recalls = (probe_counts <= n_probes).mean(axis=1)
            if (
                recalls.mean() - MARGIN * recalls.std() / math.sqrt(len(recalls))
                >= min_recall
            ):
                return ProbeCalibration(
                    int(n_probes), float(recalls.mean()), len(recalls)
                )
        return ProbeCalibration()

    @property
    def _residents(self) -> DataFrame:
        return self.homes.select("key", "features", "center_id")

    def _probe(self, top: int, n_probes: int) -> DataFrame:
        """Find the `top` nearest points per `direction` (as `key`), including self-matches."""
        candidates = self._residents
        deduplicated = self.homes.filter(col("place") == 1)
        queries = deduplicated.select(
            col("direction").alias("key"), "features", "center_id"
        )

        local_matches = _search(queries.withColumn("floor", lit(-1.0)), candidates, top)
        local_best = materialize(_best(local_matches, top))
        thresholds = local_best.filter(col("place") == top).select(
            "key", col("cosine").alias("floor")
        )
        bounded_queries = materialize(
            queries.join(thresholds, "key", "left").fillna(-1.0, ["floor"])
        )
        probe_matches = _search(
            _explode_probes(bounded_queries, self.pivots, n_probes), candidates, top
        )
        return _best(local_best.drop("place").union(probe_matches), top).drop("place")

    def _probes_needed(self, n_trials: int, seed: int) -> np.ndarray:
        """Return the probe count needed to reach each true neighbor of each sampled row."""
        sampled = self.points.orderBy(deterministic_uniform(seed, "key"), "key").limit(
            n_trials
        )
        queries = sampled.select("key", "features", lit(-1.0).alias("floor")).toArrow()
        if len(queries) < 2:
            return np.empty(0)
        ground_truth = _brute_force_neighbors(queries, self._residents, self.top)
        cells = dict(
            ground_truth.groupBy("key").agg(collect_list("center_id")).collect()
        )
        vectors = to_matrix(queries["features"], self.pivots.width)
        probe_counts = []
        for key, vector in zip(queries["key"].to_pylist(), vectors[:, None]):
            (dists,) = _boundary_distances(
                vector, self.pivots.nearest_slots(vector), self.pivots
            )
            target_dists = dists[cells[key]]
            probe_counts.append(
                np.where(
                    np.isinf(target_dists),
                    0,
                    np.sort(dists).searchsorted(target_dists, "right"),
                )
            )
        return np.array(probe_counts)


def _brute_force_neighbors(
    queries: pa.Table, residents: DataFrame, top: int
) -> DataFrame:
    """Find each query's `top` nearest `residents` and their `center_id`, excluding self-matches."""
    block_size = math.ceil(SCORES_PER_BLOCK / len(queries))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), block_size):
                candidates = batch.slice(offset, block_size).sort_by("key")
                query_idx, match_idx, cosine = _top_matches(
                    queries, candidates, top + 1
                )
                matched = (
                    candidates.select(["key", "center_id"]).take(match_idx).columns
                )
                keys = queries["key"].take(query_idx).combine_chunks()
                yield pa.record_batch([keys, *matched, cosine], schema.names)

    neighbor = col("key").alias("neighbor")
    cosine = lit(None).cast("double").alias("cosine")
    schema = residents.select("key", neighbor, "center_id", cosine).schema
    return _best(
        residents.mapInArrow(scan_batches, schema).filter(
            col("key") != col("neighbor")
        ),
        top,
    )


def _boundary_distances(
    vectors: np.ndarray, cell_ids: np.ndarray, pivots: Centers
) -> np.ndarray:
    """Return each vector's distance to every cell boundary, with infinity for its own cell.

    The boundary between two cells is the hyperplane halfway between their pivots.
    """
    cosines = vectors @ pivots.matrix.T
    row_idx = np.arange(len(vectors))
    pivot_dists = np.sqrt(
        (2 - 2 * pivots.matrix[cell_ids] @ pivots.matrix.T).clip(MIN_NORM)
    )
    dists = (cosines[row_idx, cell_ids, None] - cosines) / pivot_dists
    dists[row_idx, cell_ids] = np.inf
    return dists


def _best(matches: DataFrame, top: int) -> DataFrame:
    return top_per_group(
        matches, ["key"], [rounded_sort_key("cosine", DECIMALS).desc(), "neighbor"], top
    )


def _explode_probes(queries: DataFrame, pivots: Centers, n_probes: int) -> DataFrame:
    """Replicate each query to the nearest other cells that may hold a cosine above its `floor`."""

    def explode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(rows["features"], pivots.width)
        cell_ids = rows["center_id"].to_numpy()
        radius = np.sqrt(2 - 2 * (rows["floor"].to_numpy() - 10.0**-DECIMALS))
        dists = _boundary_distances(vectors, cell_ids, pivots)
        nearest = dists.argpartition(min(n_probes, len(pivots) - 1))[:, :n_probes]
        query_idx, probe_idx = np.nonzero(
            np.take_along_axis(dists, nearest, 1) <= radius[:, None]
        )
        probed_cells = nearest[query_idx, probe_idx]
        col_idx = rows.schema.get_field_index("center_id")
        return rows.take(query_idx).set_column(
            col_idx, "center_id", pa.array(probed_cells)
        )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values_per_row = max(len(pivots), min(n_probes, len(pivots)) * pivots.width)
            block_size = math.ceil(SCORES_PER_BLOCK / values_per_row)
            yield from (
                explode_block(batch.slice(offset, block_size))
                for offset in range(0, len(batch), block_size)
            )

    return queries.mapInArrow(explode_batches, queries.schema)


def _search(visitors: DataFrame, residents: DataFrame, top: int) -> DataFrame:
    """Match queries (`visitors`) against candidates (`residents`) in the same cell.

    Returns the `top` matches per query and tile whose cosine meets the query's `floor` threshold.
    """

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx = np.empty(0, int)
        match_idx = np.empty(0, int)
        cosine = np.empty(0)
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("key")
            query_idx, match_idx, cosine = _top_matches(queries, candidates, top)
        keys = {
            "key": queries["key"].take(query_idx),
            "neighbor": candidates["key"].take(match_idx),
        }
        return pa.table({**keys, "cosine": cosine})

    # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
    residents = residents.select(*(col(name).alias(name) for name in residents.columns))
    left, right = tile(visitors, residents, "center_id", ROWS_PER_TILE)
    key_type, neighbor_type = (
        df.schema["key"].dataType.simpleString() for df in (visitors, residents)
    )
    tiles = left.groupBy("center_id", "tile").cogroup(
        right.groupBy("center_id", "tile")
    )
    return tiles.applyInArrow(
        search_tile, f"key {key_type}, neighbor {neighbor_type}, cosine double"
    )


def _top_matches(
    queries: pa.Table, candidates: pa.Table, top: int
) -> tuple[np.ndarray, ...]:
    n_features = len(candidates["features"][0])
    cosines = (
        to_matrix(queries["features"], n_features)
        @ to_matrix(candidates["features"], n_features).T
    )
    thresholds = queries["floor"].to_numpy() - 10.0**-DECIMALS
    active_idx = np.flatnonzero(cosines.max(axis=1) >= thresholds)

    sort_keys = np.arange(len(candidates)) / len(candidates) - np.rint(
        cosines[active_idx] * 10.0**DECIMALS
    )
    k = min(top, len(candidates))
    query_idx = active_idx.repeat(k)
    match_idx = np.argpartition(sort_keys, k - 1)[:, :k].ravel()
    cosine = cosines[query_idx, match_idx]
    meets_threshold = cosine >= thresholds[query_idx]
    return (
        query_idx[meets_threshold],
        match_idx[meets_threshold],
        cosine[meets_threshold].clip(-1, 1),
    )
