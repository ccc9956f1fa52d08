"""Range partitioning with splitters drawn from a size-weighted sample.

A row's sort position is a short binary key plus a tiebreaker that orders rows within that key. Rows
with the same key stay in one range, and a key is split only if it is too large to fit.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    count,
    get,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sylvamix.functions.columns import evaluate_once, deterministic_uniform
from sylvamix.llm.frames import json_literal
from sylvamix.runtime import materialize_with_metrics, shuffle_partitions

SAMPLES_PER_RANGE = 16
MAX_LOAD_FACTOR = 2.0
MAX_SUBDIVISIONS = 3
MIN_TIEBREAKER = -(2**63)

Splitter = tuple[bytes, int]


def sort_position(key: Column, tie: Column) -> Column:
    """Build a struct that sorts by the bytes of `key` (null as empty), then by a hash of `tie`."""
    key = coalesce(key.cast("binary"), lit(b""))
    return struct(key.alias("key"), xxhash64(tie).alias("tie"))


@dataclass(frozen=True)
class Ranges:
    """Ranges of sort positions with exact sizes and row counts. Splitter i starts range i + 1."""

    splitters: list[Splitter]
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        position: Column,
        size: Column,
        n_ranges: int,
        seed: int,
        fenced: bool = False,
    ) -> "Ranges":
        """Compute about `n_ranges` ranges balanced by `size`, which must be positive for each row.

        The input is read once. The whole table is split first, then oversized ranges are
        subdivided. Data collected to the driver scales with `n_ranges`, not the row count. If
        `fenced`, each split key gets its own dedicated ranges, so they can be merged again.
        """
        positions, totals = materialize_with_metrics(
            rows.select(position.alias("position"), size.cast("bigint").alias("size")),
            size=zeroifnull(F.sum("size")),
            count=count("*"),
        )
        target_size = max(totals["size"] / n_ranges, 1)
        ranges = cls([], np.array([totals["size"]]), np.array([totals["count"]]))
        oversized = [0] if totals["count"] > 1 else []
        for attempt in range(1 + MAX_SUBDIVISIONS):
            if not oversized:
                break
            new_splitters = ranges._sample_splitters(
                positions, oversized, target_size, seed + attempt
            )
            if fenced:
                new_splitters += _split_key_boundaries(new_splitters)
            ranges, splittable_sizes = cls._measure(
                positions, sorted({*ranges.splitters, *new_splitters})
            )
            oversized = np.flatnonzero(
                splittable_sizes > MAX_LOAD_FACTOR * target_size
            ).tolist()
        return ranges

    @property
    def cuts_key(self) -> np.ndarray:
        """A mask of the splitters that fall within the rows of a single key."""
        return np.array([tie != MIN_TIEBREAKER for _, tie in self.splitters], bool)

    def deal(self, rows: DataFrame, position: Column, name: str) -> DataFrame:
        """Add each row's range id as column `name` and repartition by it."""
        with_range_id = rows.withColumn(name, _locate(self.splitters, position))
        return with_range_id.repartitionById(shuffle_partitions(rows), name)

    def _sample_splitters(
        self, positions: DataFrame, oversized: list[int], target_size: float, seed: int
    ) -> list[Splitter]:
        stride = target_size / SAMPLES_PER_RANGE
        sample = (
            positions.filter(
                deterministic_uniform(seed, "position") * stride < F.col("size")
            )
            .withColumn("range", _locate(self.splitters, F.col("position")))
            .filter(
                array_contains(json_literal(oversized, "array<int>"), F.col("range"))
            )
            .groupBy("range", "position.key", "position.tie")
            .agg(F.sum(greatest("size", lit(stride))).alias("weight"))
            .toArrow()
        )
        sorted_sample = sorted(zip(*sample.to_pydict().values()))
        return [
            splitter
            for range_id, group in groupby(sorted_sample, lambda row: row[0])
            for splitter in _weighted_quantiles(
                list(group), round(self.sizes[range_id] / target_size), target_size
            )
        ]

    @classmethod
    def _measure(
        cls, positions: DataFrame, splitters: list[Splitter]
    ) -> tuple["Ranges", np.ndarray]:
        """Return the ranges and the size of each minus its largest row, which cannot be split."""
        range_stats = (
            positions.groupBy(_locate(splitters, F.col("position")).alias("range"))
            .agg(F.sum("size"), count("*"), F.max("size"))
            .toArrow()
        )
        dense_stats = np.zeros((3, len(splitters) + 1), np.int64)
        dense_stats[:, range_stats["range"].to_numpy()] = [
            col.to_numpy() for col in range_stats.columns[1:]
        ]
        sizes, counts, max_row_sizes = dense_stats
        return cls(splitters, sizes, counts), sizes - max_row_sizes


def _weighted_quantiles(
    sample: list[tuple], n_parts: int, target_size: float
) -> list[Splitter]:
    """Return splitters that divide a sorted sample into parts of equal weight."""
    _, keys, ties, weights = zip(*sample)
    key_weights = dict.fromkeys(keys, 0.0)
    for key, weight in zip(keys, weights):
        key_weights[key] += weight
    cum_weights = np.cumsum(weights)
    indices = cum_weights.searchsorted(
        cum_weights[-1] * np.arange(1, n_parts) / n_parts, "right"
    )
    return [
        (
            keys[i],
            (
                ties[i]
                if key_weights[keys[i]] - weights[i] > target_size
                else MIN_TIEBREAKER
            ),
        )
        for i in indices
    ]


def _split_key_boundaries(splitters: list[Splitter]) -> list[Splitter]:
    """Return splitters immediately before and after each key that is split across ranges."""
    split_keys = {key for key, tie in splitters if tie != MIN_TIEBREAKER}
    return [
        (key + suffix, MIN_TIEBREAKER) for key in split_keys for suffix in (b"", b"\0")
    ]


def _locate(splitters: list[Splitter], position: Column) -> Column:
    """Count the sorted `splitters` at or before `position` using binary search."""
    splitter_array = json_literal(
        [{"key": key, "tie": tie} for key, tie in splitters],
        "array<struct<key:binary,tie:bigint>>",
    )
    strides = [2**power for power in range(len(splitters).bit_length(), -1, -1)]

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(splitter_array, index + stride - 1) <= target
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(lit(strides), lit(0), advance)

    return evaluate_once(position, binary_search)
