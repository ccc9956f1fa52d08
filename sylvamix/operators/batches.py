"""Helpers for running NumPy matrix operations over the Arrow batches of a DataFrame."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count
from pyspark.sql.types import StructType

from sylvamix.functions.columns import ColumnOrName
from sylvamix.runtime import cached, materialize_with_count, partition_count

CELLS_PER_CHUNK = 2**14
MAX_COLLECTED_CELLS = 2**20
MAX_HISTOGRAM_ROWS = 4096

Shapes = Sequence[tuple[int, ...]]
# Maps a batch to pairs of (index of a total, array to add to that total).
ContributionFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
# `sum_batches` with its DataFrame argument already bound.
SummationFn = Callable[[ContributionFn, Shapes], list[np.ndarray]]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """View a column of vectors as a matrix. Every vector must have `width` elements."""
    values, offsets = to_ragged(vectors)
    if vectors.null_count or (np.diff(offsets) != width).any():
        raise ValueError(f"every vector must hold {width} values")
    return values.reshape(len(vectors), width)


def to_ragged(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow column, or a matrix to a list column."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_sparse_vectors(
    indices: np.ndarray, values: np.ndarray, offsets: np.ndarray, width: int
) -> pa.Array:
    """Build a column of sparse `pyspark.ml` vectors. `indices` must ascend within each row."""
    offsets, n_rows = offsets.astype(np.int32), len(offsets) - 1
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, width, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def map_vectors(
    vectors: ColumnOrName,
    width: int,
    func: Callable[[np.ndarray], Sequence[np.ndarray]],
    schema: str,
) -> Column:
    """Return a struct column computed by `func`, which maps a matrix to one array per schema field.

    Only the vector column is transferred out of the JVM. A null vector yields a null struct.
    """
    struct_type = StructType.fromDDL(schema)

    def apply(batch: pa.Array) -> pa.Array:
        results = func(to_matrix(batch.drop_null(), width))
        structs = pa.StructArray.from_arrays(
            [to_column(result) for result in results], struct_type.names
        )
        if not batch.null_count:
            return structs
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        return structs.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return arrow_udf(apply, struct_type)(vectors)


def sum_rows_by(group_ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum `rows` by `group_ids` into a matrix of `size` rows, where row i is the sum of group i."""
    width = rows.shape[1]
    flat_indices = (group_ids[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_indices, rows.ravel(), size * width).reshape(size, width)


def distinct_points(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct `features` vectors in each `by` group with their row count `n`.

    Iterative fits weight each point by `n`, so any number of duplicates costs only one row.
    """
    return frame.groupBy(*by, "features").agg(count("*").alias("n"))


def sum_batches(
    frame: DataFrame, contributions: ContributionFn, shapes: Shapes
) -> list[np.ndarray]:
    """Sum the `contributions` of all batches in one pass, returning one total per shape.

    Each task emits one set of partial sums. Unless their combined size is small, Spark reduces them
    by chunk first, so the data collected to the driver does not grow with the number of tasks.
    """
    size = _cell_offsets(shapes)[-1]
    schema = "start bigint, amounts array<double>"

    def make_chunk(start: int, amounts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "amounts": to_column(amounts[None])})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = _sum_contributions(batches, contributions, shapes)
        for start in range(0, size, CELLS_PER_CHUNK):
            yield make_chunk(start, partial_sums[start : start + CELLS_PER_CHUNK])

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, amounts in _sum_chunks(batches).items():
            yield make_chunk(start, amounts)

    chunks = frame.mapInArrow(sum_partition, schema)
    if partition_count(frame) * size > MAX_COLLECTED_CELLS:
        chunks = chunks.repartition("start").mapInArrow(sum_chunks, schema)
    totals = np.zeros(size)
    for start, amounts in _sum_chunks(chunks.toArrow().to_batches()).items():
        totals[start : start + len(amounts)] = amounts
    return _unflatten_cells(totals, shapes)


@contextmanager
def repeated_sums(points: DataFrame) -> Iterator[SummationFn]:
    """Materialize weighted points and yield a function that sums over them in each fit iteration.

    Low-cardinality data reduces to a small histogram regardless of row count. A histogram of up to
    `MAX_HISTOGRAM_ROWS` is collected to the driver once; a larger one is cached on the executors.
    """
    materialized_df, n_points = materialize_with_count(points)
    if n_points > MAX_HISTOGRAM_ROWS:
        with cached(materialized_df):
            yield partial(sum_batches, materialized_df)
        return
    histogram = materialized_df.toArrow().combine_chunks().to_batches()
    yield lambda contributions, shapes: _unflatten_cells(
        _sum_contributions(histogram, contributions, shapes), shapes
    )


def total_weight(points: SummationFn) -> int:
    """Return the number of input rows that the weighted points represent."""
    return int(
        points(lambda batch: [(0, batch["n"].to_numpy().sum())], [(1,)])[0].item()
    )


def _sum_contributions(
    batches: Iterable[pa.RecordBatch], contributions: ContributionFn, shapes: Shapes
) -> np.ndarray:
    flat_totals = np.zeros(_cell_offsets(shapes)[-1])
    totals = _unflatten_cells(flat_totals, shapes)
    for batch in batches:
        for index, amount in contributions(batch):
            totals[index] += amount
    return flat_totals


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = defaultdict(float)
    for batch in batches:
        for start, amounts in zip(batch["start"].to_pylist(), batch["amounts"]):
            totals[start] += amounts.values.to_numpy()
    return totals


def _cell_offsets(shapes: Shapes) -> list[int]:
    return np.cumsum([0, *(np.prod(shape, dtype=int) for shape in shapes)]).tolist()


def _unflatten_cells(cells: np.ndarray, shapes: Shapes) -> list[np.ndarray]:
    parts = np.split(cells, _cell_offsets(shapes)[1:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]
