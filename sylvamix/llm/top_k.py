"""Exact maximum inner product search using cover trees over both queries and candidates.

A shared set of pivots partitions the space into cells. Each cell is split into blocks of bounded
size, and each block's tree is serialized as one row. Queries are first searched in their own cell
to get a lower bound (`floor`) on their kth score. Query blocks are then joined to the blocks of the
cells that can still reach those bounds, and each pair is searched with a dual-tree traversal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    pmod,
    raise_error,
    transform,
    when,
    xxhash64,
)

from sylvamix.functions.columns import bigint, unpack_struct
from sylvamix.llm.cover_tree import (
    NO_SCORE,
    OVERFLOW,
    CoverTree,
    DualTreeSearch,
    pairwise_distances,
    greedy_net,
)
from sylvamix.llm.frames import bounded_sample, json_literal
from sylvamix.llm.text_arrays import sizes_to_bounds
from sylvamix.operators.batches import map_vectors, to_matrix
from sylvamix.operators.ranking import top_per_group
from sylvamix.runtime import (
    DEFAULT_SEED,
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
    create_small_dataframe,
)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
MAX_CELLS = 1024
SAMPLES_PER_CELL = 16


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return floor(`scale` * x) for each component, or null if any component is not finite.

    Fails the job if a result overflows 64 bits.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        error_message = format_string("the component %s overflows 64 bits", component)
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error(error_message)
        )

    return when(
        forall(vector, lambda x: F.abs(x) < np.inf), transform(vector, quantize)
    )


@dataclass(frozen=True)
class _Index:
    """Rows of `block`, `cell` and `tree`, plus each cell's pivot, radius and block id range."""

    trees: DataFrame
    pivots: np.ndarray
    radii: np.ndarray
    block_bounds: np.ndarray


@dataclass(frozen=True)
class InnerProductSearch:
    """Finds the top `k` candidates for each query. Only `k` and `skip_own_id` affect the results.

    Pivots are chosen from a sample of at most 16,384 vectors, but every vector is indexed. A cell
    with more than `block_rows` points, e.g. from many duplicate vectors, is split by id hash.
    """

    k: int = 10
    skip_own_id: bool = True
    block_rows: int = 4096
    leaf_size: int = 128
    seed: int = DEFAULT_SEED

    def run(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `query_id`, one-based `rank`, `vec_id` and `score`; ties go to the smaller id.

        Both inputs need a `vec_id` and an integer `vector`. Rows with a null id, vector or
        component are dropped, short vectors are zero-padded, and rows are deduplicated. Queries
        with the same id share one result list. Vectors may be of any size, but the job fails if a
        score that belongs in the result overflows 64 bits.
        """
        queries, query_metrics = _materialize_valid_points(queries)
        candidates, candidate_metrics = _materialize_valid_points(candidates)
        if not query_metrics["n_rows"] or not candidate_metrics["n_rows"]:
            return create_small_dataframe(queries.sparkSession, [], RESULT_SCHEMA)
        width = max(query_metrics["width"], candidate_metrics["width"], 1)
        queries = _pad_vectors(queries, width)
        candidates = _pad_vectors(candidates, width)

        n_cells = self._n_cells(candidate_metrics["n_rows"])
        sample_df = bounded_sample(
            candidates, "vec_id", SAMPLES_PER_CELL * n_cells, self.seed
        )
        sample = sample_df.toArrow() or candidates.limit(1).toArrow()
        sample = to_matrix(sample["vector"], width).astype(float)
        pivots = sample[greedy_net(sample, 0, n_cells)[0]]
        candidate_index = self._index(candidates, pivots)

        # The leading pivots form a coarser net, which suits the smaller number of queries.
        queries_with_bounds = queries.drop("floor").join(
            self._floors(queries, candidate_index), "vec_id", "left"
        )
        query_index = self._index(
            queries_with_bounds, pivots[: self._n_cells(query_metrics["n_rows"])]
        )
        probes = query_index.trees.select(
            "tree", explode(_candidate_blocks(candidate_index)).alias("block")
        )
        top_k_df = self._best(probes, candidate_index).withColumnRenamed(
            "place", "rank"
        )
        overflow_error = raise_error(
            format_string("a score of %s overflows 64 bits", "query_id")
        )
        score = when(F.abs("score") < OVERFLOW, col("score")).otherwise(overflow_error)
        return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))

    def _n_cells(self, n_rows: int) -> int:
        return min(2 * n_rows // self.block_rows + 1, MAX_CELLS)

    def _floors(self, queries: DataFrame, index: _Index) -> DataFrame:
        """Return each query's kth score in one block of its own cell, if it has k matches there."""
        initial_block = _select_block(index.block_bounds, col("cell"), col("block"))
        probes = self._index(queries, index.pivots).trees.select(
            "tree", initial_block.alias("block")
        )
        kth_matches = self._best(probes, index).filter(col("place") == self.k)
        return kth_matches.select(
            col("query_id").alias("vec_id"), col("score").alias("floor")
        )

    def _index(self, points: DataFrame, pivots: np.ndarray) -> _Index:
        width, leaf_size = pivots.shape[1], self.leaf_size

        def find_nearest_pivot(vectors: np.ndarray) -> list[np.ndarray]:
            distances = pairwise_distances(vectors.astype(float), pivots)
            return [distances.argmin(1).astype(np.int32), distances.min(1)]

        def build_tree(block: pa.Table) -> pa.Table:
            ids = block["vec_id"]
            lower_bounds = block["floor"].fill_null(NO_SCORE)
            vectors = to_matrix(block["vector"], width)
            tree = CoverTree.build(
                ids.to_numpy(), vectors, lower_bounds.to_numpy(), leaf_size
            )
            return block.select(["block", "cell"])[:1].append_column(
                "tree", [[tree.to_bytes()]]
            )

        assignment = unpack_struct(
            map_vectors("vector", width, find_nearest_pivot, "cell int, gap double")
        )
        assigned_df = materialize(points.select("*", assignment))
        radii = np.zeros(len(pivots))
        n_blocks = np.ones(len(pivots), int)
        for cell, radius, size in (
            assigned_df.groupBy("cell").agg(F.max("gap"), count("*")).collect()
        ):
            radii[cell], n_blocks[cell] = radius, -(-size // self.block_rows)
        block_bounds = sizes_to_bounds(n_blocks)
        trees = (
            assigned_df.withColumn(
                "block", _select_block(block_bounds, col("cell"), xxhash64("vec_id"))
            )
            .repartition(shuffle_partitions(points), "block")
            .groupBy("block")
            .applyInArrow(build_tree, "block bigint, cell int, tree binary")
        )
        return _Index(materialize(trees), pivots, radii, block_bounds)

    def _best(self, probes: DataFrame, index: _Index) -> DataFrame:
        """Return each query's top k candidates from the blocks paired with its tree in `probes`."""
        k, skip_own_id = self.k, self.skip_own_id

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in (pair for batch in batches for pair in zip(*batch.columns)):
                query_tree, candidate_tree = (
                    CoverTree.from_bytes(tree.as_py()) for tree in pair
                )
                search = DualTreeSearch(query_tree, candidate_tree, k, skip_own_id)
                matches = np.nonzero(
                    search.scores >= query_tree.floors.clip(NO_SCORE + 1)[:, None]
                )
                columns = [
                    query_tree.ids[matches[0]],
                    search.ids[matches],
                    search.scores[matches],
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

        blocks = index.trees.select("block", col("tree").alias("candidates"))
        tree_pairs = probes.join(blocks.hint("merge"), "block").select(
            "tree", "candidates"
        )
        scored_df = tree_pairs.mapInArrow(
            search_partition, "query_id bigint, vec_id bigint, score bigint"
        )
        return top_per_group(scored_df, ["query_id"], [desc("score"), "vec_id"], k)


def _materialize_valid_points(points: DataFrame) -> tuple[DataFrame, dict]:
    vector = col("vector").cast("array<bigint>")
    valid_df = points.filter(
        col("vec_id").isNotNull() & forall(vector, lambda x: x.isNotNull())
    )
    distinct_df = valid_df.select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    ).distinct()
    return materialize_with_metrics(
        distinct_df, n_rows=count("*"), width=F.max(F.size("vector"))
    )


def _pad_vectors(points: DataFrame, width: int) -> DataFrame:
    zeros = array_repeat(bigint(0), width - F.size("vector"))
    return points.withColumns(
        {"vector": concat("vector", zeros), "floor": bigint(NO_SCORE)}
    )


def _select_block(block_bounds: np.ndarray, cell: Column, salt: Column) -> Column:
    """Select a block of `cell` using the integer `salt` modulo the cell's block count."""
    bounds = json_literal(block_bounds.tolist(), "array<bigint>")
    return bounds[cell] + pmod(salt, bounds[cell + 1] - bounds[cell])


def _candidate_blocks(index: _Index) -> Column:
    """Return the blocks of all cells that could improve results for a leaf of the query `tree`."""
    pivots = index.pivots
    radii = index.radii
    n_blocks = np.diff(index.block_bounds)

    def find_blocks(tree_bytes: bytes) -> np.ndarray:
        tree = CoverTree.from_bytes(tree_bytes)
        is_candidate = tree.may_gain(tree.refined(np.array([0]), 0), pivots, radii).any(
            0
        )
        return np.flatnonzero(is_candidate.repeat(n_blocks))

    def find_blocks_batch(trees: pa.Array) -> pa.Array:
        return pa.array(
            [find_blocks(tree.as_py()) for tree in trees], pa.list_(pa.int64())
        )

    return arrow_udf(find_blocks_batch, "array<bigint>")("tree")
