"""A distributed sparse document-term matrix.

The vocabulary grows with the corpus, so vocabulary-sized data is never collected to the driver.
Dense vectors over terms, such as topics or concepts, are stored as a DataFrame with one row per
term and one array element per vector.

Documents are partitioned into blocks once and never reshuffled. A matrix multiplication shuffles
one vector per distinct term in each block and needs no broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    expr,
    lit,
    sequence,
    transform,
)

from sylvamix.operators.batches import sum_rows_by, to_column, to_matrix, to_ragged
from sylvamix.operators.blocks import (
    repartition_by_block,
    estimate_block_count,
    cogroup_blocks,
    materialize_blocks,
    with_block,
)
from sylvamix.operators.joins import Lookup
from sylvamix.operators.weighting import Corpus, unit_vectors
from sylvamix.runtime import materialize_with_count, materialize_with_partitioning

ENTRIES_PER_BLOCK = 6_000_000
ENTRIES_PER_CHUNK = 4096


@dataclass(frozen=True)
class TermSpace:
    """L2-normalized vectors of the documents that have a positive weight.

    Each row holds a unique `key` and the parallel arrays `term` and `weight`.
    """

    documents: DataFrame
    n_documents: int
    key: str

    @classmethod
    def of(
        cls, corpus: Corpus, key: str, extra_cols: Sequence[str] = ()
    ) -> "TermSpace":
        """Build and materialize the weighted document vectors of `corpus`, keeping `extra_cols`."""
        documents_df = unit_vectors(corpus.weights(), [key, *extra_cols], "term")
        return cls(*materialize_with_count(documents_df), key)

    def project(self, terms_df: DataFrame, n_vectors: int) -> DataFrame:
        """Project each document onto the vectors in `terms_df`, returning dot products as `vector`.

        Terms missing from `terms_df` are treated as zero.
        """

        def multiply_block(documents: pa.Table, term_table: pa.Table) -> pa.Table:
            keys = pc.unique(documents["key"])
            weights, doc_indices = _entries(documents, keys)
            vectors, term_indices = _term_vectors(documents, term_table, n_vectors)
            sums = _weighted_sums(
                vectors, term_indices, weights, doc_indices, len(keys)
            )
            return pa.table({"key": keys, "vector": to_column(sums)})

        schema = f"key {self._key_type}, vector array<double>"
        products_df = cogroup_blocks(
            self._blocks, self._handed_out(terms_df), multiply_block, schema
        )
        return products_df.withColumnRenamed("key", self.key)

    def images(self, terms_df: DataFrame, n_vectors: int) -> DataFrame:
        """Multiply by the Gram matrix, returning a `vector` only for the terms in `terms_df`.

        This fuses `project` and `combine` within each block, avoiding a per-document shuffle.
        """

        def multiply_block(documents: pa.Table, term_table: pa.Table) -> pa.Table:
            keys = pc.unique(documents["key"]).drop_null()
            weights, doc_indices = _entries(documents, keys)
            vectors, term_indices = _term_vectors(documents, term_table, n_vectors)
            vectors = _append_zero_row(
                _weighted_sums(vectors, term_indices, weights, doc_indices, len(keys))
            )
            sums = _weighted_sums(
                vectors, doc_indices, weights, term_indices, len(term_table)
            )
            return pa.table({"term": term_table["term"], "vector": to_column(sums)})

        schema = "term string, vector array<double>"
        partial_sums_df = cogroup_blocks(
            self._blocks, self._handed_out(terms_df), multiply_block, schema
        )
        return self.aligned(partial_sums_df).groupBy("term").agg(_vector_sum(n_vectors))

    def combine(self, coefficients_df: DataFrame, n_vectors: int) -> DataFrame:
        """Compute `n_vectors` linear combinations of documents, with coefficients from `vector`.

        The result has one row per `term` in those documents, with its document frequency `df`, and
        is partitioned by term (see `aligned`).
        """

        def multiply_block(documents: pa.Table, coefficients: pa.Table) -> pa.Table:
            keys = pc.unique(coefficients["key"])
            key_indices = _lookup_indices(coefficients["key"], keys)
            augmented = np.column_stack(
                [
                    np.ones(len(coefficients)),
                    to_matrix(coefficients["vector"], n_vectors),
                ]
            )
            vectors = sum_rows_by(key_indices, augmented, len(keys))
            documents = documents.filter(pc.is_in(documents["key"], keys))
            weights, doc_indices = _entries(documents, keys)
            encoded_terms = (
                documents["term"].combine_chunks().flatten().dictionary_encode()
            )
            terms = encoded_terms.dictionary
            term_indices = encoded_terms.indices.to_numpy()
            sums = _weighted_sums(
                vectors[:, 1:], doc_indices, weights, term_indices, len(terms)
            )
            doc_freq = np.bincount(
                term_indices, vectors[doc_indices, 0], len(terms)
            ).astype(np.int64)
            return pa.table({"term": terms, "df": doc_freq, "vector": to_column(sums)})

        keyed_df = coefficients_df.select(
            col(self.key).cast(self._key_type).alias("key"), "vector"
        )
        partitioned_df = self._in_blocks(keyed_df.dropna(subset="key"))
        schema = "term string, df bigint, vector array<double>"
        partial_sums_df = self.aligned(
            cogroup_blocks(self._blocks, partitioned_df, multiply_block, schema)
        )
        return partial_sums_df.groupBy("term").agg(
            F.sum("df").alias("df"), _vector_sum(n_vectors)
        )

    def vocabulary(self) -> DataFrame:
        """Return each `term` with its document frequency `df` and block count `n_blocks`.

        The result is partitioned by term (see `aligned`).
        """
        counts = F.sum("df").alias("df"), F.count("*").alias("n_blocks")
        return self._holdings.groupBy("term").agg(*counts)

    def group_sums(
        self, members_df: DataFrame, group_col: str, n_groups: int
    ) -> DataFrame:
        """Sum the document vectors per group, using the 0-based `group_col` of `members_df`."""
        group_ids = sequence(lit(0), lit(n_groups - 1))
        indicators = transform(
            group_ids, lambda group_id: (group_id == col(group_col)).cast("double")
        )
        sums_df = self.combine(members_df.withColumn("vector", indicators), n_groups)
        return materialize_with_partitioning(sums_df)

    def aligned(self, terms_df: DataFrame) -> DataFrame:
        """Repartition by `term`, so joins with other aligned DataFrames need no shuffle."""
        return terms_df.repartition(self._n_blocks, "term")

    @property
    def _key_type(self) -> str:
        return self.documents.schema[self.key].dataType.simpleString()

    @cached_property
    def _n_blocks(self) -> int:
        return estimate_block_count(
            self.documents, array_size("term"), ENTRIES_PER_BLOCK
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        keyed_df = self.documents.select(col(self.key).alias("key"), "term", "weight")
        return materialize_blocks(
            with_block(keyed_df, "key", self._n_blocks), self._n_blocks
        )

    @cached_property
    def _holdings(self) -> DataFrame:
        """Inverted index from `term` to `block`, with the per-block document frequency `df`."""
        entries_df = self._blocks.select("block", explode("term").alias("term"))
        block_terms_df = entries_df.groupBy("block", "term").agg(
            F.count("*").alias("df")
        )
        return materialize_with_partitioning(
            self.aligned(block_terms_df).sortWithinPartitions("term")
        )

    def _handed_out(self, terms_df: DataFrame) -> DataFrame:
        block_vectors_df = self._holdings.join(
            terms_df.select("term", "vector").hint("merge"), "term"
        )
        return repartition_by_block(block_vectors_df.drop("df"), self._n_blocks)

    def _in_blocks(self, keyed_df: DataFrame) -> DataFrame:
        return repartition_by_block(
            with_block(keyed_df, "key", self._n_blocks), self._n_blocks
        )


def build_term_lookup(vectors_df: DataFrame) -> Lookup:
    """Build a lookup of `term`, `df` and `vector` that handles join skew from frequent terms."""
    return Lookup.of(vectors_df.select("term", "df", "vector"), "term", frequency="df")


def _vector_sum(width: int) -> Column:
    sums_sql = ", ".join(f"sum(vector[{pos}])" for pos in range(width))
    return expr(f"array({sums_sql})").cast("array<double>").alias("vector")


def _lookup_indices(
    values: pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in `value_set`, or `len(value_set)` if it is missing."""
    return pc.index_in(values, value_set).fill_null(len(value_set)).to_numpy()


def _entries(documents: pa.Table, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's flattened weights and, for each, the index of its document in `keys`."""
    weights, offsets = to_ragged(documents["weight"])
    return weights, _lookup_indices(documents["key"], keys).repeat(np.diff(offsets))


def _term_vectors(
    documents: pa.Table, term_table: pa.Table, width: int
) -> tuple[np.ndarray, ...]:
    """Return the term vectors, plus a zero row for missing terms, and each entry's row index."""
    vectors = _append_zero_row(to_matrix(term_table["vector"], width))
    return vectors, _lookup_indices(
        pc.list_flatten(documents["term"]), term_table["term"]
    )


def _append_zero_row(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros(vectors.shape[1])])


def _weighted_sums(
    vectors: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Sum `weights[i] * vectors[sources[i]]` into row `targets[i]`, for the first `n_rows` rows.

    Rows with the same number of entries are computed in chunks, as batched matrix multiplications.
    """
    # Pack indices into the low bits for a stable argsort several times faster than NumPy's.
    order = np.sort(targets.astype(np.int64) << 32 | np.arange(len(targets))).astype(
        np.int32
    )
    counts = np.bincount(targets, minlength=n_rows)[:n_rows]
    offsets = counts.cumsum() - counts
    sums = np.zeros((n_rows, vectors.shape[1]))
    for count in np.unique(counts[counts > 0]):
        matching_rows = np.flatnonzero(counts == count)
        chunk_size = max(ENTRIES_PER_CHUNK // count, 1)
        for start in range(0, len(matching_rows), chunk_size):
            rows = matching_rows[start : start + chunk_size]
            entries = order[offsets[rows, None] + np.arange(count)]
            sums[rows] = (
                weights[entries][:, None] @ vectors.take(sources[entries], 0)
            )[:, 0]
    return sums
