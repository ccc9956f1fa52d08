"""Latent semantic analysis (LSA) by truncated SVD of the document-term matrix A.

Spark's built-in SVD requires the vocabulary to fit on one machine. This restarted block Lanczos
method stores its vectors in a DataFrame with one row per term. Each iteration multiplies a block
of vectors by A^T A and collects only the Gram matrix, which determines the coefficients for the
next iteration. The DataFrame keeps its partitioning as blocks are appended and is compacted only
when it becomes too wide.

In a large corpus, the vectors of rare terms dominate the shuffle. In that case the solver first
runs on the common terms and uses the result to warm-start the run on the full vocabulary. The
convergence criterion is the same as with random initialization, but is met much sooner.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sequence, transform, when, zip_with

from sylvamix.functions.columns import safe_divide, deterministic_uniform
from sylvamix.operators.batches import map_vectors, sum_batches, to_matrix
from sylvamix.operators.joins import Lookup
from sylvamix.operators.term_space import TermSpace, build_term_lookup
from sylvamix.runtime import DEFAULT_SEED, materialize_with_partitioning

N_OVERSAMPLES = 25
MAX_BASIS_BLOCKS = 3
MAX_BLOCKS_STORED = 12
MAX_PASSES = 40

# A residual norm within 2% of an eigenvalue puts its singular value within 1% of an exact one.
RESIDUAL_TOLERANCE = 0.02
# Eigenvalues below this fraction of the largest are treated as floating-point noise.
EPSILON = 1e-10

# Initial document frequency (`df`) cutoff for rare terms, as a multiple of sqrt(n_documents).
# Eigenvalues grow linearly with the document count, so the cutoff is safer for larger corpora.
RARE_DF_PER_ROOT = 0.02
# Deferring rare terms only helps if they make up at least this fraction of the shuffled vectors.
MIN_RARE_FRACTION = 0.5


class EigenEstimates(NamedTuple):
    """Descending eigenvalues, residual norms, and eigenvector coefficients relative to `table`."""

    strengths: np.ndarray
    residuals: np.ndarray
    table: DataFrame
    mixes: np.ndarray

    def leeway(self, n_concepts: int) -> float:
        """Return how much an uncomputed eigenvalue could grow without displacing a concept."""
        if len(self.strengths) < n_concepts + N_OVERSAMPLES:
            return 0
        tail_bound = self.strengths[-1] + self.residuals[-1]
        min_eigenvalue = self.strengths[n_concepts - 1]
        return max(min_eigenvalue - tail_bound, 0) + RESIDUAL_TOLERANCE * min_eigenvalue


@dataclass(frozen=True)
class Concepts:
    """An LSA model: descending `singular_values` and a `vector` of concept loadings per `term`."""

    singular_values: list[float]
    term_vectors: Lookup

    @classmethod
    def fit(
        cls, space: TermSpace, n_concepts: int, seed: int = DEFAULT_SEED
    ) -> "Concepts":
        """Fit the top `n_concepts` orthonormal concepts, or fewer if the matrix rank is lower."""
        block_size = n_concepts + N_OVERSAMPLES
        initial_df = space.combine(
            _initial_projections(space, n_concepts, seed), block_size
        )
        if not space.n_documents:
            return cls([], build_term_lookup(initial_df))
        estimates = _search(space, initial_df, n_concepts)
        vectors = build_term_lookup(
            _project_vectors(estimates.table, estimates.mixes[:, :n_concepts])
        )
        return cls(np.sqrt(estimates.strengths[:n_concepts]).tolist(), vectors)

    def coordinates(self, space: TermSpace) -> DataFrame:
        """Project each document's term weights onto the concepts to get its `coordinates`."""
        projected_df = space.project(self.term_vectors.table, len(self.singular_values))
        return projected_df.withColumnRenamed("vector", "coordinates")

    def term_positions(self) -> DataFrame:
        """Return each `term` with its loadings, scaled by the singular values, as `features`."""
        singular_values = lit(self.singular_values).cast("array<double>")
        embedding = zip_with(
            "vector", singular_values, lambda loading, sigma: loading * sigma
        )
        return self.term_vectors.table.select("term", embedding.alias("features"))


def _initial_projections(space: TermSpace, n_concepts: int, seed: int) -> DataFrame:
    """Return a `vector` per document with its projections onto the solver's initial directions.

    Documents have unit norm, so all terms up to a given `df` together add at most that `df` to any
    eigenvalue. If this is within the common terms' `leeway`, omitting them cannot miss a concept.
    """
    block_size = n_concepts + N_OVERSAMPLES
    rare_cutoff = int(RARE_DF_PER_ROOT * math.sqrt(space.n_documents))
    while (
        rare_cutoff and MIN_RARE_FRACTION <= _rare_term_fraction(space, rare_cutoff) < 1
    ):
        common_df = space.vocabulary().filter(col("df") > rare_cutoff)
        estimates = _search(
            space, _with_random_vectors(common_df, "term", block_size, seed), n_concepts
        )
        if rare_cutoff <= (margin := estimates.leeway(n_concepts)):
            return space.project(
                _project_vectors(estimates.table, estimates.mixes), block_size
            )
        rare_cutoff = min(int(margin), rare_cutoff // 2)
    return _with_random_vectors(space.documents, space.key, block_size, seed)


def _rare_term_fraction(space: TermSpace, rare_cutoff: int) -> float:
    n_rare_blocks = F.sum(when(col("df") <= rare_cutoff, col("n_blocks")))
    return (
        space.vocabulary().agg(safe_divide(n_rare_blocks, F.sum("n_blocks"))).first()[0]
    )


def _with_random_vectors(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    indices = sequence(lit(1), lit(size))
    vector = transform(
        indices, lambda index: deterministic_uniform(seed, key, index) - 0.5
    )
    return df.withColumn("vector", vector)


def _search(space: TermSpace, initial_df: DataFrame, n_concepts: int) -> EigenEstimates:
    """Run block Lanczos on the terms of `initial_df` until the top `n_concepts` converge."""
    block_size = n_new = n_concepts + N_OVERSAMPLES
    block_df = vectors_df = materialize_with_partitioning(
        initial_df.sortWithinPartitions("term")
    )

    # Multiplying a term's `vector` by `basis` gives its entries in the new directions, the retained
    # Ritz vectors, and the images of those Ritz vectors under A^T A.
    basis, n_retained = np.eye(block_size), 0
    for _ in range(MAX_PASSES):
        vectors_df = materialize_with_partitioning(
            _concat_vectors(vectors_df, space.images(block_df, n_new))
        )
        basis = _expand_basis(basis, n_new + n_retained, n_new)
        gram = _gram_matrix(vectors_df, basis)
        eigenvalues, ritz_vectors, images = _ritz_pairs(
            gram, MAX_BASIS_BLOCKS * block_size
        )
        residuals = (images - ritz_vectors * eigenvalues)[:, :block_size]
        residual_gram = residuals.T @ gram @ residuals
        squared_tolerances = (RESIDUAL_TOLERANCE * eigenvalues[:n_concepts]) ** 2
        next_block = residuals @ _whitening_matrix(residual_gram, eigenvalues[0] ** 2)
        if (
            np.all(residual_gram.diagonal()[:n_concepts] <= squared_tolerances)
            or not next_block.size
        ):
            norms = np.sqrt(residual_gram.diagonal().clip(0))
            return EigenEstimates(
                eigenvalues[:block_size],
                norms,
                vectors_df,
                basis @ ritz_vectors[:, :block_size],
            )
        n_new = next_block.shape[1]
        n_retained = len(eigenvalues)
        block_df = materialize_with_partitioning(
            space.aligned(_project_vectors(vectors_df, basis @ next_block))
        )
        basis = basis @ np.hstack([ritz_vectors, images])
        if len(basis) + 2 * n_new > MAX_BLOCKS_STORED * block_size:
            vectors_df = space.aligned(_project_vectors(vectors_df, basis))
            basis = np.eye(2 * n_retained)
        vectors_df = _concat_vectors(vectors_df, block_df)
        basis = _expand_basis(basis, 0, n_new)
    raise RuntimeError(f"the concepts did not converge in {MAX_PASSES} passes")


def _concat_vectors(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Join on `term` and append the `vector` from `other_df` to the one in `df`."""
    added_df = other_df.select("term", col("vector").alias("added")).hint("merge")
    vector = concat("vector", "added").alias("vector")
    return df.join(added_df, "term").select("term", "df", vector)


def _expand_basis(basis: np.ndarray, index: int, n_added: int) -> np.ndarray:
    """Expand `basis` for `n_added` appended vector entries, inserting their columns at `index`."""
    padded = np.pad(basis, [(0, n_added), (0, 0)])
    return np.hstack(
        [
            padded[:, :index],
            np.eye(len(padded), n_added, -len(basis)),
            padded[:, index:],
        ]
    )


def _gram_matrix(df: DataFrame, basis: np.ndarray) -> np.ndarray:
    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        rows = to_matrix(batch["vector"], len(basis)) @ basis
        yield 0, rows.T @ rows

    width = basis.shape[1]
    return sum_batches(df.select("vector"), compute_partial_sums, [(width, width)])[0]


def _ritz_pairs(
    gram: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the largest Ritz values and the coefficients of their Ritz vectors and images."""
    n_directions = len(gram) // 2
    subspace_gram = gram[:n_directions, :n_directions]
    basis = _whitening_matrix(subspace_gram, subspace_gram.diagonal().max())
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ gram[:n_directions, n_directions:] @ basis
    )
    top_indices = np.flatnonzero(eigenvalues > EPSILON * eigenvalues[-1])[::-1][
        :max_pairs
    ]
    coeffs = basis @ eigenvectors[:, top_indices]
    return (
        eigenvalues[top_indices],
        np.vstack([coeffs, 0 * coeffs]),
        np.vstack([0 * coeffs, coeffs]),
    )


def _whitening_matrix(gram: np.ndarray, scale: float) -> np.ndarray:
    """Return the orthonormalizing transform for a Gram matrix, dropping near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > EPSILON * scale
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _project_vectors(df: DataFrame, coeffs: np.ndarray) -> DataFrame:
    projected = map_vectors(
        "vector", len(coeffs), lambda rows: [rows @ coeffs], "vector array<double>"
    )
    return df.withColumn("vector", projected["vector"])
