"""Clustering on mixed numeric and one-hot encoded features without building dense vectors.

Each row stores one index per categorical column, regardless of cardinality. Only the cluster
centers have a dimension for every category.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    concat_ws,
    lit,
    posexplode,
)

from sylvamix.functions.columns import unpack_struct
from sylvamix.operators.batches import map_vectors, to_matrix, to_sparse_vectors
from sylvamix.operators.centers import Centers, squared_norms
from sylvamix.operators.joins import Lookup
from sylvamix.operators.ranking import with_global_rank

MAX_VALUES = 200_000


@dataclass(frozen=True)
class OneHotSpace:
    """A feature space of `n_numbers` numeric features followed by one-hot encoded `columns`.

    `codes` maps each `category`, formatted as `column=value`, to its `position` in the vector.
    """

    n_numbers: int
    columns: Sequence[str]
    codes: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, n_numbers: int, columns: Sequence[str]
    ) -> "OneHotSpace":
        """Index the distinct categories in `df`, ordered by column and then by value."""
        categories = posexplode(array(*map(_category_key, columns))).alias(
            "column_no", "category"
        )
        ranked_df = with_global_rank(
            df.select(categories).distinct(), ["column_no", "category"]
        )
        position = (col("place") - 1 + n_numbers).alias("position")
        codes = Lookup.of(ranked_df.select("category", position), "category")
        if codes.n_rows > MAX_VALUES:
            raise ValueError(
                f"more than {MAX_VALUES:,} distinct values: too many for one model"
            )
        return cls(n_numbers, columns, codes)

    def encode(self, df: DataFrame) -> DataFrame:
        """Append the one-hot index of each categorical column to `features`."""
        for name in self.columns:
            indexed_df = self.codes.attach(
                df.withColumn("category", _category_key(name))
            )
            features = array_append("features", col("position").cast("double"))
            df = indexed_df.withColumn("features", features).select(df.columns)
        return df

    def sparse_vectors(self) -> Column:
        """Convert encoded `features` to sparse `pyspark.ml` vectors."""
        n_numbers = self.n_numbers
        n_entries = self.n_numbers + len(self.columns)
        n_features = n_numbers + self.codes.n_rows

        def build_vectors(features: pa.Array) -> pa.Array:
            rows = to_matrix(features, n_entries)
            is_numeric = np.arange(n_entries) < n_numbers
            indices = np.where(is_numeric, np.arange(n_entries), rows).ravel()
            offsets = np.arange(len(rows) + 1) * n_entries
            return to_sparse_vectors(
                indices, np.where(is_numeric, rows, 1).ravel(), offsets, n_features
            )

        return arrow_udf(build_vectors, VectorUDT())("features")

    def assign(self, df: DataFrame, centers: Centers) -> DataFrame:
        """Assign rows to their nearest center, like `Centers.assign` but for encoded `features`."""
        n_numbers = self.n_numbers
        means, frequencies = np.hsplit(centers.matrix, [n_numbers])
        # Squared categorical distance for a row that shares no category with the center.
        max_sq_dists = squared_norms(frequencies) + len(self.columns)

        def find_nearest_centers(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            numeric, indices = np.hsplit(rows, [n_numbers])
            cat_sq_dists = max_sq_dists - 2 * frequencies.T[
                indices.astype(int) - n_numbers
            ].sum(axis=1)
            nearest = (
                cat_sq_dists + squared_norms(means) - 2 * numeric @ means.T
            ).argmin(axis=1)
            nearest_cat_sq_dists = cat_sq_dists[np.arange(len(rows)), nearest].clip(0)
            return centers.ids[nearest], np.sqrt(
                nearest_cat_sq_dists + squared_norms(numeric - means[nearest])
            )

        schema = "center_id bigint, distance double"
        assignment = map_vectors(
            "features", n_numbers + len(self.columns), find_nearest_centers, schema
        )
        return df.select("*", unpack_struct(assignment))


def _category_key(name: str) -> Column:
    return concat_ws("=", lit(name), name)
