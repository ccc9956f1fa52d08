"""TF-IDF weighting: (term count / document length) * ln(document count / document frequency).

Unlike `pyspark.ml.feature.IDF`, this is unsmoothed and normalized by document length. The
vocabulary does not need to fit on a single machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, log, sort_array, struct

from sylvamix.functions.vectors import scaled_to_unit_length
from sylvamix.operators.joins import Lookup
from sylvamix.operators.ranking import with_global_rank
from sylvamix.operators.terms import term_counts, term_totals
from sylvamix.runtime import materialize_with_count


@dataclass(frozen=True)
class Corpus:
    """Materialized `bags_of_words`. Documents without terms count towards `n_documents`."""

    bags: DataFrame
    n_documents: int

    @classmethod
    def of(cls, bags: DataFrame) -> "Corpus":
        """Materialize `bags` to avoid tokenizing the text again on every read."""
        return cls(*materialize_with_count(bags))

    @cached_property
    def vocabulary(self) -> Lookup:
        """Lookup table of `df`, `n_total` and `idf`, keyed by `term`."""
        idf = log(self.n_documents / col("df"))
        return Lookup.of(
            term_totals(self.bags).withColumn("idf", idf), "term", frequency="df"
        )

    def numbered_vocabulary(self) -> DataFrame:
        """Return the vocabulary with a zero-based `term_no`, ranked by descending `df`, then term."""
        ranked = with_global_rank(self.vocabulary.table, [desc("df"), "term"])
        return ranked.select(
            "term", (col("place") - 1).alias("term_no"), "df", "n_total", "idf"
        )

    def weights(self) -> DataFrame:
        """Return `term_counts` with document frequency `df`, term frequency `tf` and `weight`."""
        return compute_tf_idf(self.bags, self.vocabulary)

    def weigh_outside(self, bags: DataFrame) -> DataFrame:
        """Compute `weights` for unseen documents. Unknown terms get `df` 0 and a null weight."""
        return compute_tf_idf(bags, self.vocabulary, "left").fillna(0, ["df"])


def compute_tf_idf(
    bags: DataFrame, idf_lookup: Lookup, how: str = "inner"
) -> DataFrame:
    """Join the `term_counts` of `bags` to `idf_lookup` and add `tf` and `weight` columns."""
    tf = col("n") / col("length")
    return idf_lookup.attach(term_counts(bags), how).withColumns(
        {"tf": tf, "weight": tf * col("idf")}
    )


def unit_vectors(weights: DataFrame, keys: Sequence[str], *term_cols: str) -> DataFrame:
    """Collect each document's positive weights into an L2-normalized `weight` array.

    Documents with no positive weight are dropped. `term_cols` become parallel arrays, all sorted
    by the first of those columns, so identical documents get bitwise-identical vectors.
    """
    entries = sort_array(collect_list(struct(*term_cols, "weight")))
    normalized = scaled_to_unit_length("entries.weight")
    return (
        weights.filter(col("weight") > 0)
        .groupBy(*keys)
        .agg(entries.alias("entries"))
        .select(
            *keys,
            *(f"entries.{name}" for name in term_cols),
            normalized.alias("weight"),
        )
    )
