"""Group rare spelling variants in a corpus under more frequent words at edit distance 1."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    when,
    zeroifnull,
)

from sylvamix.llm.chains import find_chain_ends
from sylvamix.llm.frames import ascii_lower, join_lookup, text_or_empty
from sylvamix.llm.permuterm import find_neighbours
from sylvamix.runtime import materialize, materialize_with_metrics

LATIN_WORD = r"[A-Za-zÀ-ÿ]++"


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return one row per match of `pattern` in each text: `doc_id` and the ASCII-lowercased `word`.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(pattern), 0)
    return docs.select("doc_id", explode(words).alias("word"))


@dataclass(frozen=True)
class SpellingVariants:
    """Links each word to a spelling at edit distance 1 that is `min_ratio` times as frequent.

    Only words with at least `min_length` code points and `min_count` occurrences are considered.
    There is no maximum length. Null words and other columns are ignored; empty input gives no rows.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: int | float = 2

    def __post_init__(self):
        if self.min_ratio <= 1 or self.min_length < 1:
            raise ValueError("min_ratio must be above 1, and min_length at least 1")

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return one row per distinct `word`, given one row per occurrence.

        `n` is the word's count and `n_near` its number of neighbours at edit distance 1. `form` is
        the most frequent neighbour, with ties broken by code-point order, and `form_n` its count;
        both are null unless `form_n >= min_ratio * n`. `root` is the end of the `form` chain.
        """
        linked = materialize(self._with_forms(occurrences))
        edges = linked.select("word", "form").dropna()
        internal_edges = edges.join(
            edges.select(col("form").alias("word")).distinct(), "word", "semi"
        )
        with_roots = join_lookup(
            linked, col("form"), find_chain_ends(internal_edges).drop("n_steps"), "last"
        )
        root = coalesce("last", "form", "word").alias("root")
        return with_roots.select("word", "form", root, "n", "n_near", "form_n")

    def _with_forms(self, occurrences: DataFrame) -> DataFrame:
        ranked = (
            occurrences.filter(length("word") >= self.min_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= self.min_count)
            .orderBy(desc("n"), "word")
            .withColumn("place", monotonically_increasing_id())
        )
        vocabulary, metrics = materialize_with_metrics(
            ranked, longest=F.max(length("word"))
        )
        meets_min_ratio = col("first_n") >= self.min_ratio * col("n")
        candidates = (
            find_neighbours(vocabulary, metrics["longest"] or 0)
            .join(
                vocabulary.toDF("first_word", "first_n", "first").hint("merge"), "first"
            )
            .hint("merge")
        )
        return vocabulary.join(candidates, "place", "left").select(
            "word",
            when(meets_min_ratio, col("first_word")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(meets_min_ratio, col("first_n")).alias("form_n"),
        )
