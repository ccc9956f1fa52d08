"""Find collocations: phrases whose parts co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from sylvamix.llm.de_bruijn import PhraseGraph, first_words, last_words
from sylvamix.llm.frames import text_or_empty
from sylvamix.llm.phrase_pieces import CELL_BITS
from sylvamix.operators.joins import Lookup
from sylvamix.operators.ranking import top_per_group
from sylvamix.runtime import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1000
# Salt buckets per language. Only the top candidates in each bucket reach the final ranking.
N_FREQUENCY_LEVELS = 256


@dataclass(frozen=True)
class CollocationFinder:
    """Finds phrases of 2 to `max_words` words that occur at least `min_count` times in a language.

    Words are split on spaces and tabs, with A-Z lowercased. Phrases never cross a line break or any
    of `.,;:!?`. A phrase is dropped if a longer one of at most `max_words` contains it and has at
    least `absorbing_percent` of its count. `cell_bits` sizes the `Sieve` without affecting results.

    Texts are never truncated, null and empty texts have no words, and rows are not deduplicated.
    A null or missing `lang` defaults to 'und'. Other columns are ignored, and empty input produces
    empty output.
    """

    max_words: int = 5
    min_count: int = 100
    absorbing_percent: int = 100
    cell_bits: int = CELL_BITS

    def __post_init__(self):
        if (
            self.max_words < 2
            or self.min_count < 1
            or not 0 < self.absorbing_percent <= 100
        ):
            raise ValueError(f"no phrases can be mined with {self}")

    def graph(self, docs_df: DataFrame) -> PhraseGraph:
        """Build the phrase graph of all texts. The input is scanned twice."""
        lang = col("lang").cast("string") if "lang" in docs_df.columns else lit(None)
        columns = coalesce(lang, lit(UNKNOWN_LANGUAGE)), text_or_empty()
        texts_df = docs_df.select(*map(make_valid_utf8, columns)).toDF("lang", "text")
        return PhraseGraph.of(texts_df, self.max_words, self.min_count, self.cell_bits)

    def score(self, graph: PhraseGraph) -> DataFrame:
        """Return each retained `phrase` with its `lang`, count `a` and lowest-scoring binary split.

        A split whose parts occur `l` and `r` times in a language of `n` words has the exact `score`
        floor(1000 a n / (l r)). Ties go to the earliest split.
        """
        phrases_df = materialize(graph.phrases())
        count_lookup = Lookup.of(
            phrases_df.select(_phrase_key(col("phrase")), "weight"), "key", "weight"
        )
        size, split_idx = col("size"), col("cut")
        splits_df = (
            Lookup.of(graph.totals, "lang", frequency="n")
            .attach(self._unabsorbed(phrases_df))
            .withColumn("cut", explode(sequence(lit(1), size - 1)))
        )
        for count_col, subphrase in {
            "l": first_words(split_idx),
            "r": last_words(size - split_idx),
        }.items():
            joined_df = count_lookup.attach(
                splits_df.withColumn("key", _phrase_key(subphrase))
            )
            splits_df = joined_df.withColumnRenamed("weight", count_col)
        a, n, left, right = (col(name).cast("decimal(19,0)") for name in "anlr")
        score = call_function("div", a * n * SCORE_SCALE, left * right).alias("score")
        return (
            splits_df.groupBy("lang", "phrase", "a", "n")
            .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
            .select(
                "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
            )
        )

    def best(self, docs_df: DataFrame, top_n: int) -> DataFrame:
        """Return the `top_n` phrases per language by `score`, with a 1-based `rank`.

        Ties are broken by descending frequency, then by UTF-8 byte order.
        """
        order_by = [desc("score"), desc("a"), "phrase"]
        scored_df = self.score(self.graph(docs_df))
        salted_df = scored_df.withColumn(
            "heat", pmod(xxhash64("phrase"), N_FREQUENCY_LEVELS)
        )
        candidates_df = top_per_group(salted_df, ["lang", "heat"], order_by, top_n)
        rank = col("place").cast("bigint").alias("rank")
        ranked_df = top_per_group(candidates_df, ["lang"], order_by, top_n)
        return ranked_df.select("lang", rank, *scored_df.columns[1:])

    def _unabsorbed(self, phrases_df: DataFrame) -> DataFrame:
        """Drop phrases that are subsumed by a longer phrase.

        The most frequent extension is always just one word longer, so only those are checked.
        """
        size = col("size")
        subphrase = explode(array(first_words(size - 1), last_words(size - 1)))
        extension_counts_df = (
            phrases_df.filter(size > 2)
            .select("lang", subphrase.alias("phrase"), "weight")
            .groupBy("lang", "phrase")
            .agg(F.max("weight").alias("longer"))
        )
        return (
            phrases_df.filter((size > 1) & ~col("is_inner"))
            .join(extension_counts_df, ["lang", "phrase"], "left")
            .filter(100 * zeroifnull("longer") < self.absorbing_percent * col("weight"))
            .select("lang", "size", "phrase", col("weight").alias("a"))
        )


def _phrase_key(phrase: Column) -> Column:
    return concat_ws("\n", phrase, "lang").alias("key")
