"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to three characters, including word boundaries.
A text is assigned the language with the smallest out-of-place distance from its own top n-grams.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8, struct

from sylvamix.functions.columns import unpack_struct
from sylvamix.llm.frames import unused_name, text_or_empty
from sylvamix.llm.text_arrays import chunks, join_lines, map_texts
from sylvamix.operators.ranking import top_per_group
from sylvamix.runtime import collect_bounded, create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# An n-gram is packed into one integer as three code points, with unused positions set to 0.
CODE_POINT_SHIFTS = (42, 21, 0)
NOTHING, EDGE = 0, 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ranks of the sorted n-grams in `grams`. A rank of `size` means absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, size: int = 400) -> "LanguageProfiles":
        """Rank the `size` most frequent n-grams of each `lang`, counted over all of its texts.

        Rows with a null language are ignored. Ties are broken by code point.
        """
        labelled = docs.filter(col("lang").isNotNull())
        counts = (
            labelled.select("lang", make_valid_utf8(text_or_empty()).alias("text"))
            .mapInArrow(_count_by_language, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        return cls.from_table(
            top_per_group(counts, ["lang"], [desc("n"), "gram"], size), size
        )

    @classmethod
    def from_table(cls, table: DataFrame, size: int = 400) -> "LanguageProfiles":
        """Load the top `size` n-grams per language from a table of `lang`, `gram` and `place`."""
        top_grams = table.filter(col("place") <= size).select("lang", "gram", "place")
        rows = collect_bounded(
            top_grams, MAX_LANGUAGES * size, "n-grams in language profiles"
        )
        languages, lang_indices = np.unique(
            [row.lang for row in rows], return_inverse=True
        )
        grams, gram_indices = np.unique(
            [NOTHING, *(row.gram for row in rows)], return_inverse=True
        )
        ranks = np.full((len(languages), len(grams)), size, np.min_scalar_type(size))
        ranks[lang_indices, gram_indices[1:]] = [row.place - 1 for row in rows]
        return cls(languages.tolist(), grams, ranks, size)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the profiles in the `from_table` format, with each decoded n-gram in `spelled`."""
        rows = [
            (language, int(gram), int(rank) + 1, _decode_ngram(int(gram)))
            for language, ranks in zip(self.languages, self.ranks)
            for gram, rank in zip(
                self.grams[ranks < self.size], ranks[ranks < self.size]
            )
        ]
        return create_small_dataframe(
            spark, rows, "lang string, gram bigint, place int, spelled string"
        )

    def identify(
        self, docs: DataFrame, lang_col: str = "lang_pred", score_col: str = "score"
    ) -> DataFrame:
        """Add the nearest language as `lang_col`, and `score_col` from 0 (no shared n-grams) to 1.

        Ties are broken by language name. A text without letters gets "und" with score 0, as does
        every text when no language was learned.
        """
        prediction_col = unused_name("verdict")
        prediction = map_texts(
            text_or_empty(), self._nearest, "struct<lang:string,score:double>"
        )
        predicted = docs.select(
            "*", unpack_struct(struct(prediction.alias(prediction_col)))
        )
        output_columns = {
            lang_col: col(prediction_col)["lang"],
            score_col: col(prediction_col)["score"],
        }
        return predicted.withColumns(output_columns).drop(prediction_col)

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Keep documents identified as one of `languages` (default: any) with `min_score` or more."""
        lang_col = unused_name("lang")
        score_col = unused_name("score")
        allowed = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }
        is_match = col(lang_col).isin(sorted(allowed)) & (col(score_col) >= min_score)
        return (
            self.identify(docs, lang_col, score_col)
            .filter(is_match)
            .drop(lang_col, score_col)
        )

    def _nearest(self, texts: pa.Array) -> pa.Array:
        text_ids, grams, counts = _count_grams(texts, np.arange(len(texts)))
        rank_order = np.argsort((text_ids << 32) - counts, kind="stable")
        text_ranks = (
            np.arange(len(text_ids))
            - text_ids.searchsorted(np.arange(len(texts)))[text_ids]
        )
        is_top = text_ranks < self.size
        text_ids = text_ids[is_top]
        grams = grams[rank_order[is_top]]
        text_ranks = text_ranks[is_top]
        gram_indices = self.grams.searchsorted(grams, "right") - 1
        gram_indices[self.grams[gram_indices] != grams] = 0

        max_distance = np.bincount(text_ids, minlength=len(texts)) * self.size
        scores = np.zeros((1 + len(self.languages), len(texts)))
        scores[0, max_distance > 0] = -1
        for lang_scores, profile in zip(scores[1:], self.ranks):
            lang_ranks = profile[gram_indices]
            out_of_place = np.where(
                lang_ranks < self.size, abs(text_ranks - lang_ranks), self.size
            )
            distance = np.bincount(text_ids, out_of_place, len(texts))
            lang_scores[:] = (max_distance - distance) / np.maximum(max_distance, 1)
        best_languages = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(0)
        )
        return pa.StructArray.from_arrays(
            [best_languages, scores.max(0).clip(0)], ["lang", "score"]
        )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            languages = batch["lang"][chunk].dictionary_encode()
            lang_indices, grams, counts = _count_grams(
                batch["text"][chunk], languages.indices.to_numpy()
            )
            lang_names = languages.dictionary.take(lang_indices)
            yield pa.record_batch({"lang": lang_names, "gram": grams, "n": counts})


def _count_grams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group, returning (groups, n-grams, counts) sorted by group and n-gram."""
    symbols, alphabet = _encode_letters(texts)
    base = len(alphabet)
    n_codes = base**3
    dtype = np.uint32 if n_codes * (int(groups.max()) + 1) <= 2**32 else np.int64
    symbols = np.concatenate([[EDGE], symbols, [EDGE]]).astype(dtype)
    group_offsets = (groups.astype(dtype) * n_codes).repeat(
        pc.utf8_length(texts).to_numpy() + 1
    )

    # Sort only the trigrams around each symbol, and derive the shorter n-gram counts from them.
    trigrams = (
        group_offsets + (symbols[:-2] * base + symbols[1:-1]) * base + symbols[2:]
    )
    trigrams, counts = np.unique(trigrams[symbols[1:-1] != EDGE], return_counts=True)
    group, before, letter, after = np.unravel_index(
        trigrams, (len(texts), base, base, base)
    )
    unigrams = group * n_codes + letter * base**2
    is_word_start = before == EDGE
    codes, inverse = np.unique(
        np.concatenate(
            [
                trigrams,
                unigrams,
                unigrams + after * base,
                (trigrams - after)[is_word_start],
            ]
        ),
        return_inverse=True,
    )
    totals = np.bincount(
        inverse, np.concatenate([counts, counts, counts, counts[is_word_start]])
    )
    group, *symbol_indices = np.unravel_index(codes, (len(texts), base, base, base))
    grams = sum(
        alphabet[indices] << shift
        for indices, shift in zip(symbol_indices, CODE_POINT_SHIFTS)
    )
    return group, grams, totals.astype(np.int64)


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as indices into a sorted lowercase alphabet, mapping non-letters to `EDGE`."""
    code_points = np.frombuffer(
        join_lines(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, distinct_points)
    ]
    alphabet = np.unique([NOTHING, *normalized])
    symbol_lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    symbol_lookup[distinct_points] = alphabet.searchsorted(normalized)
    return symbol_lookup.take(code_points), alphabet


def _decode_ngram(gram: int) -> str:
    return "".join(
        chr(gram >> shift & 2**21 - 1) for shift in CODE_POINT_SHIFTS
    ).rstrip("\0")
