"""Classify text quality with an additive model over document-level features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from sylvamix.functions.columns import unpack_struct
from sylvamix.llm.additive_model import AdditiveModel, BoostingParams, Term
from sylvamix.llm.frames import bounded_sample, unused_name, text_or_empty
from sylvamix.llm.text_arrays import Words, join_lines, map_texts, bounds_to_segment_ids
from sylvamix.operators.batches import to_column, to_matrix
from sylvamix.runtime import DEFAULT_SEED, create_small_dataframe

SENTENCE_ENDS = b".!?"
PROSE_PUNCTUATION = b".,;:'\"()-?"
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": PROSE_PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, PROSE_PUNCTUATION),
}
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 15
# Except for n_words, word_length and words_per_line, each feature is a fraction of the text's
# bytes, words, trigrams or lines.
FEATURES = (
    *BYTE_CLASSES,
    "n_words",
    "word_length",
    "short_words",
    "long_words",
    "symbol_words",
    "distinct_words",
    "commonest_word",
    "distinct_triples",
    "commonest_triple",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over the `FEATURES` of a text. Scores depend only on the text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_train_rows: int = 50_000,
        boosting: BoostingParams = BoostingParams(),
        seed: int = DEFAULT_SEED,
    ) -> "QualityClassifier":
        """Train on the documents whose `quality` in `labels` is 0 or 1.

        At most `max_train_rows` labels are sampled by id. Features are extracted on the executors,
        so texts are never collected. Null ids and other labels are ignored, and duplicate rows
        count once. With no training data, every text scores 0.5.
        """
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .distinct()
        )
        examples = (
            docs.select("doc_id", "text")
            .join(
                broadcast(bounded_sample(valid_labels, "doc_id", max_train_rows, seed)),
                "doc_id",
            )
            .select("doc_id", "quality", text_features().alias("features"))
            .distinct()
            .limit(max_train_rows)
            .toArrow()
            .sort_by("doc_id")
        )
        features = to_matrix(examples["features"], len(FEATURES))
        return cls(
            AdditiveModel.fit(features, examples["quality"].to_numpy(), boosting)
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add `output_col` with the probability that each text is high quality.

        All features of an empty text are 0.
        """
        model, temp_col = self.model, unused_name("score")
        probability = map_texts(
            text_or_empty(),
            lambda texts: pa.array(model.probabilities(_measure(texts))),
            "double",
        )
        scored = docs.select("*", unpack_struct(struct(probability.alias(temp_col))))
        return scored.withColumn(output_col, col(temp_col)).drop(temp_col)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the documents that score at least `min_score`, with their columns unchanged."""
        score_col = unused_name("score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) >= min_score)
            .drop(score_col)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export one row per model term for saving or plotting; the intercept has no `features`."""
        terms = [Term((), (), np.array(self.model.intercept)), *self.model.terms]
        rows = [
            (
                term_id,
                [FEATURES[i] for i in term.features],
                list(term.edges),
                term.table.ravel(),
            )
            for term_id, term in enumerate(terms)
        ]
        schema = "term int, features array<string>, edges array<array<double>>, odds array<double>"
        return create_small_dataframe(spark, rows, schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> "QualityClassifier":
        """Load a classifier from the output of `to_table`."""
        intercept, *terms = (
            Term(
                tuple(map(FEATURES.index, row.features)),
                tuple(map(np.array, row.edges)),
                np.reshape(row.odds, [len(bin_edges) + 1 for bin_edges in row.edges]),
            )
            for row in table.orderBy("term").collect()
        )
        return cls(AdditiveModel(float(intercept.table), terms))


def text_features() -> Column:
    """Extract the `FEATURES` of the `text` column as an array."""
    return map_texts(
        text_or_empty(), lambda texts: to_column(_measure(texts)), "array<double>"
    )


def _measure(texts: pa.Array) -> np.ndarray:
    raw, bounds = join_lines(texts)
    words = Words.between(string.whitespace, texts)
    lines = Words.between("\r", texts)
    lengths = words.stops - words.starts
    n_words = np.diff(words.bounds)

    def class_mask(byte_class: bytes) -> np.ndarray:
        table = bytearray(256)
        for byte in byte_class:
            table[byte] = 1
        return np.frombuffer(raw.translate(table), np.uint8)

    def class_fraction(byte_class: bytes) -> np.ndarray:
        count = np.add.reduceat(class_mask(byte_class), bounds[:-1], dtype=np.uint32)
        return (count - (b"\n" in byte_class)) / np.maximum(np.diff(bounds) - 1, 1)

    features = {
        name: class_fraction(byte_class) for name, byte_class in BYTE_CLASSES.items()
    } | {
        "n_words": n_words,
        "word_length": _segment_means(lengths, words.bounds),
        "short_words": _segment_means(lengths <= SHORT_WORD_BYTES, words.bounds),
        "long_words": _segment_means(lengths >= LONG_WORD_BYTES, words.bounds),
        "symbol_words": _segment_means(
            class_mask(BYTE_CLASSES["symbols"])[words.stops - 1], words.bounds
        ),
        "words_per_line": n_words / np.maximum(np.diff(lines.bounds), 1),
        "distinct_lines": _repetition_ratios(lines.hashes, lines.bounds)[0],
        "finished_lines": _segment_means(
            class_mask(SENTENCE_ENDS)[lines.stops - 1], lines.bounds
        ),
    }
    features["distinct_words"], features["commonest_word"] = _repetition_ratios(
        words.hashes, words.bounds
    )
    features["distinct_triples"], features["commonest_triple"] = _repetition_ratios(
        *words.ngrams(3)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _segment_means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.diff(np.concatenate([[0], values.cumsum()])[bounds])
    return sums / np.maximum(np.diff(bounds), 1)


def _repetition_ratios(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its top item."""
    keys = bounds_to_segment_ids(bounds) << 48 | (hashes >> 16).astype(np.int64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    sizes = np.maximum(np.diff(bounds), 1)
    text_ids = unique_keys >> 48
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, text_ids, counts)
    return np.bincount(text_ids, minlength=len(sizes)) / sizes, max_counts / sizes
