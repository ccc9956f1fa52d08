"""Detect license notices with a paragraph classifier and verify them against license templates.

No labelled documents are needed. Positive examples are generated from templates, and some are
embedded in corpus paragraphs. Other corpus paragraphs serve as examples of the "unknown" class.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import cycle, product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from sylvamix.functions.columns import evaluate_once, deterministic_uniform
from sylvamix.llm.frames import bounded_sample, join_lookup, unused_name, text_or_empty
from sylvamix.llm.license_matching import TemplateMatcher
from sylvamix.llm.license_templates import (
    HARD_NEGATIVES,
    NOTICE_SUFFIXES,
    FAMILIES,
    NOTICE_PREFIXES,
    SPELLINGS,
    LicenseFamily,
)
from sylvamix.llm.text_arrays import Words, map_texts, bounds_to_segment_ids
from sylvamix.operators.batches import to_column, to_matrix, to_sparse_vectors
from sylvamix.runtime import DEFAULT_SEED, materialize, create_small_dataframe

UNKNOWN = "unknown"
# A line break after the end of a sentence, or a blank line. Wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
NGRAM_SIZES = (1, 2)
EXAMPLES_PER_SENTENCE = 60
EXAMPLES_PER_TEMPLATE = 5
# Above this many characters, half of a boilerplate sentence still identifies its license family.
LONG_SENTENCE = 100
CALIBRATION_SHARE = 0.2
# Template matching is cheap, so skip it only when a paragraph is almost certainly "unknown".
MAX_UNKNOWN_PROBABILITY = 0.98
TRAINING_TASKS = 4
PREDICTIONS_TYPE = pa.list_(
    pa.struct(
        {"license": pa.string(), "probability": pa.float64(), "match": pa.float64()}
    )
)


@dataclass(frozen=True)
class LicenseScanner:
    """Logistic regression paragraph classifier over a small vocabulary of unigrams and bigrams.

    `grams` holds the vocabulary as sorted hashes. `weights` has one column per n-gram and, like
    `intercepts`, one row for "unknown" followed by one for each of the `families`.
    """

    families: Mapping[str, LicenseFamily]
    grams: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    matcher: TemplateMatcher

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, LicenseFamily] = FAMILIES,
        max_train_paragraphs: int = 8000,
        min_match: float = 0.8,
        seed: int = DEFAULT_SEED,
    ) -> "LicenseScanner":
        """Train on synthetic notices and at most `max_train_paragraphs` paragraphs of `docs`.

        20% of the examples are held out to calibrate the class probabilities, including "unknown".
        """
        notices = _generate_notices(families)
        words = Words.folded(pa.array([text for _, text in notices]))
        vocabulary = np.unique(
            np.concatenate([words.ngrams(size)[0] for size in NGRAM_SIZES])
        )

        def vectorize(texts: pa.Array) -> pa.Array:
            text_indices, features = _extract_features(texts, vocabulary)
            bounds = text_indices.searchsorted(np.arange(len(texts) + 1))
            return to_sparse_vectors(
                features, np.ones(len(features)), bounds, len(vocabulary)
            )

        def has_no_notice(texts: pa.Array) -> pa.Array:
            return pa.array([not matcher.matches(text) for text in texts.to_pylist()])

        matcher = TemplateMatcher(families, min_match)
        sampled = materialize(_sample_paragraphs(docs, max_train_paragraphs, seed))
        negatives = sampled.where(map_texts(col("text"), has_no_notice, "boolean"))
        examples = materialize(
            _build_training_examples(notices, materialize(negatives), seed)
        )
        training = examples.where(~col("held_out")).select(
            "label", map_texts(col("text"), vectorize, VectorUDT()).alias("features")
        )
        model = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=60
        ).fit(materialize(training))
        weights = model.coefficientMatrix.toArray()
        intercepts = model.interceptVector.toArray()
        scanner = cls(
            families, vocabulary, np.ascontiguousarray(weights), intercepts, matcher
        )
        return scanner._calibrated(examples.where("held_out"))

    def notices(self, docs: DataFrame) -> DataFrame:
        """Return one row per license family for each paragraph the classifier does not rule out.

        Rows contain `doc_id`, a zero-based `paragraph_no`, `paragraph`, `license` and the class
        `probability`. Each paragraph is matched against the templates of all families, so a dual
        license yields two rows and a negated one yields none. A notice is `confirmed` if its
        `match` score is at least `min_match`. If no template matches and the most probable class
        is a license family, it is reported as unconfirmed. Ties go to the first class.
        """
        return self._notices(docs.select("doc_id", "text"))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add sorted arrays of each text's confirmed `licenses` and unconfirmed `suspected` ones.

        Both are empty if the text is null or contains no notices.
        """
        key = struct("doc_id", xxhash64(text_or_empty()).alias("version"))
        confirmed = collect_set(when(col("confirmed"), col("license")))
        license_lists = struct(
            sort_array(confirmed).alias("licenses"),
            sort_array(array_except(collect_set("license"), confirmed)).alias(
                "suspected"
            ),
        )
        detected = (
            self._notices(docs.select(key.alias("key"), "text"))
            .groupBy("key")
            .agg(license_lists)
        )
        lookup_col = unused_name("found")
        empty_array = array().cast("array<string>")
        output_cols = {
            field: coalesce(col(lookup_col)[field], empty_array)
            for field in ("licenses", "suspected")
        }
        return (
            join_lookup(docs, key, detected, lookup_col)
            .withColumns(output_cols)
            .drop(lookup_col)
        )

    def _notices(self, texts: DataFrame) -> DataFrame:
        predictions = map_texts(
            col("paragraph"), self._verdicts, from_arrow_type(PREDICTIONS_TYPE)
        )
        return (
            texts.select(
                "*", posexplode(_split_paragraphs()).alias("paragraph_no", "paragraph")
            )
            .drop("text")
            .select("*", inline(predictions))
            .withColumn("confirmed", col("match") >= self.matcher.min_match)
        )

    def _verdicts(self, paragraphs: pa.Array) -> pa.Array:
        """Classify all paragraphs, then run template matching on the few candidate notices."""
        probs = np.exp(_log_softmax(self._margins(paragraphs)))
        class_names = [UNKNOWN, *self.families]
        predictions = [None] * len(paragraphs)
        for i in np.flatnonzero(probs[:, 0] < MAX_UNKNOWN_PROBABILITY):
            text = paragraphs[i].as_py()
            top_class = class_names[probs[i].argmax()]
            matches = self.matcher.matches(text)
            if not matches and top_class != UNKNOWN:
                matches = {top_class: self.matcher.shares(text).get(top_class, 0.0)}
            rows = [
                (name, prob, matches.get(name))
                for name, prob in zip(class_names, probs[i])
            ]
            predictions[i] = [row for row in rows if row[-1] is not None]
        return pa.array(predictions, PREDICTIONS_TYPE)

    def _margins(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = _extract_features(texts, self.grams)
        sums = [
            np.bincount(text_indices, weights[features], len(texts))
            for weights in self.weights
        ]
        return np.column_stack(sums) + self.intercepts

    def _calibrated(self, held_out: DataFrame) -> "LicenseScanner":
        """Grid-search the margin scale and "unknown" bias that maximize held-out log-likelihood."""
        margins_col = map_texts(
            col("text"), lambda x: to_column(self._margins(x)), "array<double>"
        )
        scored = held_out.select("label", margins_col.alias("margins")).toArrow()
        margins = to_matrix(scored["margins"], len(self.intercepts))
        label_indices = np.arange(len(margins)), scored["label"].to_numpy()
        is_unknown = np.arange(len(self.intercepts)) == 0

        def log_likelihood(params: tuple[float, float]) -> float:
            return _log_softmax(params[0] * margins + params[1] * is_unknown)[
                label_indices
            ].sum()

        param_grid = product(np.geomspace(0.5, 3, 9), np.linspace(-3, 3, 13))
        scale, shift = max(param_grid, key=log_likelihood)
        intercepts = scale * self.intercepts + shift * is_unknown
        return replace(self, weights=scale * self.weights, intercepts=intercepts)


def _split_paragraphs() -> Column:
    return split(text_or_empty(), PARAGRAPH_BREAK)


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, vocabulary index) pairs as two parallel arrays."""
    words, flat_indices = Words.folded(texts), []
    for size in NGRAM_SIZES:
        hashes, bounds = words.ngrams(size)
        positions = vocabulary.searchsorted(hashes) % len(vocabulary)
        flat_indices.append(
            (bounds_to_segment_ids(bounds) * len(vocabulary) + positions)[
                vocabulary[positions] == hashes
            ]
        )
    return np.divmod(
        np.unique_counts(np.concatenate(flat_indices)).values, len(vocabulary)
    )


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    return margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)


def _generate_notices(families: Mapping[str, LicenseFamily]) -> list[tuple[int, str]]:
    """Generate (label, text) examples for every class. Label 0 is "unknown"."""
    notices = [(0, negative) for negative in HARD_NEGATIVES] * EXAMPLES_PER_SENTENCE
    # Templates without a license name are negatives, so the model detects the name in any wording.
    notices += [
        (0, " ".join(parts)) for parts in product(NOTICE_PREFIXES, NOTICE_SUFFIXES)
    ] * EXAMPLES_PER_TEMPLATE
    spellings = {word: cycle([word, *variants]) for word, variants in SPELLINGS.items()}
    for label, family in enumerate(families.values(), start=1):
        for parts in product(NOTICE_PREFIXES, family.names, NOTICE_SUFFIXES):
            words = re.split(r"(\w+)", " ".join(parts))
            respelled = (
                next(spellings[word]) if word in spellings else word for word in words
            )
            notices.append((label, "".join(respelled)))
        excerpts = [
            text[: len(text) // 2]
            for text in family.sentences
            if len(text) > LONG_SENTENCE
        ]
        notices += [
            (label, text) for text in (*sum(family, ()), *excerpts)
        ] * EXAMPLES_PER_SENTENCE
    return notices


def _sample_paragraphs(docs: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample one paragraph from each of at most `limit` documents into a `text` column."""
    uniform = deterministic_uniform(seed + 1, "doc_id")
    paragraph = evaluate_once(
        _split_paragraphs(),
        lambda paragraphs: paragraphs[(uniform * F.size(paragraphs)).cast("int")],
    )
    sampled = bounded_sample(
        docs.select("doc_id", paragraph.alias("text")), "doc_id", limit, seed
    )
    return sampled.select("text").repartition(TRAINING_TASKS)


def _build_training_examples(
    notices: list[tuple[int, str]], negatives: DataFrame, seed: int
) -> DataFrame:
    """Build (`label`, `text`, `held_out`) rows from notices, negatives and their concatenations."""
    indexed_notices = [(i, *notice) for i, notice in enumerate(notices)]
    notices_df = create_small_dataframe(
        negatives.sparkSession, indexed_notices, "key bigint, label int, notice string"
    )
    keyed_negatives = negatives.withColumn(
        "key", pmod(xxhash64("text"), lit(len(notices)))
    )
    combined_text = concat_ws(" ", "text", "notice")
    # Use a few isolated words from each notice as a negative example so that bigrams carry weight.
    sampled_words = F.filter(
        split("notice", r"\W+"),
        lambda word: deterministic_uniform(seed, "key", word) < 0.3,
    )
    examples = (
        notices_df.select("key", "label", col("notice").alias("text"))
        .union(
            notices_df.select(
                "key", lit(0), array_join(sort_array(sampled_words), " x ")
            )
        )
        .union(keyed_negatives.select("key", lit(0), "text"))
        .union(
            keyed_negatives.join(broadcast(notices_df), "key").select(
                "key", "label", combined_text
            )
        )
    )
    sort_key = xxhash64("key", "text")
    held_out = deterministic_uniform(seed, "key", "text") < CALIBRATION_SHARE
    return (
        examples.repartitionById(TRAINING_TASKS, F.hash(sort_key))
        .sortWithinPartitions(sort_key)
        .select("label", "text", held_out.alias("held_out"))
    )
