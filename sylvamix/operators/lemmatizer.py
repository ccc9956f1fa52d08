"""Contextual part-of-speech tagging and lemmatization, learned from a dictionary and the corpus.

No tagged text is needed. Tag transition weights are estimated from unambiguous tokens, and Viterbi
decoding then selects the highest-scoring sequence of readings for each sentence.

Documents are partitioned into blocks once, and only each block's distinct tokens are joined to
their readings. Each occurrence is looked up within a task, so candidate readings are never
materialized per occurrence.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    count_if,
    explode,
    flatten,
    lit,
    posexplode,
    split,
    transform,
)

from sylvamix.functions.words import SENTENCE_BREAK, sentences, tokens
from sylvamix.operators.blocks import (
    estimate_block_count,
    cogroup_blocks,
    materialize_blocks,
    with_block,
)
from sylvamix.operators.inflection import NAME, generate_candidate_readings
from sylvamix.operators.joins import Lookup
from sylvamix.operators.viterbi import BOUNDARY_TAG, viterbi_decode
from sylvamix.runtime import collect_bounded, materialize

MAX_TAGS = 1000
SMOOTHING = 0.1
TOKENS_PER_BLOCK = 500_000
WORD_SCHEMA = (
    "sentence_no int, pos int, token string, tag string, lemma string, basis string"
)

# Delimiter that never occurs in a token. A joined sentence is under half the size of an array.
GAP = " "


class Lattice(NamedTuple):
    """The flattened tokens of a block, each with a range of candidate `readings`.

    `options` holds indices into `readings`. The bounds are the offsets `viterbi_decode` expects.
    """

    tokens: pa.Array
    readings: pa.StructArray
    options: np.ndarray
    token_bounds: np.ndarray
    sentence_bounds: np.ndarray

    def per_option(self, field: str) -> np.ndarray:
        """Return the numeric `field` of each option's reading."""
        return self.readings.field(field).to_numpy()[self.options]


def tag_and_lemmatize(
    documents: DataFrame,
    key: str,
    dictionary: DataFrame,
    break_pattern: str = SENTENCE_BREAK,
) -> DataFrame:
    """Tag and lemmatize each document's `text`. Identical sentences get identical readings.

    Returns one row per token with the `key`, `sentence_no`, `pos` and `token`, the selected `tag`
    and `lemma`, and their `basis`: 'dictionary', 'ending' or 'token'. Sentences are split on
    `break_pattern`. The result has about `TOKENS_PER_BLOCK` rows per partition.
    """
    texts, n_blocks = _build_sentence_blocks(documents, key, break_pattern)
    block_tokens = materialize(
        texts.select("block", explode("split").alias("sentence"))
        .select("block", posexplode(split("sentence", GAP)).alias("at", "token"))
        .groupBy("block", "token")
        .agg(F.count("*").alias("n"), count_if(col("at") > 0).alias("n_inside"))
    )
    token_counts = block_tokens.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_inside"))
    )
    readings = materialize(
        generate_candidate_readings(materialize(token_counts), dictionary)
    )
    distinct_tags = readings.select(explode("readings.tag")).distinct()
    tags = sorted(
        tag for (tag,) in collect_bounded(distinct_tags, MAX_TAGS, "word classes")
    )

    lookup = Lookup.of(_best_reading_per_tag(readings, tags), "token", frequency="n")
    entries = materialize_blocks(
        lookup.attach(block_tokens.select("block", "token")).drop("n"), n_blocks
    )
    decode = partial(
        _decode_block,
        tags,
        np.log(_estimate_transition_weights(texts, entries, len(tags))),
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {WORD_SCHEMA}"
    return cogroup_blocks(texts, entries, decode, schema).withColumnRenamed("key", key)


def _build_sentence_blocks(
    documents: DataFrame, key: str, break_pattern: str
) -> tuple[DataFrame, int]:
    """Return the documents that have tokens, `split` into sentences, and the block count."""
    tokens_by_sentence = transform(sentences("text", break_pattern), tokens).alias(
        "tokens"
    )
    joined = transform("tokens", lambda sentence: array_join(sentence, GAP)).alias(
        "split"
    )
    n_tokens = array_size(flatten("tokens")).alias("n")
    tokenized = documents.select(col(key).alias("key"), tokens_by_sentence)
    segmented = materialize(tokenized.select("key", joined, n_tokens))
    n_blocks = estimate_block_count(segmented, col("n"), TOKENS_PER_BLOCK)
    texts = with_block(segmented.filter(col("n") > 0).drop("n"), "key", n_blocks)
    return materialize_blocks(texts, n_blocks), n_blocks


def _best_reading_per_tag(readings: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Keep each token's best reading per tag, and encode tags as 1-based ids.

    Context cannot disambiguate readings that share a tag.
    """

    def is_best(reading: Column, index: Column) -> Column:
        return array_position("readings.tag", reading["tag"]) == index + 1

    def encode_tag(reading: Column) -> Column:
        return reading.withField(
            "tag", array_position(_to_array_literal(tags), reading["tag"]).cast("int")
        )

    name_readings = transform(
        F.filter("best", lambda reading: reading["tag"] == NAME), encode_tag
    )
    reading_cols = transform("best", encode_tag).alias("readings"), name_readings.alias(
        "names"
    )
    return readings.withColumn("best", F.filter("readings", is_best)).select(
        "token", "n", *reading_cols
    )


def _build_lattice(texts: pa.Table, known: pa.Table) -> Lattice:
    """Build a block's lattice. Non-initial tokens with a proper name reading keep only that one."""
    sentence_list = pc.split_pattern(texts["split"].combine_chunks().flatten(), GAP)
    flat_tokens = sentence_list.flatten()
    sentence_bounds = _bounds(sentence_list)
    entry_idx = pc.index_in(flat_tokens, known["token"]).to_numpy()
    is_name = (pc.list_value_length(known["names"]).to_numpy() > 0)[entry_idx]
    is_name[sentence_bounds[:-1]] = False

    reading_lists = pa.concat_arrays(
        [*known["readings"].chunks, *known["names"].chunks]
    )
    readings = reading_lists.flatten()
    reading_idx = pa.ListArray.from_arrays(
        _bounds(reading_lists), np.arange(len(readings))
    )
    options = reading_idx.take(entry_idx + len(known) * is_name)
    return Lattice(
        flat_tokens,
        readings,
        options.flatten().to_numpy(),
        _bounds(options),
        sentence_bounds,
    )


def _decode_block(
    tags: Sequence[str], transitions: np.ndarray, texts: pa.Table, known: pa.Table
) -> pa.Table:
    """Return one row per token, with its reading on the Viterbi path of its sentence."""
    lattice = _build_lattice(texts, known)
    tag_ids = lattice.per_option("tag")
    scores = np.log(lattice.per_option("evidence"))
    token_bounds = lattice.token_bounds
    sentence_bounds = lattice.sentence_bounds
    best = token_bounds[:-1] + viterbi_decode(
        tag_ids, scores, token_bounds, sentence_bounds, transitions
    )

    document_bounds = _bounds(texts["split"].combine_chunks())
    sentence_idx = _parent_indices(sentence_bounds)
    document_idx = _parent_indices(document_bounds)[sentence_idx]
    first_sentence_idx = document_bounds[document_idx]
    columns = {
        "key": texts["key"].take(document_idx),
        "sentence_no": sentence_idx - first_sentence_idx,
        "pos": np.arange(len(sentence_idx), dtype=np.int32)
        - sentence_bounds[first_sentence_idx],
        "token": lattice.tokens,
        "tag": pa.array(tags, pa.string()).take(tag_ids[best] - 1),
        "lemma": lattice.readings.field("lemma").take(lattice.options[best]),
        "basis": lattice.readings.field("basis").take(lattice.options[best]),
    }
    return pa.table(columns)


def _bounds(lists: pa.Array) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list offsets `bounds`."""
    return np.arange(len(bounds) - 1, dtype=np.int32).repeat(np.diff(bounds))


def _estimate_transition_weights(
    texts: DataFrame, entries: DataFrame, n_tags: int
) -> np.ndarray:
    """Return each tag bigram's smoothed ratio of observed count to count expected by chance."""
    block_counts = cogroup_blocks(
        texts, entries, _count_unambiguous_bigrams, "before int, after int, n bigint"
    )
    observed = np.zeros((n_tags + 1, n_tags + 1))
    for prev_tag, next_tag, count in (
        block_counts.groupBy("before", "after").sum("n").collect()
    ):
        observed[prev_tag, next_tag] = count
    expected = np.outer(observed.sum(1), observed.sum(0)) / max(observed.sum(), 1)
    return (observed + SMOOTHING) / (expected + SMOOTHING)


def _count_unambiguous_bigrams(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Count tag bigrams over single-reading tokens and sentence boundaries."""
    lattice = _build_lattice(texts, known)
    first_tags = lattice.per_option("tag")[lattice.token_bounds[:-1]]
    is_ambiguous = np.insert(
        np.diff(lattice.token_bounds) > 1, lattice.sentence_bounds, False
    )
    tag_ids = pa.array(
        np.insert(first_tags, lattice.sentence_bounds, BOUNDARY_TAG), mask=is_ambiguous
    )
    bigrams = pa.table({"before": tag_ids[:-1], "after": tag_ids[1:]}).drop_null()
    counts = bigrams.group_by(bigrams.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "n"})


def _to_array_literal(tags: Sequence[str]) -> Column:
    return lit(list(tags)).cast("array<string>")
