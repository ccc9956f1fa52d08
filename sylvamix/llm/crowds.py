"""Signature-based candidate filtering for large groups of texts that share only boilerplate.

An edit changes at most two word pairs (bigrams), so two texts that meet the similarity threshold
share a known minimum number of pairs. Any overlap not covered by the group's *common* pairs must
come from rare pairs. If rare pairs are hashed into fewer bins than that overlap, two shared pairs
must land in the same bin (Wang et al., 2016). Every two rare pairs in a bin therefore form a
signature: near duplicates always share one, and other texts almost never do.

A text made mostly of common pairs requires too little rare overlap for this, and is *unbounded*.
Its signatures still match it to bounded texts, but it must be compared directly with the other
unbounded texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from sylvamix.llm.alignment import (
    max_edit_distance,
    hash_ngram_occurrences,
    unpack_word_codes,
)
from sylvamix.llm.text_arrays import ODD_MULTIPLIER, chunks, mix64

TEXTS_PER_BATCH = 256
MIN_COMMON_PAIR_FREQUENCY = 4
# Caps the broadcast at 32 MB of hashes. Signatures stay exact for any choice of common pairs.
MAX_COMMON_PAIRS = 4_000_000
# Using fewer bins would generate too many signatures.
MAX_WORDS_PER_BIN = 24
BIN_COUNTS = 2 ** np.arange(31)


def compute_signatures(texts: DataFrame, similarity: float) -> DataFrame:
    """Return `id`, `class_id` and `signature` rows, plus a null signature per unbounded text.

    `texts` must also have a `words` column, and should colocate texts from the same candidate
    group. It is scanned twice.
    """
    batch_pairs = texts.select("class_id", "words").mapInArrow(
        _find_common_pairs, "pair bigint"
    )
    ranked_pairs = batch_pairs.groupBy("pair").count().orderBy(desc("count"), "pair")
    top_pairs = (
        ranked_pairs.limit(MAX_COMMON_PAIRS).select("pair").toArrow()["pair"].to_numpy()
    )
    common_pairs = texts.sparkSession.sparkContext.broadcast(
        np.sort(top_pairs.view(np.uint64))
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunks(batch["words"])
        ):
            words = unpack_word_codes(rows["words"])
            signatures, is_bounded = zip(
                *(
                    compute_text_signatures(text, common_pairs.value, similarity)
                    for text in words
                )
            )
            ids = rows.select(["id", "class_id"])
            repeated_ids = ids.take(
                np.arange(len(rows)).repeat(list(map(len, signatures)))
            )
            yield repeated_ids.append_column(
                "signature", np.concatenate(signatures).view(np.int64)
            )
            unbounded = ids.filter(~np.array(is_bounded))
            yield unbounded.append_column(
                "signature", pa.nulls(len(unbounded), pa.int64())
            )

    return texts.mapInArrow(
        generate_signatures, "id bigint, class_id bigint, signature bigint"
    )


def compute_text_signatures(
    words: np.ndarray, common_pairs: np.ndarray, similarity: float
) -> tuple[np.ndarray, bool]:
    """Return a text's signatures and whether it is bounded. `common_pairs` must be sorted.

    Two near duplicates match at the larger of their usable bin counts, so signatures are generated
    for the text's own bin count and for every larger one that a near duplicate could use.
    """
    pairs = hash_ngram_occurrences(words, 2)
    n_words = len(words)
    is_common = common_pairs.searchsorted(pairs) < common_pairs.searchsorted(
        pairs, "right"
    )
    rare_pairs = np.sort(mix64(pairs[~is_common]))
    max_missing = _max_missing_pairs(n_words, similarity)
    usable_bins = BIN_COUNTS[BIN_COUNTS < len(rare_pairs) - max_missing].max(initial=0)
    is_bounded = usable_bins * MAX_WORDS_PER_BIN >= n_words

    min_bins = max(usable_bins, (n_words * similarity - 1) / MAX_WORDS_PER_BIN)
    bin_counts = BIN_COUNTS[
        (BIN_COUNTS >= min_bins) & (BIN_COUNTS < len(rare_pairs))
    ].tolist()
    signatures = [
        _hash_pairs_within_bins(rare_pairs[: max_missing + n_bins + 1], n_bins)
        for n_bins in bin_counts
    ]
    return np.unique_counts(np.concatenate([rare_pairs[:0], *signatures])).values, bool(
        is_bounded
    )


def _max_missing_pairs(n_words: int, similarity: float) -> int:
    """Return how many of a text's pairs a near duplicate can lack. An insertion breaks only one."""
    n_inserted = np.arange(int(n_words / similarity) - n_words + 2)
    return int(
        (2 * max_edit_distance(n_words + n_inserted, similarity) - n_inserted).max()
    )


def _hash_pairs_within_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Return a combined hash for every two `hashes` in the same bin. Expects ascending input."""
    hashes = hashes[(hashes % n_bins).argsort(kind="stable")]
    bins, combined = hashes % n_bins, [hashes[:0]]
    while (is_same_bin := bins[len(combined) :] == bins[: -len(combined)]).any():
        combined.append(
            (hashes[len(combined) :] * ODD_MULTIPLIER + hashes[: -len(combined)])[
                is_same_bin
            ]
        )
    return np.concatenate(combined)


def _find_common_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word pairs that occur in several classes within a chunk of texts."""
    for batch in batches:
        for chunk in chunks(batch["words"], 2**23, TEXTS_PER_BATCH):
            _, first_per_class = np.unique(batch["class_id"][chunk], return_index=True)
            texts = unpack_word_codes(batch["words"][chunk].take(first_per_class))
            pairs, counts = np.unique_counts(
                np.concatenate([hash_ngram_occurrences(x, 2) for x in texts])
            )
            yield pa.record_batch(
                {"pair": pairs[counts >= MIN_COMMON_PAIR_FREQUENCY].view(np.int64)}
            )
