"""Text similarity by word-level edit distance, using banded alignment (Ukkonen, 1985)."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, floor, octet_length

from sylvamix.llm.text_arrays import (
    ODD_MULTIPLIER,
    Ragged,
    Words,
    sizes_to_bounds,
    count_common,
    map_texts,
    segment_unspaced_scripts,
)

INITIAL_MARGIN = 8
MARGIN_GROWTH = 8
WORDS_PER_BATCH = 2**20
UNREACHABLE = 2**30
ROUNDING_TOLERANCE = 1e-6
NGRAM_SIZES = (1, 2, 3)

# The word hashes of two texts, ordered as (shorter, longer).
Pair = tuple[np.ndarray, np.ndarray]


def encode_words(text: Column) -> Column:
    """Encode a text for alignment as one four-byte hash per word."""

    def encode(texts: pa.Array) -> pa.Array:
        words = Words.folded(segment_unspaced_scripts(texts))
        hashes_per_text = np.split(words.hashes.astype(np.uint32), words.bounds[1:-1])
        return pa.array([hashes.tobytes() for hashes in hashes_per_text], pa.binary())

    return map_texts(text, encode, "binary")


def word_count(codes: Column) -> Column:
    """Return the number of words in a text encoded by `encode_words`."""
    return (octet_length(codes) / 4).cast("bigint")


def min_word_count(n_words: Column, threshold: float) -> Column:
    """Return the minimum length that can meet the similarity `threshold` against `n_words` words."""
    return n_words - floor(n_words * (1 - threshold) + ROUNDING_TOLERANCE)


def are_similar(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two encoded texts satisfy 1 - edit distance / max word count >= `threshold`."""

    def compare_batch(left_codes: pa.Array, right_codes: pa.Array) -> pa.Array:
        return pa.array(
            _meet_similarity_threshold(
                zip(unpack_word_codes(left_codes), unpack_word_codes(right_codes)),
                threshold,
            )
        )

    return arrow_udf(compare_batch, "boolean")(left, right)


def find_similar_pairs(
    left_codes: pa.Array, right_codes: pa.Array, pair_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the (left, right) indices of pairs in `pair_mask` that meet the similarity `threshold`.

    Vectorised length and n-gram filters prune most pairs without false negatives: one edit changes
    the length by at most one word and affects at most n of the longer text's n-grams.
    """
    left_texts = unpack_word_codes(left_codes)
    right_texts = unpack_word_codes(right_codes)
    left_lengths, right_lengths = np.ix_(
        [len(text) for text in left_texts], [len(text) for text in right_texts]
    )
    max_lengths = np.maximum(left_lengths, right_lengths)
    max_edits = max_edit_distance(max_lengths, threshold)
    is_candidate = pair_mask & (abs(left_lengths - right_lengths) <= max_edits)
    for n in NGRAM_SIZES:
        left_idx, right_idx = np.flatnonzero(is_candidate.any(1)), np.flatnonzero(
            is_candidate.any(0)
        )
        # With this few candidates, verifying each pair is cheaper than filtering further.
        if is_candidate.sum() <= len(left_idx) + len(right_idx):
            break
        ngrams = _batch_ngram_hashes(
            [left_texts[i] for i in left_idx], n
        ), _batch_ngram_hashes([right_texts[i] for i in right_idx], n)
        block = np.ix_(left_idx, right_idx)
        is_candidate[block] &= (
            max_lengths[block] - n + 1 - count_common(*ngrams) <= n * max_edits[block]
        )
    candidates = np.argwhere(is_candidate)
    return candidates[
        _meet_similarity_threshold(
            ((left_texts[i], right_texts[j]) for i, j in candidates), threshold
        )
    ]


def within_distance(pairs: list[Pair], max_edits: list[int]) -> np.ndarray:
    """Check whether each pair's edit distance is at most its entry in `max_edits`.

    Most near-duplicates align within a narrow band around the diagonal. For other pairs, the band
    is widened until it covers every alignment that could meet the limit, so the result is exact.
    """
    is_match = np.zeros(len(pairs), bool)
    pending = {
        i: _trim_common_affixes(*pair)
        for i, pair in enumerate(pairs)
        if _count_unmatched_words(*pair) <= max_edits[i]
    }
    margin = INITIAL_MARGIN
    while pending:
        for indices in _batch_pairs_by_size(pending, margin):
            distances = _banded_distances([pending[i] for i in indices], margin)
            for i, distance in zip(indices, distances):
                shorter, longer = pending[i]
                is_match[i] = distance <= max_edits[i]
                if (
                    is_match[i]
                    or len(longer) - len(shorter) + 2 * margin >= max_edits[i]
                ):
                    del pending[i]
        max_margin = max((max_edits[i] for i in pending), default=0) // 2 + 1
        margin = min(margin * MARGIN_GROWTH, max_margin)
    return is_match


def unpack_word_codes(codes: pa.Array) -> list[np.ndarray]:
    """Unpack each `encode_words` value into an array of word hashes."""
    return [np.frombuffer(text.as_buffer(), np.uint32) for text in codes]


def hash_ngram_occurrences(text: np.ndarray, n: int) -> np.ndarray:
    """Hash each word n-gram, adding its occurrence index to distinguish repeats."""
    hashes = np.zeros(max(len(text) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes = (hashes + text[offset : offset + len(hashes)]) * ODD_MULTIPLIER
    hashes.sort()
    return hashes + (np.arange(len(hashes)) - hashes.searchsorted(hashes)).astype(
        np.uint64
    )


def max_edit_distance(n_words: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum edit distance allowed when the longer text has `n_words` words."""
    return (n_words * (1 - threshold) + ROUNDING_TOLERANCE).astype(int)


def _batch_ngram_hashes(texts: list[np.ndarray], n: int) -> Ragged:
    hashes_per_text = [hash_ngram_occurrences(text, n) for text in texts]
    return np.concatenate(hashes_per_text), sizes_to_bounds(
        np.array([len(hashes) for hashes in hashes_per_text])
    )


def _meet_similarity_threshold(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], threshold: float
) -> np.ndarray:
    ordered_pairs = [sorted(pair, key=len) for pair in pairs]
    max_edits = max_edit_distance(
        np.array([len(longer) for _, longer in ordered_pairs]), threshold
    )
    return within_distance(ordered_pairs, max_edits.tolist())


def _batch_pairs_by_size(pairs: dict[int, Pair], margin: int) -> list[tuple[int, ...]]:
    """Group pair indices into bounded batches of similar band width and length, longest first."""
    by_shape = defaultdict(list)
    for i, (shorter, longer) in sorted(
        pairs.items(), key=lambda item: -len(item[1][0])
    ):
        width = len(longer) - len(shorter) + 2 * margin
        by_shape[2 ** width.bit_length(), 4 ** (len(shorter).bit_length() // 2)].append(
            i
        )
    return [
        batch
        for shape, indices in by_shape.items()
        for batch in batched(indices, WORDS_PER_BATCH // sum(shape) + 1)
    ]


def _count_unmatched_words(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Count the words in `longer` with no match in `shorter`, a lower bound on edit distance."""
    words, counts = np.unique(longer, return_counts=True)
    sorted_shorter = np.sort(shorter)
    matches = sorted_shorter.searchsorted(words, "right") - sorted_shorter.searchsorted(
        words
    )
    return len(longer) - np.minimum(counts, matches).sum()


def _trim_common_affixes(shorter: np.ndarray, longer: np.ndarray) -> Pair:
    """Remove the common prefix and suffix from both texts."""
    for _ in range(2):
        prefix_len = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
    return shorter, longer


def _banded_distances(pairs: list[Pair], margin: int) -> np.ndarray:
    """Compute edit distances within a band of `margin` extra diagonals on each side.

    Pairs must be sorted by descending length of the shorter text, and are processed together one
    word at a time. Each cell stores its cost minus its offset in the band, which reduces
    consecutive insertions along a row to a cumulative minimum.
    """
    n_rows = np.array([len(shorter) for shorter, _ in pairs])
    end_offsets = np.array([len(longer) for _, longer in pairs]) - n_rows + margin
    width = end_offsets.max() + margin + 1
    row_words = np.zeros((len(pairs), n_rows[0]), np.uint32)
    col_words = np.zeros((len(pairs), n_rows[0] + width), np.uint32)
    for i, (shorter, longer) in enumerate(pairs):
        row_words[i, : len(shorter)] = shorter
        col_words[i, margin : margin + len(longer)] = longer

    costs = np.full((len(pairs), width), -margin, np.int32)
    costs[:, :margin] = UNREACHABLE
    for row, n_active in enumerate(
        (-n_rows).searchsorted(-np.arange(n_rows[0])).tolist()
    ):
        band = costs[:n_active]
        next_costs = band + (
            row_words[:n_active, row, None] != col_words[:n_active, row : row + width]
        )
        np.minimum(next_costs[:, :-1], band[:, 1:] + 2, out=next_costs[:, :-1])
        np.minimum.accumulate(next_costs, axis=1, out=band)
    return costs[np.arange(len(pairs)), end_offsets] + end_offsets
