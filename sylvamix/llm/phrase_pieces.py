"""Tokenize texts into pieces (segments that no phrase may span) and prefilter by frequency.

Most 5-grams occur only once. As in k-mer counting for genome assembly (Melsted and Pritchard,
2011), a first pass finds the words and bigrams that are guaranteed to be rare. Pieces can be split
at those without losing an occurrence of any frequent phrase.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sylvamix.llm.text_arrays import (
    ODD_MULTIPLIER,
    sizes_to_bounds,
    byte_mask,
    chunks,
    join_lines,
    mix64,
    slice_texts,
)
from sylvamix.runtime import shuffle_partitions

WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
BYTES_PER_BATCH = 4 * 2**20
# The broadcast bitmap has one bit per cell (hash bucket): 32 MB.
CELL_BITS = 28
MIN_BLOCK_BITS = 6
HOT_COUNT = 2_000_000


@dataclass(frozen=True)
class Pieces:
    """Tokenized texts of one `lang`, dictionary-encoded in order as `codes` into `spellings`.

    `is_joined` marks the words that are in the same piece as the next word.
    """

    lang: str
    spellings: pa.Array
    codes: np.ndarray
    is_joined: np.ndarray

    @classmethod
    def in_batch(cls, batch: pa.RecordBatch) -> Iterator["Pieces"]:
        """Group a batch by `lang` and tokenize its `text` in chunks of bounded byte size."""
        langs = batch["lang"].dictionary_encode()
        lang_ids = langs.indices.to_numpy()
        rows_by_lang = np.split(
            lang_ids.argsort(kind="stable"), np.bincount(lang_ids).cumsum()[:-1]
        )
        for lang, row_indices in zip(langs.dictionary.to_pylist(), rows_by_lang):
            texts = batch["text"].take(row_indices)
            for chunk in chunks(texts, BYTES_PER_BATCH, len(texts)):
                yield cls.of(lang, texts[chunk])

    @classmethod
    def of(cls, lang: str, texts: pa.Array) -> "Pieces":
        """Lowercase ASCII; split pieces on `PHRASE_DELIMITERS` and words on `WORD_DELIMITERS`."""
        data, _ = join_lines(texts)
        edges = np.flatnonzero(
            np.diff(
                byte_mask(data, WORD_DELIMITERS + PHRASE_DELIMITERS),
                prepend=True,
                append=True,
            )
        )
        starts = edges[::2]
        slices = slice_texts(data.lower(), np.append(edges, len(data)))
        words = slices.take(np.arange(0, len(edges), 2)).dictionary_encode()
        is_joined = np.ones(len(starts) + 1, bool)
        is_joined[
            starts.searchsorted(np.flatnonzero(byte_mask(data, PHRASE_DELIMITERS)))
        ] = False
        return cls(lang, words.dictionary, words.indices.to_numpy(), is_joined[1:])

    def cells(self, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket of each distinct word and of each bigram within a piece."""
        word_bytes = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(zlib.crc32, word_bytes), np.uint64, len(word_bytes))
        hashes = mix64(hashes + np.uint64(zlib.crc32(self.lang.encode()) << 32))
        starts = np.flatnonzero(self.is_joined)
        bigrams = mix64(
            hashes[self.codes[starts]] * ODD_MULTIPLIER + hashes[self.codes[starts + 1]]
        )
        return tuple(
            (values >> 64 - n_bits).astype(np.int32) for values in (hashes, bigrams)
        )


@dataclass(frozen=True)
class Sieve:
    """Approximate filter for words and bigrams seen at least `min_count` times in their language.

    Counts are hashed into a fixed number of cells (buckets), so collisions can cause false
    positives but never false negatives. As the corpus approaches `min_count` words per cell,
    everything passes, which is slower but still correct. `cells` holds a bitmap of the passing
    cells and a list of the few hot cells whose count exceeds `HOT_COUNT`.
    """

    cells: Broadcast
    cell_bits: int
    n_passing: int

    @classmethod
    def of(
        cls, texts: DataFrame, min_count: int, cell_bits: int = CELL_BITS
    ) -> "Sieve":
        """Build the filter from `lang` and `text` rows, aggregating counts by block of cells."""
        block_bits = max(MIN_BLOCK_BITS, shuffle_partitions(texts).bit_length())
        block_size = 2 ** max(cell_bits - block_bits, 3)

        def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells, counts = _cell_counts(batch, cell_bits)
                blocks, sizes = np.unique(cells // block_size, return_counts=True)
                columns = cells % block_size, counts.astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(sizes_to_bounds(sizes), col)
                    for col in columns
                ]
                yield pa.record_batch([blocks, *lists], ["block", "cells", "counts"])

        def reduce_block(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(block_size)
            for batch in batches:
                cells = batch["cells"].flatten()
                counts = batch["counts"].flatten()
                totals += np.bincount(cells, counts, block_size)
            is_frequent = totals >= min_count
            summary = {
                "block": key[0].as_py(),
                "bits": np.packbits(is_frequent, bitorder="little").tobytes(),
                "hot": np.flatnonzero(totals > HOT_COUNT),
                "n_passing": int(totals[is_frequent].sum()),
            }
            yield pa.RecordBatch.from_pylist([summary])

        partial_counts = texts.mapInArrow(
            count_cells, "block int, cells array<int>, counts array<int>"
        )
        schema = "block bigint, bits binary, hot array<bigint>, n_passing bigint"
        blocks = sorted(
            partial_counts.groupBy("block").applyInArrow(reduce_block, schema).collect()
        )
        bitmap = np.zeros((-(-(2**cell_bits) // block_size), block_size // 8), np.uint8)
        for row in blocks:
            bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
        hot_cells = np.int32(
            [row.block * block_size + cell for row in blocks for cell in row.hot]
        )
        cells = texts.sparkSession.sparkContext.broadcast((bitmap.ravel(), hot_cells))
        return cls(cells, cell_bits, sum(row.n_passing for row in blocks))

    def sift(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split pieces into runs at rare words and bigrams.

        For each retained word, return its position, the run length from that word onward, and the
        cell of the bigram it starts (or its own cell if it ends the run).
        """
        bitmap, (word_cells, bigram_cells) = self.cells.value[0], pieces.cells(
            self.cell_bits
        )
        word_mask, bigram_mask = (
            bitmap[idx >> 3] >> (idx & 7) & 1 > 0 for idx in (word_cells, bigram_cells)
        )
        is_frequent = word_mask[pieces.codes]
        bigram_starts = np.flatnonzero(pieces.is_joined)
        bigram_mask &= is_frequent[bigram_starts] & is_frequent[bigram_starts + 1]
        cells = word_cells[pieces.codes]
        is_last = is_frequent.copy()
        cells[bigram_starts[bigram_mask]], is_last[bigram_starts[bigram_mask]] = (
            bigram_cells[bigram_mask],
            False,
        )
        positions = np.flatnonzero(is_frequent)
        run_ends = np.flatnonzero(is_last)
        return (
            positions,
            run_ends[run_ends.searchsorted(positions)] + 1 - positions,
            cells[positions],
        )

    def is_hot(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the cells with too many occurrences for a single task."""
        hot_cells = self.cells.value[1]
        return hot_cells.searchsorted(cells) < hot_cells.searchsorted(cells, "right")


def _cell_counts(
    batch: pa.RecordBatch, cell_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    cell_arrays = [np.empty(0, np.int32)]
    for pieces in Pieces.in_batch(batch):
        word_cells, bigram_cells = pieces.cells(cell_bits)
        cell_arrays += [word_cells[pieces.codes], bigram_cells]
    return np.unique(np.concatenate(cell_arrays), return_counts=True)
