"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance.

A k-mer is a word n-gram, salted with its number of earlier occurrences in the text. A sketch holds
the few k-mers with the smallest values under one hash function, in their original order. Texts are
padded at both ends so that a few edits cannot change every k-mer of a short text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from sylvamix.llm.text_arrays import (
    Words,
    sizes_to_bounds,
    salt_by_occurrence,
    map_texts,
    mix64,
    segment_unspaced_scripts,
)
from sylvamix.runtime import DEFAULT_SEED

POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Compute `n_sketches` sketches per text, each from `n_picks` k-mers of `k` words.

    For texts that share a fraction j of their k-mers in the same order, a sketch collides with
    probability about j ** n_picks. The defaults target texts with 20% of their words changed at
    random: j is then 0.19, and 99% of such pairs of long texts collide in at least one sketch.
    """

    k: int = 5
    n_picks: int = 2
    n_sketches: int = 128
    seed: int = DEFAULT_SEED

    def sketch(self, text: Column) -> Column:
        """Return a struct of `n_words` and `buckets` (one hash per sketch, empty if no words)."""
        return map_texts(
            text, self._sketch, "struct<n_words:bigint,buckets:array<bigint>>"
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        words = Words.folded(segment_unspaced_scripts(texts))
        kmers, bounds = words.padded_ngrams(self.k)
        salted_kmers = salt_by_occurrence(kmers, bounds)
        has_words = np.diff(bounds) > 0
        starts = bounds[:-1][has_words]

        # Pack the hash into the high 32 bits of each key and the position into the low 32 bits,
        # so the minimum also gives the argmin.
        high_bits = salted_kmers & ~POSITION_MASK
        positions = np.arange(len(kmers), dtype=np.uint64)
        multipliers = (
            np.random.default_rng(self.seed).integers(2**63, size=self.n_sketches) | 1
        )
        buckets = np.empty((len(starts), self.n_sketches), np.uint64)
        for i, multiplier in enumerate(multipliers.astype(np.uint64)):
            keys = high_bits * multiplier
            keys |= positions
            min_positions = []
            for _ in range(self.n_picks):
                min_positions.append(np.minimum.reduceat(keys, starts) & POSITION_MASK)
                keys[min_positions[-1]] |= ~POSITION_MASK
            bucket = multiplier
            for kmer_indices in np.sort(min_positions, axis=0):
                bucket = mix64(bucket ^ salted_kmers[kmer_indices])
            buckets[:, i] = bucket
        offsets = sizes_to_bounds(has_words * self.n_sketches).astype(np.int32)
        bucket_lists = pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel())
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), bucket_lists], ["n_words", "buckets"]
        )
