"""Find words at edit distance 1 using a permuterm index of sorted rotations (Garfield, 1976).

With a terminator $, the word XcY has the rotation Y$Xc. Rotations that extend the prefix Y$X by one
character therefore identify all words that differ only in c, and the rotation equal to the prefix
identifies the word XY with c deleted. Each prefix range contains at most alphabet size + 1 words,
regardless of corpus size.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    nth_value,
    sequence,
    substr,
    when,
)

# This byte never occurs in valid UTF-8.
TERMINATOR = b"\xff"
# Rotations take space quadratic in word length, so longer prefixes are replaced by digests.
MAX_SPELLED_PREFIX = 64

# How a rotation matches a prefix: exactly, with one extra character, or with one extra character
# that repeats the previous one.
WHOLE, SKIPPING, REPEATING = range(3)


def find_neighbours(vocabulary: DataFrame, longest: int) -> DataFrame:
    """Return the neighbour count (`n_near`) and lowest neighbour place (`first`) per `place`.

    `vocabulary` must have a distinct `word` of 1 to `longest` code points and a unique `place` in
    each row. Neighbours differ by one inserted, deleted or substituted code point; words without
    any are omitted. Prefix ranges are aggregated over a window, so pairs are never materialized.
    """
    rotations = _literal_rotations(vocabulary)
    if longest > MAX_SPELLED_PREFIX:
        long_words = vocabulary.filter(length("word") > MAX_SPELLED_PREFIX).select(
            "word", "place"
        )
        rotations = rotations.union(
            long_words.mapInArrow(_hashed_rotations, rotations.schema)
        )

    frame = Window.unboundedPreceding, Window.unboundedFollowing
    window = Window.partitionBy("prefix").orderBy("place").rowsBetween(*frame)
    role = col("role")
    n_others = count("*").over(window) - 1
    # Deleting either of two doubled letters gives the same word, so count only the first deletion.
    has_duplicate = bool_or(role == WHOLE).over(window) & bool_or(
        role == REPEATING
    ).over(window)
    n_near = n_others - (has_duplicate & (role != SKIPPING)).cast("int")
    min_place = F.min("place").over(window)
    second_place = nth_value("place", 2).over(window)
    first_neighbour = when(col("place") == min_place, second_place).otherwise(min_place)
    return (
        rotations.repartitionByRange("prefix")
        .select("place", n_near.alias("n_near"), first_neighbour.alias("first"))
        .filter(col("first").isNotNull())
        .groupBy("place")
        .agg(F.sum("n_near").alias("n_near"), F.min("first").alias("first"))
    )


def _literal_rotations(vocabulary: DataFrame) -> DataFrame:
    """Emit two prefixes per rotation: the full rotation, and one without its last character."""
    word = col("word")
    offset = col("at")
    skip = col("skip")
    tail = substr(word, offset + skip + 1)
    head = left(word, offset)
    prefix = concat(tail.cast("binary"), lit(TERMINATOR), head.cast("binary"))
    is_repeat = head.endswith(substr(word, offset + 1, lit(1)))
    role = when(skip == 0, WHOLE).when(is_repeat, REPEATING).otherwise(SKIPPING)
    return (
        vocabulary.select("word", "place", explode(lit([0, 1])).alias("skip"))
        .filter(length(word) - skip <= MAX_SPELLED_PREFIX)
        .withColumn("at", explode(sequence(lit(0), length(word) - skip)))
        .select(prefix.alias("prefix"), role.alias("role"), "place")
    )


def _hashed_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the rotations too long for `_literal_rotations`, in time linear in word length."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        word = row["word"]
        head_digests, tail_digests = (
            _prefix_digests(word),
            _prefix_digests(word[::-1])[::-1],
        )
        skip_roles = (REPEATING if a == b else SKIPPING for a, b in zip(word, word[1:]))
        for skip, roles in enumerate(
            [[WHOLE] * len(head_digests), [SKIPPING, *skip_roles]]
        ):
            if len(word) - skip > MAX_SPELLED_PREFIX:
                prefixes = [
                    a + 2 * TERMINATOR + b
                    for a, b in zip(tail_digests[skip:], head_digests)
                ]
                columns = [
                    prefixes,
                    pa.array(roles, pa.int32()),
                    [row["place"]] * len(roles),
                ]
                yield pa.record_batch(columns, ["prefix", "role", "place"])


def _prefix_digests(word: str) -> list[bytes]:
    """Return a digest of every prefix of `word`, starting with the empty prefix."""
    hasher = hashlib.blake2b(digest_size=16)
    digests = [hasher.digest()]
    for character in word:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests
