"""A bounded-size Bloom filter stored as a table, built by an aggregation and applied by a join.

All bits for a hash fall in one 64-bit word (Putze, Sanders and Singler, 2007), so a membership test
is a single lookup. Only nonzero words are stored, so a small set produces a small table.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from sylvamix.functions.columns import bigint

# At 24 bytes per row, the table stays within the 48 MB broadcast size used elsewhere.
N_WORDS = 2**21
BITS_PER_HASH = 4


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of 64-bit hashes with no false negatives.

    The false positive rate is about 1 in 200 at 8 million hashes and 1 in 30 at 16 million. Far
    beyond that, the filter saturates and matches almost everything.
    """

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, hash_col: Column) -> "BloomFilter":
        """Build a filter from the `hash_col` values in `rows`. It is evaluated lazily."""
        return cls(
            rows.groupBy(_word(hash_col)).agg(bit_or(_bits(hash_col)).alias("_bits"))
        )

    def split(self, rows: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into definite non-members and possible members, without shuffling them."""
        bit_mask = _bits(col("_hash"))
        joined_df = (
            rows.withColumn("_hash", hash_col)
            .select("*", _word(col("_hash")))
            .join(broadcast(self.words), "_word", "left")
        )
        might_contain = zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
        unmatched_df = joined_df.filter(~might_contain)
        matched_df = joined_df.filter(might_contain)
        return unmatched_df.select(rows.columns), matched_df.select(rows.columns)


def _word(hash_col: Column) -> Column:
    return pmod(shiftright(hash_col, 6 * BITS_PER_HASH), lit(N_WORDS)).alias("_word")


def _bits(hash_col: Column) -> Column:
    positions = (
        shiftright(hash_col, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_HASH)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", bigint(1), pos) for pos in positions),
    )
