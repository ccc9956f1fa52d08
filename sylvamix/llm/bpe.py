"""Byte-level byte-pair encoding (BPE) using Spark higher-order functions, with a matching decoder.

Each word starts as one token per byte. The encoder then repeatedly merges the adjacent pair whose
concatenated bytes have the lowest rank. A token's id is its rank.
"""

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_min,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    format_string,
    get,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
)

from sylvamix.functions.columns import bigint, evaluate_once, unpack_struct
from sylvamix.llm.frames import json_literal, unused_name, text_or_empty
from sylvamix.runtime import materialize

# Pre-tokenizer of public byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_WORD_BYTES = 32
WORDS_PER_SLOT = 4
LONG_WORD_BYTES = 256
SLOT_STRIDE = 40_503
ROWS_PER_BATCH = 256
# Words are decoded as Latin-1, one character per byte, so this marker cannot collide with a byte.
SPLIT_MARKER = "\u2702"

# During merging, each token is packed into one integer: the rank of its merge with the next token
# in the high bits and its own id in the low bits. The minimum value identifies the next merge.
ID_BITS = 32
ID_MASK = 2**ID_BITS - 1
NO_MERGE = 2**30


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer defined by token `ranks` and a regex `pattern` that matches words.

    The vocabulary must contain every single byte and rank each token after its parts, as BPE
    training does. Which characters count as letters depends on the JVM's Unicode version.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a vocabulary from a local file with a base64 token and its rank on each line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs_df: DataFrame, max_shared_words: int = 2**19) -> DataFrame:
        """Add an `ids` column of token ids, empty for empty text. There are no special tokens.

        Up to `max_shared_words` of the most frequent words in the corpus are encoded once and sent
        to every task as a cache. Other words are encoded inline. No texts or tokens are shuffled,
        and the limit affects only performance, never the result. Very long words, as in scripts
        without spaces, are split at boundaries that no merge can cross.
        """
        # Listing a-z first gives the same matches but skips the category lookup for most letters.
        pattern = "(?U)" + self.pattern.replace(r"\p{L}+", r"[a-z\p{L}]+")
        words = regexp_extract_all(text_or_empty(), lit(pattern), 0)
        n_slots = max_shared_words // WORDS_PER_SLOT + 1
        merges = self._merge_table(docs_df.sparkSession)
        frequent_df = _most_frequent_words(
            docs_df.select(explode(words).alias("word")), max_shared_words
        )
        encoded_df = _with_ids(
            frequent_df, [merges], lambda merges: self._fold(col("word"), merges)
        )

        def tokenize(merges: Column, cache: Column) -> Column:
            def encode_word(word: Column) -> Column:
                return coalesce(
                    cache[_slot(word, n_slots)][word], self._fold(word, merges)
                )

            return flatten(transform(words, encode_word))

        return _with_ids(
            docs_df, [merges, _build_hash_table(encoded_df, n_slots)], tokenize
        )

    def decode(self, ids: Column) -> Column:
        """Decode token `ids` to bytes. A null array gives null; an unknown id raises an error."""
        tokens_by_id = [None] * self.n_ids
        for token, rank in self.ranks.items():
            tokens_by_id[rank] = token
        vocab = pa.array(tokens_by_id, pa.binary())

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            tokens = vocab.take(id_lists.flatten())
            if tokens.null_count:
                raise ValueError("an id is null or belongs to no token")
            token_lists = pa.ListArray.from_arrays(
                id_lists.offsets, tokens, mask=id_lists.is_null()
            )
            return pc.binary_join(token_lists, b"")

        return map_ids(ids, decode_batch, "binary")

    @property
    def n_ids(self) -> int:
        """The highest id plus one, also used as an unmergeable sentinel at both ends of a word."""
        return max(self.ranks.values()) + 1

    def _merge_table(self, spark: SparkSession) -> Column:
        """Build the lookup from token pair to merge rank, materialized once from a literal.

        Spark map lookups are linear scans, so this is a hash table: an array of small maps. The
        slot and left token together determine the right token, so the left suffices as the key.
        """
        slots = [[] for _ in range(self.n_ids + 1)]
        for token, rank in self.ranks.items():
            for split_idx in range(1, len(token)):
                left = self.ranks.get(token[:split_idx])
                right = self.ranks.get(token[split_idx:])
                if left is not None and right is not None:
                    slots[(left * SLOT_STRIDE + right) % len(slots)].append(
                        rank << ID_BITS | left
                    )
        maps = transform(
            json_literal(slots, "array<array<bigint>>"),
            lambda slot: map_from_arrays(transform(slot, _token_id), slot),
        )
        return materialize(
            spark.range(1, numPartitions=1).select(maps.alias("merges"))
        ).scalar()

    def _fold(self, word: Column, merges: Column) -> Column:
        sentinel = array(bigint(self.n_ids))
        n_slots = bigint(self.n_ids + 1)
        byte_ids = json_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
        )

        def pack_pair(left: Column, right: Column) -> Column:
            entry = merges[((left * SLOT_STRIDE + right) % n_slots).cast("int")][left]
            return coalesce(entry, left + (NO_MERGE << ID_BITS))

        def pack_tokens(ids: Column) -> Column:
            return transform(ids, lambda left, i: pack_pair(left, get(ids, i + 1)))

        def merge_first(tokens: Column, best: Column) -> Column:
            def merge_at(pos: Column) -> Column:
                prev_id = _token_id(tokens[pos - 2])
                merged_id = _merge_rank(best)
                next_id = _token_id(tokens[pos + 1])
                replacement = array(
                    pack_pair(prev_id, merged_id), pack_pair(merged_id, next_id)
                )
                suffix = F.slice(tokens, pos + 2, LONG_WORD_BYTES)
                return concat(F.slice(tokens, 1, pos - 2), replacement, suffix)

            return evaluate_once(array_position(tokens, best).cast("int"), merge_at)

        def merge_all(tokens: Column, best: Column) -> Column:
            """Merge all occurrences of the pair, so long chunks take one step per distinct rank."""
            serialized = array_join(tokens.cast("array<string>"), " ")
            pair_pattern = format_string(r" %d \d+", best)
            replacement = format_string(" %d", _merge_rank(best))
            merged = split(
                regexp_replace(serialized, pair_pattern, replacement), " "
            ).cast("array<bigint>")
            return evaluate_once(transform(merged, _token_id), pack_tokens)

        def build_state(tokens: Column) -> Column:
            return F.struct(tokens.alias("tokens"), array_min(tokens).alias("best"))

        def extract_ids(state: Column) -> Column:
            unpadded = F.slice(state["tokens"], 2, size(state["tokens"]) - 2)
            return transform(unpadded, lambda token: _token_id(token).cast("int"))

        def apply_bpe(
            latin1_text: Column, merge_fn: Callable[[Column, Column], Column]
        ) -> Column:
            def merge_step(state: Column, _: Column) -> Column:
                next_state = evaluate_once(
                    merge_fn(state["tokens"], state["best"]), build_state
                )
                return when(state["best"] >= NO_MERGE << ID_BITS, state).otherwise(
                    next_state
                )

            def run_merges(ids: Column) -> Column:
                initial_state = evaluate_once(
                    evaluate_once(concat(sentinel, ids, sentinel), pack_tokens),
                    build_state,
                )
                return aggregate(ids, initial_state, merge_step, extract_ids)

            chars = split(latin1_text, "")
            return evaluate_once(
                transform(chars, lambda char: byte_ids[F.ascii(char)]), run_merges
            )

        latin1_word = F.decode(word.cast("binary"), "ISO-8859-1")
        chunked_ids = flatten(
            transform(
                self._parts(latin1_word), lambda chunk: apply_bpe(chunk, merge_all)
            )
        )
        is_short = octet_length(word) <= LONG_WORD_BYTES
        return when(is_short, apply_bpe(latin1_word, merge_first)).otherwise(
            chunked_ids
        )

    def _parts(self, latin1_word: Column) -> Column:
        """Split a word between bytes that are not adjacent in any token and so can never merge."""
        successors = [[] for _ in range(256)]
        for left, right in sorted(
            {pair for token in self.ranks for pair in pairwise(token)}
        ):
            successors[left].append(right)
        successor_table = json_literal(successors, "array<array<int>>")

        def insert_split_markers(chars: Column) -> Column:
            def mark_boundary(char: Column, i: Column) -> Column:
                can_merge = array_contains(
                    successor_table[F.ascii(char)], F.ascii(get(chars, i + 1))
                )
                return when(~can_merge, concat(char, lit(SPLIT_MARKER))).otherwise(char)

            return array_join(transform(chars, mark_boundary), "")

        return split(
            evaluate_once(split(latin1_word, ""), insert_split_markers), SPLIT_MARKER
        )


def map_ids(ids: Column, func: Callable[[pa.Array], pa.Array], schema: str) -> Column:
    """Apply `func` to the `ids` arrays in small batches, using an Arrow UDF."""

    def apply(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), ROWS_PER_BATCH)
        # Concatenating copies the slice, which would otherwise retain the whole batch's ids.
        batches = (
            pa.concat_arrays([id_lists.slice(start, ROWS_PER_BATCH)])
            for start in starts
        )
        return pa.concat_arrays(map(func, batches))

    return arrow_udf(apply, schema)(ids)


def _with_ids(
    df: DataFrame, tables: list[Column], ids_fn: Callable[..., Column]
) -> DataFrame:
    """Add an `ids` column by applying `ids_fn` to `tables`, which are scalar subqueries.

    Higher-order functions cannot reference subqueries, so the tables go through a temporary column.
    Spark inlines that column instead of copying it into every row, provided its projection is not
    first collapsed into the input's. A generator acts as an optimizer barrier between the two.
    """
    tables_col = unused_name("tables")
    barrier_col = unused_name("barrier")
    df = df.select("*", unpack_struct(F.struct(lit(0).alias(barrier_col))))
    packed = F.struct(*(table.alias(str(i)) for i, table in enumerate(tables)))
    ids = evaluate_once(
        col(tables_col),
        lambda struct: ids_fn(*(struct[str(i)] for i in range(len(tables)))),
    )
    return (
        df.withColumn(tables_col, packed)
        .withColumn("ids", ids)
        .drop(tables_col, barrier_col)
    )


def _token_id(token: Column) -> Column:
    return token.bitwiseAND(ID_MASK)


def _merge_rank(token: Column) -> Column:
    return shiftright(token, ID_BITS)


def _slot(word: Column, n_slots: int) -> Column:
    return pmod(F.hash(word), lit(n_slots))


def _most_frequent_words(words_df: DataFrame, limit: int) -> DataFrame:
    """Return the distinct short words above a frequency cutoff chosen to keep at most `limit`."""
    short_words_df = words_df.filter(octet_length("word") <= MAX_CACHED_WORD_BYTES)
    counts_df = materialize(
        short_words_df.groupBy("word").count().filter(col("count") > 1)
    )
    frequency_bucket = floor(log2("count") * 16)
    remaining = limit
    for bucket, n_words in sorted(
        counts_df.groupBy(frequency_bucket).agg(count("*")).collect(), reverse=True
    ):
        remaining -= n_words
        if remaining < 0:
            return counts_df.filter(frequency_bucket > bucket)
    return counts_df


def _build_hash_table(encoded_df: DataFrame, n_slots: int) -> Column:
    """Build a bounded word-to-`ids` lookup as a scalar array of small maps, indexed by `_slot`."""
    by_count = sort_array(collect_list(F.struct("count", "word", "ids")), asc=False)
    entries = map_from_arrays(by_count["word"], by_count["ids"])
    occupied_df = encoded_df.groupBy(_slot(col("word"), n_slots).alias("id")).agg(
        entries.alias("words")
    )
    slots_df = encoded_df.sparkSession.range(n_slots).join(occupied_df, "id", "left")
    sorted_slots = array_sort(
        collect_list(F.struct("id", "words")),
        lambda a, b: (a["id"] - b["id"]).cast("int"),
    )
    return materialize(slots_df).agg(sorted_slots["words"]).scalar()
