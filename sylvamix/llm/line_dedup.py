"""Deduplicate lines across documents, keeping each in the first document that contains it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sylvamix.functions.columns import evaluate_once, unpack_struct
from sylvamix.llm.frames import (
    ascii_lower,
    fingerprint,
    join_lookup,
    unused_name,
    text_or_empty,
)
from sylvamix.llm.line_runs import LineRunStore
from sylvamix.sources.output import Output

WHITESPACE = " \t\n\v\f\r"
MAX_ID = 2**63 - 1
BATCH_SIZE_ERROR = 0.01


def drop_repeated_lines(
    docs: DataFrame,
    run_store: LineRunStore | None = None,
    n_batches: int = 4,
    min_chars: int = 10,
    counts: tuple[str, str] = ("n_lines", "n_dropped"),
) -> DataFrame:
    """Remove lines from `text` that first appeared in another document.

    `counts` names the output columns for the original and dropped line counts. Lines are split on
    line feeds and compared after trimming whitespace and lowercasing ASCII letters. Lines shorter
    than `min_chars` after trimming are always kept, as are repeats within a line's first document.

    Documents are added to `run_store` in `n_batches` batches of ascending ids, so the smallest
    `doc_id` counts as first. Lines added to the same store by earlier calls take precedence.

    Rows that share an id are treated as one document, and rows with a null id as a single, last
    document. A null text counts as one empty line and stays null. A text whose lines are all
    dropped becomes an empty string.
    """
    spark = docs.sparkSession
    run_store = run_store or LineRunStore(spark)
    owner = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("owner")
    text_hash = xxhash64(text_or_empty()).alias("version")

    probabilities = [(i + 1) / n_batches for i in range(n_batches)]
    quantiles = docs.select(owner).approxQuantile(
        "owner", probabilities, BATCH_SIZE_ERROR
    )
    upper_bounds = sorted(set(quantiles))[:-1]
    batch_id = sum(
        ((col("owner") > bound).cast("int") for bound in upper_bounds), lit(0)
    )
    hashed_lines = (
        docs.select(
            owner, text_hash, posexplode(_split_lines(ascii_lower(text_or_empty())))
        )
        .select("*", unpack_struct(struct(btrim("col", lit(WHITESPACE)).alias("key"))))
        .filter(length(substring("key", 1, min_chars)) == min_chars)
        .select(
            "owner",
            "version",
            "pos",
            fingerprint("key").alias("hash"),
            batch_id.alias("batch"),
        )
    )
    lines = Output.scratch(spark).table("lines", hashed_lines, partition_by=["batch"])
    first_occurrences = [
        run_store.add(lines.filter(col("batch") == i))
        for i in range(len(upper_bounds) + 1)
    ]

    # Including the owner in the join key spreads very common lines across tasks, avoiding skew.
    duplicates = (
        lines.join(
            reduce(DataFrame.union, first_occurrences).hint("merge"),
            ["hash", "owner"],
            "left_anti",
        )
        .groupBy(struct("owner", "version"))
        .agg(collect_set("pos"))
    )
    lookup_col = unused_name("dropped")
    dropped_positions = col(lookup_col)
    deduped_text = evaluate_once(
        _split_lines(col("text")),
        lambda doc_lines: _remove_lines(doc_lines, dropped_positions),
    )
    output_cols = {
        counts[0]: array_size(_split_lines(text_or_empty())).cast("bigint"),
        counts[1]: zeroifnull(array_size(dropped_positions)).cast("bigint"),
        "text": when(dropped_positions.isNull(), col("text")).otherwise(deduped_text),
    }
    return (
        join_lookup(docs, struct(owner, text_hash), duplicates, lookup_col)
        .withColumns(output_cols)
        .drop(lookup_col)
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _remove_lines(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(
        sequence(lit(0), array_size(lines) - 1), dropped_positions
    )
    return array_join(transform(kept_positions, lambda position: lines[position]), "\n")
