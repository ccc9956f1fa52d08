"""Exact counts of a corpus's frequent phrases, using a weighted de Bruijn graph over its words.

An edge is an n-gram of the maximum size, weighted by its count. It connects its prefix node (all
but the last word) to its suffix node (all but the first). Every occurrence of a node either
continues along an edge or ends its piece of text, so a node's count is its outflow plus the number
of pieces that end there. The same rule derives each shorter size from the next larger one. This
only involves phrases with the same first two words, so one shuffle on that key covers all sizes.

When all occurrences of a node enter through one edge and leave through one edge, both edges belong
to the same longer phrase and are compacted into a single path.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from sylvamix.llm.chains import find_chain_ends
from sylvamix.llm.phrase_pieces import CELL_BITS, Pieces, Sieve
from sylvamix.llm.text_arrays import sizes_to_bounds
from sylvamix.runtime import materialize, task_slots

PHRASE_SCHEMA = "lang string, size int, phrase string, weight bigint"
BUNDLE_SCHEMA = (
    "lang string, part bigint, sizes array<int>, phrases array<string>, n array<int>"
)
OCCURRENCES_PER_PARTITION = 2_000_000


def first_words(n_words: Column | int) -> Column:
    """Return the first `n_words` words of the `phrase` column."""
    return call_function("substring_index", col("phrase"), lit(" "), lit(n_words))


def last_words(n_words: Column | int) -> Column:
    """Return the last `n_words` words of the `phrase` column."""
    return first_words(-n_words)


@dataclass(frozen=True)
class PhraseGraph:
    """A per-language de Bruijn graph with edges of `order` words, pruned to a minimum weight.

    `paths` holds the compacted edges as `lang`, `words` and `weight`. `nodes` holds all shorter
    phrases and the nodes not interior to a path. `totals` holds the word count `n` per `lang`.
    """

    order: int
    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame

    @classmethod
    def of(
        cls, texts: DataFrame, order: int, min_count: int, cell_bits: int = CELL_BITS
    ) -> "PhraseGraph":
        """Build the graph from non-null `lang` and `text` columns. The input is scanned twice."""
        prefilter = Sieve.of(texts, min_count, cell_bits)
        n_partitions = max(
            prefilter.n_passing // OCCURRENCES_PER_PARTITION, task_slots(texts)
        )

        def extract_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pieces in (
                pieces for batch in batches for pieces in Pieces.in_batch(batch)
            ):
                yield _partition_phrases(
                    pieces.lang,
                    _count_edges_and_suffixes(pieces, prefilter, order),
                    prefilter,
                    n_partitions,
                )

        def aggregate_counts(bundles: pa.Table) -> pa.Table:
            return _counts_by_flow(bundles, order, min_count)

        partitions = texts.mapInArrow(extract_phrases, BUNDLE_SCHEMA).groupBy(
            "lang", "part"
        )
        size = col("size")
        counts = materialize(
            partitions.applyInArrow(aggregate_counts, PHRASE_SCHEMA)
            .groupBy("lang", "size", "phrase")
            .agg(F.sum("weight").alias("weight"))
            .filter((col("weight") >= min_count) | (size == 0))
        )
        nodes = counts.filter(size.between(1, order - 1))
        paths, inner_nodes = _compact_unary_paths(
            counts.filter(size == order), nodes, order
        )
        totals = counts.filter(size == 0).select("lang", col("weight").alias("n"))
        return cls(
            order,
            materialize(paths),
            nodes.join(inner_nodes, ["lang", "phrase"], "anti"),
            totals,
        )

    def phrases(self) -> DataFrame:
        """Return every frequent `phrase` with its `lang`, `size`, `weight` and `is_inner` flag."""
        starts = sequence(lit(1), F.size("words") - self.order + 1)
        phrase = array_join(F.slice("words", col("start"), col("size")), " ")
        path_phrases = (
            self.paths.withColumn("start", explode(starts))
            .withColumn("size", explode(lit([self.order, self.order - 1])))
            .withColumns({"phrase": phrase, "is_inner": col("size") < self.order})
            .filter(~col("is_inner") | (col("start") > 1))
            .drop("words", "start")
        )
        return path_phrases.unionByName(self.nodes.withColumn("is_inner", lit(False)))


def _count_edges_and_suffixes(pieces: Pieces, prefilter: Sieve, order: int) -> pa.Table:
    """Count the edges and suffixes of `pieces`. The empty phrase carries the total word count."""
    positions, n_remaining, cells = prefilter.sift(pieces)
    names = ["cell", "sizes", "phrases", "n"]
    sizes = n_remaining.clip(max=order)
    tables = [pa.table([np.int32([0]), [0], [""], [len(pieces.codes)]], names)]
    for size in range(1, order + 1):
        codes = {
            str(offset): pieces.codes[positions[sizes == size] + offset]
            for offset in range(size)
        }
        keys = pa.table({"cell": cells[sizes == size], **codes})
        counts = keys.group_by(keys.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = [pieces.spellings.take(counts[offset]) for offset in codes]
        phrase_columns = np.full(len(counts), size), pc.binary_join_element_wise(
            *words, " "
        )
        tables.append(
            pa.table([counts["cell"], *phrase_columns, counts["count_all"]], names)
        )
    return pa.concat_tables(tables)


def _partition_phrases(
    lang: str, phrases: pa.Table, prefilter: Sieve, n_partitions: int
) -> pa.RecordBatch:
    """Pack phrases into one row per partition, salting hot prefixes over negative partition ids."""
    cells = phrases["cell"].to_numpy()
    is_hot = prefilter.is_hot(cells) & (phrases["sizes"].to_numpy() > 1)
    round_robin = (cells.sum() + np.arange(len(cells))) % n_partitions
    partition_ids = np.where(is_hot, ~round_robin, cells % n_partitions)
    distinct_ids, lengths = np.unique_counts(partition_ids)
    sorted_phrases = phrases.take(partition_ids.argsort())
    bundles = {"lang": pa.repeat(lang, len(distinct_ids)), "part": distinct_ids}
    for name, dtype in {
        "sizes": pa.int32(),
        "phrases": pa.string(),
        "n": pa.int32(),
    }.items():
        values = sorted_phrases[name].combine_chunks().cast(dtype)
        bundles[name] = pa.ListArray.from_arrays(sizes_to_bounds(lengths), values)
    return pa.record_batch(bundles)


def _counts_by_flow(bundles: pa.Table, order: int, min_count: int) -> pa.Table:
    """Sum a partition's edge weights, then count each shorter phrase as outflow plus suffix count.

    Phrases below `min_count` are dropped, unless other partitions may hold partial counts for them.
    """
    sizes, phrases, n = (
        pc.list_flatten(bundles[name]) for name in ("sizes", "phrases", "n")
    )
    input_counts = pa.table({"phrase": phrases, "weight": n.cast(pa.int64())})
    outflow, levels = input_counts[:0], []
    for size in range(order, -1, -1):
        combined = pa.concat_tables(
            [outflow, input_counts.filter(pc.equal(sizes, size))]
        )
        level = combined.group_by("phrase", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        level = level.select(["phrase", "weight_sum"]).rename_columns(
            input_counts.column_names
        )
        split_phrases = pc.split_pattern(
            level["phrase"], " ", max_splits=1, reverse=True
        )
        prefixes = level.set_column(0, "phrase", pc.list_element(split_phrases, 0))
        outflow = prefixes if size > 1 else input_counts[:0]
        if size > 1 and bundles["part"][0].as_py() >= 0:
            level = level.filter(pc.greater_equal(level["weight"], min_count))
        labels = [
            pa.repeat(label, len(level))
            for label in (bundles["lang"][0], np.int32(size))
        ]
        levels.append(
            pa.table([*labels, *level.columns], ["lang", "size", "phrase", "weight"])
        )
    return pa.concat_tables(levels)


def _compact_unary_paths(
    edges: DataFrame, nodes: DataFrame, order: int
) -> tuple[DataFrame, DataFrame]:
    """Return the maximal non-branching paths and their interior nodes.

    No piece starts or ends inside a path, so paths are acyclic and never longer than a piece.
    """
    edge = struct("lang", "phrase")
    join_keys = ["lang", "phrase", "weight"]
    outgoing = edges.withColumns({"later": edge, "phrase": first_words(order - 1)})
    incoming = edges.withColumns({"earlier": edge, "phrase": last_words(order - 1)})
    inner_nodes = (
        nodes.join(outgoing, join_keys)
        .join(incoming, join_keys)
        .select(*join_keys, "later", "earlier")
    )
    inner_nodes = materialize(inner_nodes)

    heads = find_chain_ends(inner_nodes.select("later", "earlier"))
    added_words = when(col("end").isNull(), col("phrase")).otherwise(last_words(1))
    steps = sort_array(
        collect_list(struct(zeroifnull("n_steps"), added_words.alias("added")))
    )
    paths = (
        edges.withColumn("node", edge)
        .join(heads, "node", "left")
        .groupBy("lang", "weight", coalesce("end", "node")["phrase"].alias("head"))
        .agg(split(array_join(steps["added"], " "), " ").alias("words"))
    )
    return paths.drop("head"), inner_nodes
