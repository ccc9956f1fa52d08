"""Bin-pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so packing is planned on a histogram of lengths, whose
size is bounded by the capacity regardless of corpus size. Each piece's placement is then derived
from its global rank by length. No capacity is wasted at partition boundaries.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from sylvamix.llm.frames import unused_name
from sylvamix.operators.ranking import with_global_rank
from sylvamix.runtime import collect_bounded, create_small_dataframe
from sylvamix.sources.output import Output

PLACEMENT_SCHEMA = (
    "length bigint, first_place bigint, n_seats bigint, "
    "first_sequence bigint, per_sequence bigint, first_offset bigint"
)


class Bins(NamedTuple):
    """A group of `count` sequences with the same `contents`, as (length, piece count) pairs."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def given(self, count: int, length: int, n_pieces: int) -> "Bins":
        """Return `count` of these sequences with `n_pieces` pieces of `length` added to each."""
        return Bins(
            self.room - length * n_pieces, count, (*self.contents, (length, n_pieces))
        )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based and gap-free.

    Pieces need a `doc_id`, a `piece` number and a `length` from 1 to `capacity`; any other length
    raises an error. Pieces of equal length are placed in id order, nulls first, and duplicate rows
    are placed separately. The input is computed once and stored in the shared folder.
    """
    spark = pieces.sparkSession
    row_id_col = unused_name("row")
    placement_col = unused_name("seat")
    indexed = pieces.withColumn(row_id_col, monotonically_increasing_id())
    stored = Output.scratch(spark).table("pieces", indexed)
    counts = dict(
        collect_bounded(stored.groupBy("length").count(), capacity, "piece lengths")
    )
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece must hold from 1 to {capacity} tokens")

    # The plan has fewer than capacity ** 2 rows, and in practice a small multiple of capacity.
    placements = create_small_dataframe(
        spark, _build_placements(plan_bins(counts, capacity)), PLACEMENT_SCHEMA
    )
    sort_cols = ["length", "doc_id", "piece", row_id_col]
    slot_index = col("place") - col("first_place")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("per_sequence")
    )
    offset = col("first_offset") + slot_index % col("per_sequence") * col("length")
    assignments = (
        with_global_rank(stored.select(sort_cols), sort_cols)
        .join(broadcast(placements), "length")
        .filter((slot_index >= 0) & (slot_index < col("n_seats")))
        .select(
            row_id_col, struct(sequence_id.alias("sequence_id"), offset.alias("offset"))
        )
    )
    output_cols = {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    return (
        stored.join(assignments.toDF(row_id_col, placement_col), row_id_col)
        .withColumns(output_cols)
        .drop(row_id_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `doc_ids`, `offsets` and concatenated `ids`."""
    members = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
            aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Bins]:
    """Plan sequences that together hold `counts[length]` pieces of each length.

    At most two pieces longer than a third of the capacity fit in a sequence, so those are paired
    first. The rest are placed using best-fit decreasing.
    """
    large_counts = Counter(
        {length: count for length, count in counts.items() if 3 * length > capacity}
    )
    sorted_bins = sorted(_pair_large_pieces(large_counts, capacity))
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        _best_fit(sorted_bins, length, counts[length], capacity)
    return sorted_bins


def _pair_large_pieces(counts: Counter, capacity: int) -> list[Bins]:
    """Repeatedly pair the longest remaining piece with the longest other piece that fits, if any."""
    remaining = counts.copy()
    lengths = sorted(counts)
    paired_bins = []
    while lengths:
        longest = lengths[-1]
        candidates = lengths if remaining[longest] > 1 else lengths[:-1]
        n_fitting = bisect_right(candidates, capacity - longest)
        contents = Counter([longest, *candidates[:n_fitting][-1:]])
        bins = Bins(
            capacity,
            min(remaining[length] // per_bin for length, per_bin in contents.items()),
        )
        for length, per_bin in contents.items():
            bins = bins.given(bins.count, length, per_bin)
            remaining[length] -= bins.count * per_bin
            if not remaining[length]:
                lengths.remove(length)
        paired_bins.append(bins)
    return paired_bins


def _best_fit(
    sorted_bins: list[Bins], length: int, n_pieces: int, capacity: int
) -> None:
    """Place pieces using best fit, updating `sorted_bins` in place.

    The best-fitting bin remains the best until no more pieces fit, so it is filled in one step.
    """
    while n_pieces:
        index = bisect_left(sorted_bins, length, key=lambda bins: bins.room)
        bins = (
            sorted_bins.pop(index)
            if index < len(sorted_bins)
            else Bins(capacity, n_pieces)
        )
        per_bin = min(bins.room // length, n_pieces)
        n_bins_used = min(bins.count, n_pieces // per_bin)
        insort(sorted_bins, bins.given(n_bins_used, length, per_bin))
        if bins.contents and n_bins_used < bins.count:
            insort(sorted_bins, bins._replace(count=bins.count - n_bins_used))
        n_pieces -= n_bins_used * per_bin


def _build_placements(plan: list[Bins]) -> list[tuple]:
    """Build `PLACEMENT_SCHEMA` rows mapping ranges of length-ranked pieces to sequence positions."""
    slot_ranges, sequence_id = [], 0
    for bins in plan:
        offset = 0
        for length, per_bin in bins.contents:
            slot_ranges.append(
                (length, bins.count * per_bin, sequence_id, per_bin, offset)
            )
            offset += length * per_bin
        sequence_id += bins.count
    placements, first_rank = [], 1
    for length, n_slots, *location in sorted(slot_ranges):
        placements.append((length, first_rank, n_slots, *location))
        first_rank += n_slots
    return placements
