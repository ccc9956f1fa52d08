"""Expressions over feature vectors, which are `array<double>` columns indexed from 0."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    concat,
    concat_ws,
    lit,
    raise_error,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from sylvamix.functions.columns import ColumnOrName, evaluate_once, to_column


def select_elements(array: ColumnOrName, positions: Iterable[int]) -> Column:
    """Select the elements at `positions`, in that order. Positions past the end are skipped."""
    slices = []
    for _, run in groupby(enumerate(positions), key=lambda pair: pair[1] - pair[0]):
        run_positions = [position for _, position in run]
        slices.append(F.slice(array, run_positions[0] + 1, len(run_positions)))
    return concat(*slices) if len(slices) > 1 else slices[0]


def decode_one_hot(vector: ColumnOrName, block: range) -> Column:
    """Return the index of the first 1 within `block`, or -1 if there is none."""
    return (array_position(select_elements(vector, block), 1.0) - 1).cast("int")


def array_sum(array: ColumnOrName) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)


def length(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def scaled_to_unit_length(vector: ColumnOrName) -> Column:
    """Normalize `vector` to unit L2 norm. The vector must be nonzero."""
    return evaluate_once(
        length(vector), lambda norm: transform(vector, lambda x: x / norm)
    )


def euclidean_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The distance between two vectors. Vectors of unequal width fail the job."""
    difference = zip_with(left, right, lambda a, b: a - b)
    mismatch_error = raise_error(
        lit("cannot measure a distance between vectors of unequal width")
    )
    return when(size(left) != size(right), mismatch_error).otherwise(length(difference))


def format_vector(vector: ColumnOrName) -> Column:
    """Format a vector as `v0,v1,...`, where every value round-trips to the same double."""
    return array_join(to_column(vector).cast("array<string>"), ",")


def format_cluster_line(cluster: ColumnOrName, vector: ColumnOrName) -> Column:
    """Format a cluster id and vector as `c,v0,v1,...` for plotting tools."""
    return concat_ws(",", cluster, format_vector(vector))


def format_record_assignment(line: ColumnOrName, cluster: ColumnOrName) -> Column:
    """Format a raw input line and its cluster id as `(line,c)`."""
    return concat(lit("("), line, lit(","), cluster, lit(")"))


def format_vector_assignment(vector: ColumnOrName, cluster: ColumnOrName) -> Column:
    """Format a vector and its cluster id as `([v0,v1,...],c)`."""
    bracketed = concat(lit("["), format_vector(vector), lit("]"))
    return format_record_assignment(bracketed, cluster)
