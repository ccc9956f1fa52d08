"""General-purpose column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    inline,
    lit,
    rint,
    shiftrightunsigned,
    transform,
    try_divide,
    xxhash64,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def bigint(value: int) -> Column:
    """Return `value` as a `bigint` literal, regardless of its magnitude."""
    return lit(value).cast("bigint")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_sort_key(value: ColumnOrName, decimals: int) -> Column:
    """Return a sort key accurate to `decimals` places, so floating-point noise does not break ties."""
    return rint(to_column(value) * 10.0**decimals)


def unpack_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Predicate pushdown copies a projected expression into the filter, which would repeat a parse or
    a model call for every predicate. A generator's output is not copied.
    """
    return inline(array(struct))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    # Plain indexing would recompute the data type of the whole expression for every row.
    return element_at(transform(array(value), lambda x: func(x)), 1)


def deterministic_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `seed` and `keys`.

    Unlike `rand`, it is stable across task retries, repartitioning and changes in row order.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
