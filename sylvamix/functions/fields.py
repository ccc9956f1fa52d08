"""Expressions for parsing headerless comma-separated lines."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    lit,
    octet_length,
    replace,
    rint,
    rtrim,
    split,
    when,
)

from sylvamix.functions.columns import ColumnOrName, to_column

# Restricted to these characters, Spark's cast accepts exactly the plain decimals. This excludes the
# other formats it supports: NaN, Infinity, hexadecimal and the `d` and `f` suffixes.
DECIMAL_CHARACTERS = r"\A[0123456789+\-.eE ]*\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line of unquoted fields, dropping trailing empty ones. Null gives an empty array."""
    trimmed = _strip_trailing_commas(to_column(line))
    return when(trimmed != "", split(trimmed, ",")).otherwise(
        array().cast("array<string>")
    )


def count_fields(line: ColumnOrName) -> Column:
    """Count the fields that `split_fields` would return, without splitting the line."""
    trimmed = _strip_trailing_commas(to_column(line))
    n_commas = octet_length(trimmed) - octet_length(replace(trimmed, lit(",")))
    return when(trimmed != "", n_commas + 1).otherwise(0)


def to_numbers(fields: ColumnOrName) -> Column:
    """Cast `fields` to doubles, or null unless all are finite decimals (space padding allowed)."""
    numbers = to_column(fields).try_cast("array<double>")
    # array_contains is null rather than false when a field failed its cast.
    all_finite = ~(
        array_contains(numbers, math.inf) | array_contains(numbers, -math.inf)
    )
    return when(all_finite & array_join(fields, "").rlike(DECIMAL_CHARACTERS), numbers)


def is_integer_in_range(value: Column, lower: int, upper: int) -> Column:
    """Check whether `value` is an integer between `lower` and `upper`, inclusive."""
    return value.between(lower, upper) & (value == rint(value))


def _strip_trailing_commas(line: Column) -> Column:
    return when(line.endswith(","), rtrim(line, lit(","))).otherwise(line)
