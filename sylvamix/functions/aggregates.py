"""Statistical moments that are exact when all values in a group are equal.

Spark's incremental updates can yield a standard deviation of 1e-17 for a constant, and dividing by
that turns a constant feature into noise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, var_pop, when

from sylvamix.functions.columns import ColumnOrName


def mean(value: ColumnOrName) -> Column:
    """Return the mean of the group, or null if it has no values."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def variance(value: ColumnOrName) -> Column:
    """Return the population variance of the group, or null if it has no values."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def population_stddev(value: ColumnOrName) -> Column:
    """Return the population standard deviation of the group, or null if it has no values."""
    return sqrt(variance(value))
