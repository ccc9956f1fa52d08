"""Skew-resistant equi-joins that stay balanced when a single join key dominates the rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from sylvamix.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    shuffle_partitions,
)

BROADCAST_BYTES = 48 * 2**20
MAX_HOT_KEYS = 200_000
MAX_HOT_ROW_BYTES = BROADCAST_BYTES // MAX_HOT_KEYS
ROWS_PER_TILE = 500_000

# Floating-point sums and collections can differ across task retries, so the salt excludes them.
UNSTABLE_TYPES = (FloatType, DoubleType, ArrayType, MapType)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with size statistics, for joining to rows with skewed keys."""

    table: DataFrame
    key: str
    n_rows: int
    n_bytes: int
    frequency: str | None = None

    @classmethod
    def of(cls, table: DataFrame, key: str, frequency: str | None = None) -> "Lookup":
        """Materialize `table` and record its row count and estimated size.

        If the table has one row per key, `frequency` may name a column of key frequencies.
        """
        materialized, stats = materialize_with_metrics(
            table, rows=count("*"), bytes=zeroifnull(F.sum(_estimate_row_bytes(table)))
        )
        return cls(materialized, key, stats["rows"], stats["bytes"], frequency)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join `rows` to the table, broadcasting the table if it is small enough."""
        if self.n_bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self.table), self.key, how)
        if self.frequency:
            return self._attach_by_frequency(rows, how)
        return salted_join(rows, self.table, self.key, how)

    def _attach_by_frequency(self, rows: DataFrame, how: str) -> DataFrame:
        """Broadcast join the hot keys, and shuffle only the remaining rows."""
        hot_entries = materialize(
            self.table.filter(_estimate_row_bytes(self.table) <= MAX_HOT_ROW_BYTES)
            .orderBy(desc(self.frequency))
            .limit(MAX_HOT_KEYS)
        )
        remaining_rows = rows.join(broadcast(hot_entries), self.key, "left_anti")
        return rows.join(broadcast(hot_entries), self.key).unionByName(
            remaining_rows.join(self.table.hint("merge"), self.key, how)
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_tile: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each hot key to spread it across several tasks."""
    left, right = tile(left, right, key, rows_per_tile or ROWS_PER_TILE)
    return left.join(right.hint("merge"), [key, "tile"], how).drop("tile")


def tile(
    left: DataFrame, right: DataFrame, key: str, rows_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column `tile` to both sides, so each pair matching on `key` shares exactly one.

    On each side, the rows of a hot key are split into buckets of about `rows_per_tile` rows. A tile
    pairs one left bucket with one right bucket. Other keys have a single tile. Only the hashes of
    the hottest keys are broadcast. Both sides are read twice.
    """

    def bucket_count(on_side: Column) -> Column:
        return greatest(ceil(count_if(on_side) / rows_per_tile), lit(1))

    def hash_keys(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(xxhash64(key).alias("_hash"), lit(is_left).alias("is_left"))

    hot_keys, n_hot_keys = materialize_with_count(
        hash_keys(left, True)
        .union(hash_keys(right, False))
        .groupBy("_hash")
        .agg(
            bucket_count(col("is_left")).alias("_left"),
            bucket_count(~col("is_left")).alias("_right"),
        )
        .filter(col("_left") * col("_right") > 1)
        .orderBy(desc(col("_left") * col("_right")))
        .limit(MAX_HOT_KEYS)
    )
    if n_hot_keys == 0:
        return left.withColumn("tile", lit(0)), right.withColumn("tile", lit(0))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        stable_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, UNSTABLE_TYPES)
        ]
        return (
            df.withColumn("_hash", xxhash64(key))
            .join(broadcast(hot_keys), "_hash", "left")
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(*stable_cols), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .select(*df.columns, (shiftleft("_left", 32) + col("_right")).alias("tile"))
            .repartition(shuffle_partitions(df), key, "tile")
        )

    return add_salt(left, "_left", "_right"), add_salt(right, "_right", "_left")


def _estimate_row_bytes(df: DataFrame) -> Column:
    return (
        sum(
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in df.schema
        )
        + 8
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of `value` in a Spark row."""
    if isinstance(kind, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        data_bytes = array_size(value) * 8
    elif isinstance(kind, ArrayType):
        data_bytes = aggregate(
            value,
            lit(0),
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
        data_bytes = key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(kind.valueType)
        )
    elif isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    else:
        return lit(8)
    return coalesce(data_bytes, lit(0)) + 8
