"""Incrementally updated Parquet tables with exactly-once batch commits.

Each batch writes only its changes to new directories, then commits them in one journal entry.
Readers never see uncommitted data, so an interruption cannot lose or partially apply a batch.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sylvamix.runtime import create_small_dataframe
from sylvamix.sources.journal import Journal

PARTS_PER_COMPACTION = 8


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. `merge` reduces rows from multiple batches to one per key.

    `merge` must be associative, like sum or max, so that the grouping of batches does not affect
    the result. Without it the table is append-only. If `partition_by` is set, the table is
    partitioned by that column and each partition is sorted by the table's first column, which
    enables partition pruning and data skipping.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None


class Store:
    """Tables in one directory that are committed atomically. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, tables: Mapping[str, Table]):
        self.folder = folder
        self._spark = spark
        self._tables = tables
        self._journal = Journal(spark, f"{folder}/commits")
        self._state = self._journal.last() or {
            "applied": {},
            "parts": dict.fromkeys(tables, []),
        }
        self._added: list[tuple[str, dict]] = []

    def read(
        self, name: str, keep: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit. `keep` optionally filters keys before merging."""
        return self._merged(name, self._state["parts"][name], keep)

    def layers(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the base (the oldest part, usually most of the table) and the unmerged deltas."""
        parts = self._state["parts"][name]
        return self._scan(name, parts[:1]), self._scan(name, parts[1:])

    def partition_column(self, name: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        return self._tables[name].partition_by

    def is_empty(self, name: str) -> bool:
        """Return True if no committed batch has written to the table."""
        return not self._state["parts"][name]

    def apply(
        self, source: str, version: int | str, update_fn: Callable[[], object]
    ) -> None:
        """Run `update_fn` and commit its writes, unless `source` is already at `version`."""
        if self._state["applied"].get(source) == version:
            return
        self._added = []
        update_fn()
        parts = {
            name: self._compact(
                name,
                committed + [part for target, part in self._added if target == name],
            )
            for name, committed in self._state["parts"].items()
        }
        state = {"applied": {**self._state["applied"], source: version}, "parts": parts}
        self._journal.append(state)
        self._state = state

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage `rows` for a table and return them as read back. Must be called within `apply`."""
        part = self._write(name, rows, level=0)
        self._added.append((name, part))
        return self._merged(name, [part])

    def _compact(self, name: str, parts: list[dict]) -> list[dict]:
        """Compact parts of the same level, so each row is rewritten only O(log batches) times."""
        while len(parts) >= PARTS_PER_COMPACTION:
            older_parts = parts[:-PARTS_PER_COMPACTION]
            recent_parts = parts[-PARTS_PER_COMPACTION:]
            level = recent_parts[0]["level"]
            if level != recent_parts[-1]["level"]:
                break
            parts = [
                *older_parts,
                self._write(name, self._scan(name, recent_parts), level + 1),
            ]
        return parts

    def _write(self, name: str, rows: DataFrame, level: int) -> dict:
        table = self._tables[name]
        path = f"{name}/{uuid.uuid4().hex}"
        schema = StructType.fromDDL(table.schema)
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )
        merged_df = table.merge(typed_df) if table.merge else typed_df
        partition_col = table.partition_by
        if partition_col:
            merged_df = merged_df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, schema.names[0]
            )
        merged_df.write.parquet(f"{self.folder}/{path}", partitionBy=partition_col)
        return {"path": path, "level": level}

    def _scan(self, name: str, parts: list[dict]) -> DataFrame:
        schema = self._tables[name].schema
        if not parts:
            return create_small_dataframe(self._spark, [], schema)
        paths = [f"{self.folder}/{part['path']}" for part in parts]
        reader = self._spark.read.schema(schema)
        if self._tables[name].partition_by:
            return reduce(DataFrame.union, map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _merged(
        self, name: str, parts: list[dict], keep: Callable | None = None
    ) -> DataFrame:
        df = self._scan(name, parts)
        merge = self._tables[name].merge
        df = keep(df) if keep else df
        return merge(df) if merge and len(parts) > 1 else df
