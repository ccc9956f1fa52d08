"""Progress journal that lets a long-running job resume after an interruption."""

import json

from pyspark.sql import DataFrame, SparkSession

from sylvamix.sources.files import FileSystemClient


class Journal:
    """A single-writer, append-only log of small JSON files, numbered consecutively from 1.

    Entries are written atomically, so the latest one always holds a consistent state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystemClient(spark)
        self._length = self._count_entries()

    def last(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        if self._length == 0:
            return None
        return json.loads(self._files.read_text(self._entry_path(self._length)))

    def append(self, entry: dict) -> None:
        """Append `entry` to the journal."""
        self._files.publish_text(
            self._entry_path(self._length + 1), json.dumps(entry) + "\n"
        )
        self._length += 1

    def read(self, schema: str) -> DataFrame:
        """Read the journal as a DataFrame with one row per entry."""
        if self._length == 0:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.json(self._folder, schema, mode="FAILFAST")

    def _entry_path(self, entry_no: int) -> str:
        return f"{self._folder}/{entry_no:010d}.json"

    def _count_entries(self) -> int:
        """Count entries by binary search, since a long-running stream writes too many to list."""
        low, high = 0, 1
        while self._files.exists(self._entry_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._entry_path(mid)):
                low = mid
            else:
                high = mid
        return low
