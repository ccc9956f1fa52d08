"""Output directory for a job's tables, text files and reports."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sylvamix.runtime import materialize, get_checkpoint_dir
from sylvamix.sources.files import FileSystemClient
from sylvamix.sources.journal import Journal
from sylvamix.sources.store import Store, Table

log = logging.getLogger(__name__)


class Output:
    """A job's output directory, defaulting to a new one under the checkpoint directory.

    Writing to an existing name fails, so earlier results are never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.job = job
        self.folder = str(
            folder or f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        ).rstrip("/")
        log.info("%s writes to %s", job, self.folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Output":
        """Return a new output under the checkpoint directory, for intermediate tables."""
        return cls(spark, None, "scratch")

    def path(self, name: str) -> str:
        """Return the path of `name` within the output directory."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Output":
        """Return an output subdirectory, for jobs that write the same kind of result repeatedly."""
        return Output(self.spark, self.path(name), self.job)

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a Parquet table and return the rows read back from it."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(df.columns) if partition_by else stored_df

    def text(self, name: str, df: DataFrame, line_col: str) -> DataFrame:
        """Write `line_col` as a directory of text files and return the materialized `df`."""
        df = materialize(df)
        df.select(line_col).write.text(self.path(name))
        return df

    def report(self, name: str, metrics: object) -> None:
        """Log a small set of metrics and save them as `<name>.json`."""
        metrics_json = json.dumps(metrics)
        log.info("%s %s: %s", self.job, name, metrics_json)
        FileSystemClient(self.spark).publish_text(
            self.path(f"{name}.json"), metrics_json + "\n"
        )

    def journal(self, name: str, **settings: object) -> Journal:
        """Open the progress journal `name`. Resuming a run requires the same `settings`."""
        self._pin(settings)
        return Journal(self.spark, self.path(name))

    def store(self, tables: Mapping[str, Table], **settings: object) -> Store:
        """Open a store of `tables` in this directory. Resuming requires the same `settings`."""
        self._pin(settings)
        return Store(self.spark, self.folder, tables)

    def _pin(self, settings: Mapping[str, object]) -> None:
        fs = FileSystemClient(self.spark)
        path = self.path("settings.json")
        current_settings = json.dumps({"job": self.job, **settings}, default=str)
        if not fs.exists(path):
            fs.publish_text(path, current_settings)
        elif (saved_settings := fs.read_text(path)) != current_settings:
            raise ValueError(
                f"{self.folder} holds a run with {saved_settings}, not {current_settings}"
            )
