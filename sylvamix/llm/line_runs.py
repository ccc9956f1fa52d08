"""Store the line hashes seen so far in a corpus as LSM-style levels of sorted runs.

A run is a Parquet table of `hash` and `owner`, the first document containing the line. All runs
use the same bucketing and sort order, so a batch can be merge-joined without shuffling any run.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sylvamix.llm.frames import unused_name
from sylvamix.sources.output import Output

RUN_SCHEMA = "hash binary, owner bigint"


class LineRunStore:
    """Single-writer store of sorted runs in `folder`, or in a new subfolder of the shared folder.

    Once a level holds `runs_per_level` runs, they are compacted into one run on the next level, so
    both the run count and write amplification grow logarithmically with the number of batches.
    `n_buckets` defaults to `spark.sql.shuffle.partitions` and is fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        n_buckets: int | None = None,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError(
                f"a level must hold at least two runs, not {runs_per_level}"
            )
        self._spark = spark
        self._runs_per_level = runs_per_level
        self._out = Output(spark, folder, "line_runs")
        self._journal = self._out.journal("levels")
        state = self._journal.last() or {
            "n_buckets": n_buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [[]],
        }
        self._n_buckets: int = state["n_buckets"]
        self.levels: list[list[str]] = state["levels"]

    def add(self, lines: DataFrame) -> DataFrame:
        """Store the `unseen` lines of a batch as a new run, and return that run."""
        self._compact()
        run = self._write(self.unseen(lines))
        self._commit([[*self.levels[0], run], *self.levels[1:]])
        return self._read(run)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each `hash` with its smallest `owner`, excluding those stored with another owner.

        Replaying a batch therefore returns the same result.
        """
        new_lines = lines.groupBy("hash").agg(F.min("owner").alias("owner"))
        if self._n_buckets != int(self._spark.conf.get("spark.sql.shuffle.partitions")):
            new_lines = new_lines.repartition(self._n_buckets, "hash")
        has_other_owner = (col("hash") == col("known")) & (col("owner") != col("first"))
        for level in reversed(self.levels):
            for run in level:
                stored_lines = self._read(run).toDF("known", "first")
                new_lines = new_lines.join(
                    stored_lines.hint("merge"), has_other_owner, "left_anti"
                )
        return new_lines

    def _compact(self) -> None:
        depth = 0
        while len(self.levels[depth]) >= self._runs_per_level:
            paths = map(self._out.path, self.levels[depth])
            df = self._spark.read.schema(RUN_SCHEMA).parquet(*paths)
            merged = df.repartition(self._n_buckets, "hash").distinct()
            next_level, *higher_levels = self.levels[depth + 1 :] or [[]]
            self._commit(
                [
                    *self.levels[:depth],
                    [],
                    [*next_level, self._write(merged)],
                    *higher_levels,
                ]
            )
            depth += 1

    def _commit(self, levels: list[list[str]]) -> None:
        self._journal.append({"n_buckets": self._n_buckets, "levels": levels})
        self.levels = levels

    # Spark only tracks bucketing in its catalog, so each run is briefly registered as a table.
    # Dropping an external table does not delete its files.

    def _write(self, df: DataFrame) -> str:
        run = f"runs/{uuid.uuid4().hex}"
        table = unused_name("line_run")
        writer = df.repartition(self._n_buckets, "hash").write.format("parquet")
        writer.bucketBy(self._n_buckets, "hash").sortBy("hash").saveAsTable(
            table, path=self._out.path(run)
        )
        self._spark.sql(f"DROP TABLE {table}")
        return run

    def _read(self, run: str) -> DataFrame:
        table = unused_name("line_run")
        self._spark.sql(
            f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._n_buckets} BUCKETS "
            "LOCATION {path}",
            path=self._out.path(run),
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")
