"""Helpers for reading and writing small tables without Spark."""

import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sylvamix.sources.tables import SCHEMAS
from sylvamix.statements import with_dataset_ctes


class Database:
    """A DuckDB connection with a view for each input table in a directory."""

    def __init__(self, data_dir: str, tables: Iterable[str] = SCHEMAS):
        self._connection = duckdb.connect()
        for table_name in tables:
            self._connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )

    def table(self, sql: str) -> pa.Table:
        return pa.table(self._connection.sql(sql))

    def rows(self, dataset: str, sql: str) -> list[dict]:
        """Run `sql` against the CTEs of `dataset` and return the rows."""
        return self.table(with_dataset_ctes([dataset], sql)).to_pylist()


def read_input(data_dir: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def like(table: pa.Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of `table`."""
    return pa.Table.from_pylist(
        [dict(zip(table.column_names, row)) for row in rows], table.schema
    )


def override_input_path(
    data_dir: str, table_name: str, path: str | Path
) -> dict[str, str]:
    """Return the input paths in `data_dir`, with `table_name` pointing to `path` instead."""
    return {name: f"{data_dir}/{name}.parquet" for name in SCHEMAS} | {
        table_name: str(path)
    }


def override_input_rows(
    data_dir: str, table_name: str, rows: Iterable[Sequence], output_dir: Path
) -> dict[str, str]:
    """Write `rows` as a replacement for one input table and return the updated input paths."""
    path = output_dir / f"{table_name}.parquet"
    pq.write_table(like(read_input(data_dir, table_name), rows), path)
    return override_input_path(data_dir, table_name, path)


def read_report(output_dir: str, name: str):
    return json.loads(Path(output_dir, f"{name}.json").read_text())


def read_text_lines(directory: str | Path) -> list[str]:
    part_files = sorted(Path(directory).glob("part-*"))
    return [line for path in part_files for line in path.read_text().split("\n")[:-1]]


def reverse_and_split_input(
    data_dir: str, table_name: str, output_dir: Path
) -> dict[str, str]:
    """Copy one table in reverse row order across three files and return the updated input paths."""
    reversed_table = read_input(data_dir, table_name)[::-1]
    (output_dir / table_name).mkdir()
    for part in range(3):
        pq.write_table(
            reversed_table[part::3], output_dir / table_name / f"{part}.parquet"
        )
    return override_input_path(data_dir, table_name, output_dir / table_name)
