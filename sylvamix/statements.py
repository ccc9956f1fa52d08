"""Brute-force DuckDB reference queries for validating the jobs that produce exact results.

Each job's query is in the `sql` directory next to its module. An optional header line lists the
datasets whose common table expressions (CTEs), defined in `datasets/sql`, the query depends on.
"""

import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

DATASET_FOLDER = Path(__file__).parent / "datasets" / "sql"
HEADER = "-- datasets:"


def equivalent_sql(job: Callable) -> str | None:
    """Return the reference query for `job` with default arguments, or None if it has none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    if not statement.startswith(HEADER):
        return statement
    header, body = statement.split("\n", 1)
    return with_dataset_ctes(header.removeprefix(HEADER).split(), body)


def with_dataset_ctes(dataset_names: Sequence[str], query: str) -> str:
    """Prepend the CTEs of the given datasets to `query`."""
    ctes = (
        (DATASET_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
        for name in dataset_names
    )
    return f"WITH RECURSIVE\n{','.join(ctes)}SELECT * FROM (\n{query})"
