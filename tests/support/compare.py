"""Table equality assertions that ignore row order."""

from collections.abc import Iterable

import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table | Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, with relative or absolute float `tolerance`."""
    actual = actual_df.toArrow()
    if not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            assert_allclose(
                actual[name], expected[name], tolerance, tolerance, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
