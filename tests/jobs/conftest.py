import pytest

from tests.support.tables import override_input_rows


@pytest.fixture
def inputs(data, tmp_path):
    """Return a factory that writes rows, keyed by table name, and returns the job input paths."""

    def write_inputs(**tables):
        return {
            name: override_input_rows(data, name, rows, tmp_path)[name]
            for name, rows in tables.items()
        }

    return write_inputs
