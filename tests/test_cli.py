import pyarrow.parquet as pq
import pytest

from sylvamix import cli
from sylvamix.catalog import all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def test_job_reads_raw_file_and_writes_result(tmp_path, out):
    input_path = tmp_path / "readings.csv"
    input_path.write_text("120,50,0\n122,51,0\n8,9,5\n")

    cli.main(
        [
            "reading_status_moments",
            "--input",
            f"reading_lines={input_path}",
            "--result",
            out,
        ]
    )

    assert pq.read_table(out).sort_by("status_group")["mean"].to_pylist() == [121, 8]


def test_job_prints_result(data, capsys):
    cli.main(["line_width_audit", "--data", data, "--tables", "cover_lines"])

    assert "|cover_lines|" in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [[], ["--input", "plots=x"], ["--input", "x"]])
def test_missing_or_unknown_inputs_are_usage_errors(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["cover_load", *arguments])
