"""Command-line interface for the corpus jobs: `python -m sylvamix.llm --help`."""

from collections.abc import Sequence

from sylvamix import cli
from sylvamix.catalog import jobs_in
from sylvamix.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job named in `argv`."""
    cli.main(argv, jobs_in(jobs), ["documents", "labels", "embeddings"])


if __name__ == "__main__":
    main()
