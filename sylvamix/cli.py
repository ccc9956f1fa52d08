"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Collection, Sequence

from sylvamix.catalog import Job, all_jobs
from sylvamix.session import build_session
from sylvamix.sources.tables import SCHEMAS, InputPaths, table_path


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Job] | None = None,
    tables: Collection[str] = tuple(SCHEMAS),
) -> None:
    """Run the job named in `argv` on inputs from `tables`, and print or save the result."""
    jobs = jobs or all_jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    if not args.data and not args.input:
        parser.error("give the inputs with --data or --input")
    if unknown_tables := dict(args.input).keys() - set(tables):
        parser.error(
            f"unknown input {min(unknown_tables)}; choose from {', '.join(tables)}"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = jobs[args.job]
    spark = build_session(args.job, dict(args.conf))
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _optional_parameters(job)
    }
    result = job(
        spark, _resolve_inputs(args.data, tables, dict(args.input)), **job_kwargs
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.show, truncate=100)


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with help text from the job docstrings and defaults from their signatures."""
    common_parser = argparse.ArgumentParser(add_help=False)
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    common_parser.add_argument(
        "--data", metavar="FOLDER", help="a folder of <table>.parquet inputs"
    )
    common_parser.add_argument(
        "--input",
        metavar="TABLE=PATH",
        help="one input, Parquet or raw",
        **key_value_kwargs,
    )
    common_parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )
    common_parser.add_argument(
        "--result", metavar="PATH", help="write the result here, as Parquet"
    )
    common_parser.add_argument(
        "--show", metavar="N", type=int, default=50, help="or print N rows of it"
    )

    parser = argparse.ArgumentParser(prog="sylvamix")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _optional_parameters(job):
            flag = "--" + parameter.name.replace("_", "-")
            kwargs = {
                "default": parameter.default,
                **_argument_kwargs(parameter.annotation),
            }
            subparser.add_argument(flag, help="default: %(default)s", **kwargs)
    return parser


def _optional_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    ]


def _argument_kwargs(annotation: object) -> dict:
    """Return the `add_argument` kwargs for type `bool`, `X`, `X | None` or `tuple[X, ...]`."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type, *_ = typing.get_args(annotation) or [annotation]
    return {
        "type": value_type,
        "nargs": "+" if typing.get_origin(annotation) is tuple else None,
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _resolve_inputs(
    data_dir: str | None, tables: Collection[str], paths: dict[str, str]
) -> InputPaths:
    return (
        {table: table_path(data_dir, table) for table in tables} if data_dir else {}
    ) | paths
