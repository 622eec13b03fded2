"""Command-line interface: ``python -m tillbook <job> --source <folder> ...``.

Every job is a function that takes a Spark session and a source directory. Its remaining parameters become
command-line options, so each job is declared and documented in one place.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tillbook import analytics, facts, finance, models, quality, reports, streaming
from tillbook.session import build_session
from tillbook.sources.sinks import write_table

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (reports, facts, quality, finance, analytics, models, streaming)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    cores = options.pop("cores")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    job = JOBS[job_name]
    result_dir = None if _writes_own_output(job) else options.pop("output_dir")
    spark = build_session(cores, dict(options.pop("conf")))
    result = job(spark, **options)
    if result_dir:
        result = write_table(result, f"{result_dir}/{job_name}")
    if rows_to_show:
        result.show(rows_to_show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Sales reporting and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--source", dest="source_dir", required=True, help="folder to read from"
        )
        command.add_argument(
            "--output",
            dest="output_dir",
            required=_writes_own_output(job),
            help="folder to write to",
        )
        command.add_argument(
            "--cores", type=int, help="run on this machine with that many threads"
        )
        command.add_argument(
            "--conf",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="a Spark setting",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source_dir", "output_dir"):
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argparse_options(parameter),
                )
    return parser


def _writes_own_output(job: Callable) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_argparse_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter.

    Date and datetime parameters are required unless they default to ``None``; any other default is only an example.
    """
    param_type, kwargs = parameter.annotation, {"default": parameter.default}
    if get_origin(param_type) is UnionType:
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    if get_origin(param_type) is Sequence:
        param_type, kwargs["nargs"] = get_args(param_type)[0], "+"
    if param_type in (date, datetime):
        metavar = "YYYY-MM-DD" if param_type is date else "YYYY-MM-DDTHH:MM"
        return kwargs | {
            "type": param_type.fromisoformat,
            "metavar": metavar,
            "required": parameter.default is not None,
        }
    if param_type is bool:
        return {"action": "store_true"}
    type_kwargs = (
        {"choices": get_args(param_type)}
        if get_origin(param_type) is Literal
        else {"type": param_type}
    )
    return kwargs | type_kwargs | {"help": "default: %(default)s"}
