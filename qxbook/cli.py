"""Run a job from the command line: ``python -m qxbook JOB --data FOLDER``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date

from qxbook.jobs import discover_jobs
from qxbook.session import build_session

_RESERVED_ARGUMENTS = ("spark", "data_dir", "store_dir")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job, then print its first rows or write the full result as Parquet."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    limit = options.pop("rows")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("qxbook").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        # Unlike DataFrame.show, this prints amounts in the millions without scientific notation.
        print(
            result.limit(limit)
            .toPandas()
            .to_string(index=False, float_format="{:.14g}".format)
        )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="qxbook", description="Life-insurance jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(job=job)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="data folder or store"
        )
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        parameters = inspect.signature(job).parameters
        if "store_dir" in parameters:
            command.add_argument(
                "--store", dest="store_dir", required=True, help="store to change"
            )
        for parameter in parameters.values():
            if parameter.name not in _RESERVED_ARGUMENTS:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_get_argument_parser(parameter.default),
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def _get_argument_parser(default: object) -> Callable[[str], object]:
    """Return a function that parses an option according to the type of its default.

    Dates are parsed as ISO text, dataclasses as a dict of field overrides, and numbers as Python
    literals. The text is returned unchanged if the default is a string or ``None``.
    """

    def value(text: str) -> object:
        if default is None or isinstance(default, str):
            return text
        if isinstance(default, date):
            return date.fromisoformat(text)
        try:
            literal = ast.literal_eval(text)
        except SyntaxError as error:
            raise ValueError(text) from error
        return replace(default, **literal) if is_dataclass(default) else literal

    return value
