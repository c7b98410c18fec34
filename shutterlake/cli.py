"""Command-line interface: ``python -m shutterlake <job> --data-dir ...`` runs any job in :mod:`shutterlake.plans`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

import shutterlake
from shutterlake.plans import (
    analysis,
    extraction,
    ingestion,
    learning,
    maintenance,
    reporting,
    streams,
)
from shutterlake.session import build_session
from shutterlake.sources.table import publish

JOB_MODULES = (
    ingestion,
    extraction,
    maintenance,
    reporting,
    analysis,
    learning,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="shutterlake", description=shutterlake.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=int if parameter.annotation.startswith("int") else str,
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also write the job's result as a table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows of the result to print",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(shutterlake.__name__).setLevel(logging.INFO)

    result = job(build_session(), **options)
    if output_path:
        result = publish(result, output_path)
    if num_rows:
        result.show(num_rows, truncate=60)
