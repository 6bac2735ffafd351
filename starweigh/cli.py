"""Command-line interface: ``python -m starweigh JOB ARGUMENTS``, one subcommand per built-in job.

A job's parameters after ``spark`` become its arguments: positional if they are required, options
if they have a default. A dataclass default expands to one option per field.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType

from starweigh.plans import (
    effects,
    estimates,
    evaluation,
    exploration,
    genres,
    ingestion,
    learning,
    maintenance,
    recommendation,
    streams,
    study,
)
from starweigh.plans.output import publish
from starweigh.session import build_session
from starweigh.storage.versions import Version

_JOB_MODULES = (
    study,
    ingestion,
    exploration,
    genres,
    estimates,
    effects,
    evaluation,
    learning,
    recommendation,
    maintenance,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Map command names to the modules' public functions whose first parameter is ``spark``."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    available: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for the given subcommands, defaulting to all rating jobs."""
    parser = argparse.ArgumentParser(
        prog="starweigh", description="Run one job on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="also store the whole result there"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
                continue
            for option, default in _get_default_options(parameter).items():
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    type=str if default is None else type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def _get_default_options(parameter: inspect.Parameter) -> dict[str, object]:
    default = parameter.default
    return asdict(default) if is_dataclass(default) else {parameter.name: default}


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run one job and print the first rows of its result, or the path that it committed."""
    arguments = vars(build_parser(available).parse_args(argv))
    job, n_rows, save_path = (arguments.pop(name) for name in ("job", "show", "save"))
    for parameter in inspect.signature(job).parameters.values():
        if is_dataclass(parameter.default):
            overrides = {
                option: arguments.pop(option)
                for option in _get_default_options(parameter)
            }
            arguments[parameter.name] = replace(parameter.default, **overrides)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starweigh").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if isinstance(result, Version):
        print(result.path)
        return
    if save_path:
        result = publish(result, "result", save_path)
    result.show(n_rows, truncate=False)
