"""Run a job. Write its result as Parquet if requested, otherwise show the first rows."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from foresift.jobs import Jobs, get_all_jobs
from foresift.session import build_session
from foresift.sources.inputs import Inputs


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_kwargs(next(arg for arg in type_args if arg is not NoneType))
    if origin is Sequence:
        return {"nargs": "+", **_argparse_kwargs(type_args[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    parsers = {date: date.fromisoformat, Mapping: json.loads}
    return {"type": parsers.get(origin or annotation, annotation)}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("--result", metavar="PATH", help="new folder for the result")
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "source":
            input_group = parser.add_argument_group(
                "inputs", "Raw files take the place of tables."
            )
            for field in dataclasses.fields(Inputs):
                type_kwargs = (
                    _argparse_kwargs(bool)
                    if field.type is bool
                    else {"metavar": "PATH"}
                )
                field_kwargs = {
                    "default": field.default,
                    "help": field.metadata["help"],
                }
                input_group.add_argument(
                    _to_flag(field.name), **type_kwargs, **field_kwargs
                )
        elif name == "output":
            parser.add_argument(
                "--output", required=True, help="folder for what the job delivers"
            )
        elif name == "rounds":
            parser.add_argument(
                "--rounds", type=int, help="default: the model's full number"
            )
        elif name != "spark":
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            )
            parser.add_argument(
                _to_flag(name), **kwargs, **_argparse_kwargs(parameter.annotation)
            )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="foresift", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named on the command line. ``jobs`` defaults to all batch and streaming jobs."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options["job"]]
    spark = build_session(f"foresift {options['job']}")
    source = Inputs(
        **{field.name: options.get(field.name) for field in dataclasses.fields(Inputs)}
    )
    job_args = options | {"spark": spark, "source": source}
    result = job(**{name: job_args[name] for name in inspect.signature(job).parameters})
    if options["result"]:
        result.write.parquet(options["result"])
    else:
        result.show()
