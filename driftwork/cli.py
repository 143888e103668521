"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from driftwork.plans import (
    audits,
    bands,
    forecasts,
    loads,
    metrics,
    migration,
    requests,
    tracks,
    training,
)
from driftwork.session import build_session
from driftwork.streaming import loans as loan_streams
from driftwork.streaming import metrics as metric_streams
from driftwork.streaming import sequences as sequence_streams

BATCH_MODULES = (
    migration,
    forecasts,
    audits,
    loads,
    metrics,
    requests,
    training,
    bands,
    tracks,
)
STREAM_MODULES = (loan_streams, metric_streams, sequence_streams)
JOB_MODULES = BATCH_MODULES + STREAM_MODULES


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public DataFrame-returning functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def _unwrap_optional(annotation: typing.Any) -> typing.Any:
    """Return `X` for `X | None`, and non-union annotations unchanged."""
    if isinstance(annotation, UnionType):
        return next(arg for arg in typing.get_args(annotation) if arg is not NoneType)
    return annotation


def _get_converter(annotation: typing.Any) -> Callable[[str], typing.Any]:
    """Return an argparse converter. Dates use ISO format; dataclass fields are comma-separated."""
    arg_type = _unwrap_optional(annotation)
    if not dataclasses.is_dataclass(arg_type):
        return date.fromisoformat if arg_type is date else arg_type

    def parse_dataclass(text: str) -> typing.Any:
        pairs = zip(dataclasses.fields(arg_type), text.split(","), strict=False)
        try:
            return arg_type(
                **{
                    field.name: _get_converter(field.type)(raw)
                    for field, raw in pairs
                    if raw
                }
            )
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_dataclass


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = _unwrap_optional(parameter.annotation)
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if typing.get_origin(arg_type) is Sequence:
        (arg_type,) = typing.get_args(arg_type)
        kwargs["nargs"] = "+"
    if dataclasses.is_dataclass(arg_type):
        kwargs["metavar"] = ",".join(
            field.name.upper() for field in dataclasses.fields(arg_type)
        )
    if parameter.name == "store":
        kwargs |= {
            "required": True,
            "help": "the folder in which the job keeps its tables",
        }
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = _get_converter(arg_type)
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="driftwork", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.add_argument(
            "tables", help="the folder of the input tables, or catalog:<database>"
        )
        command.add_argument(
            "--output", help="a new folder for the result; default: show it"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("output")
    result_df = discover_jobs(modules)[name](
        build_session(f"driftwork {name}"), **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
