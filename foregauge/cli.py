"""CLI that exposes each job and report as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from foregauge.plans import (
    accuracy,
    audits,
    city_scores,
    collection,
    decoding,
    explore,
    loads,
    models,
    readings,
    scores,
    streams,
    upkeep,
    versions,
)
from foregauge.session import build_session

PLAN_MODULES = [
    collection,
    decoding,
    readings,
    loads,
    streams,
    upkeep,
    accuracy,
    scores,
    city_scores,
    versions,
    models,
    explore,
    audits,
]


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "foregauge", description="Collect and verify forecasts."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "data_dir", help="folder with a store or with <table>.parquet exports"
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            command.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argparse_options(parameter)
            )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and either save its full result or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    command, output_dir, file_format, num_rows = map(
        options.pop, ["command", "save", "format", "show"]
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foregauge").setLevel(logging.INFO)

    result = discover_commands()[command](spark or build_session(), **options)
    if output_dir:
        result.write.save(output_dir, format=file_format, header=True)
    elif num_rows:
        result.show(num_rows, truncate=False)


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Infer argparse settings from a parameter's annotation and default."""
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}

    param_type = _base_type(parameter.annotation)
    if param_type is bool:
        return {**options, "action": "store_true"}
    if param_type is Mapping:
        return {**options, "type": json.loads, "metavar": "JSON"}
    if param_type is Sequence:
        return {**options, "nargs": "+"}
    return {**options, "type": param_type if param_type in (int, float) else str}


def _base_type(annotation: object) -> object:
    """Return the annotated type, or a union's first member, without its type arguments."""
    if typing.get_origin(annotation) in (types.UnionType, typing.Union):
        annotation = typing.get_args(annotation)[0]
    return typing.get_origin(annotation) or annotation
