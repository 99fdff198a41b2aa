"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql.functions import col

from tunewright.curation.workbook import export_workbook
from tunewright.functions.json_docs import Edit
from tunewright.jobs import JOBS
from tunewright.plans.change_sets import apply_reviewed_changes
from tunewright.plans.playlist_migration import migrate_wave
from tunewright.session import build_session
from tunewright.sources.database import Database
from tunewright.sources.dumps import load_dump
from tunewright.sources.outputs import Output
from tunewright.sources.sheet_exports import load_sheet_exports
from tunewright.sources.snapshot import snapshot_database
from tunewright.streaming.launch import stream

CONNECTORS = (
    load_sheet_exports,
    load_dump,
    snapshot_database,
    apply_reviewed_changes,
    stream,
)
ON_DEMAND_JOBS = (export_workbook, migrate_wave)
COMMANDS = JOBS | {
    command.__name__: command for command in (*ON_DEMAND_JOBS, *CONNECTORS)
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run the selected command and optionally print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options["command"]
    spark = build_session(f"tunewright {name}")
    kwargs = _build_call_arguments(jobs[name], options)
    result_df = jobs[name](spark, **kwargs)
    if "out_dir" not in kwargs:
        result_df = Output(spark, options["out_dir"]).save(name, result_df)
    if options["show"]:
        result_df.show(options["show"], truncate=40)


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tunewright")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--out-dir", required=True, help="where the results are stored"
        )
        subparser.add_argument(
            "--show", type=int, default=0, metavar="ROWS", help="rows to print"
        )
        _add_options(subparser, job)
    return parser


def read_database(path: str) -> Database:
    """Load a database's ``url`` and connection properties from a JSON file.

    Using a file keeps passwords out of the process list.
    """
    properties = json.loads(Path(path).read_text())
    return Database(properties.pop("url"), properties)


def parse_edit(text: str) -> Edit:
    """Parse a JSON edit: ``remove:KEY``, ``ACTION:KEY=JSON_SCALAR`` or ``ACTION:KEY=@COLUMN``."""
    action, _, assignment = text.partition(":")
    key, _, value = assignment.partition("=")
    if action == "remove":
        return Edit(action, key)
    return Edit(
        action, key, col(value[1:]) if value.startswith("@") else json.loads(value)
    )


# Edits may reference columns, so they stay strings until a SparkSession is active.
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Database: read_database,
    Edit: str,
}


def _parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for name, param in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter, expanding rules dataclasses into one option per field."""
    for parameter in _parameters(target):
        if is_dataclass(parameter.default):
            _add_options(parser, parameter.annotation)
        elif parameter.name != "out_dir":
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    kwargs = {"required": True}
    if parameter.default is not parameter.empty:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Literal:
        return {**kwargs, "choices": get_args(param_type)}
    if get_origin(param_type) in (Sequence, tuple):
        param_type = get_args(param_type)[0]
        kwargs = {**kwargs, "nargs": "+"}
    return {**kwargs, "type": _ARGUMENT_PARSERS.get(param_type, param_type)}


def _build_call_arguments(target: Callable, options: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for parameter in _parameters(target):
        if is_dataclass(parameter.default):
            value = parameter.annotation(
                **_build_call_arguments(parameter.annotation, options)
            )
        elif parameter.name == "edits" and options["edits"]:
            value = [parse_edit(text) for text in options["edits"]]
        else:
            value = options[parameter.name]
        kwargs[parameter.name] = value
    return kwargs
