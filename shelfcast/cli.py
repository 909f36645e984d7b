"""Command-line interface for running jobs against a warehouse and queries over a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, Literal, get_args, get_origin, get_type_hints

from shelfcast import catalog, commands
from shelfcast.outcome import JobResult
from shelfcast.session import build_session
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.warehouse import Warehouse

_MAX_CELL_WIDTH = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job or query, and output its result and reports."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session()
    options = {
        option.name: getattr(args, option.name)
        for option in _get_option_parameters(args.run)
    }

    if args.command != "query":
        show(args.run(Warehouse(spark, args.warehouse), **options), args.rows)
        return
    result = args.run(spark, args.data, **options)
    if args.parquet:
        result.write.parquet(args.parquet)
    elif args.csv:
        write_csv(result, args.csv)
    else:
        show(JobResult(result), args.rows)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, and one per query nested under ``query``."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in catalog.get_public_functions(commands).items():
        command = _add_command(subparsers, name.replace("_", "-"), job)
        command.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )

    query_command = subparsers.add_parser(
        "query", help="Run one of the queries; see query --help."
    )
    query_subparsers = query_command.add_subparsers(required=True, metavar="QUERY")
    for name, query in catalog.queries().items():
        command = _add_command(query_subparsers, name, query)
        command.add_argument("--data", required=True, help="a delivery or a warehouse")
        output_group = command.add_mutually_exclusive_group()
        output_group.add_argument("--parquet", help="write all rows to this new folder")
        output_group.add_argument("--csv", help="write all rows to this new folder")
    return parser


def show(job_result: JobResult, rows: int) -> None:
    """Print the first rows of a job's result and reports, followed by its export paths."""
    for title, df in {"result": job_result.result, **job_result.reports}.items():
        print(title.capitalize())
        df.show(rows, truncate=_MAX_CELL_WIDTH)
    for name, folder in job_result.exports.items():
        print(f"Exported {name} to {folder}")


def _add_command(group: Any, name: str, run: Callable) -> argparse.ArgumentParser:
    summary = inspect.getdoc(run).splitlines()[0]
    command = group.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    command.set_defaults(run=run)
    command.add_argument(
        "--rows", type=int, default=20, help="rows to show of each table"
    )
    type_hints = get_type_hints(run)
    for option in _get_option_parameters(run):
        required = option.default is option.empty
        command.add_argument(
            f"--{option.name.replace('_', '-')}",
            required=required,
            default=None if required else option.default,
            help=None if required else "default: %(default)s",
            **_get_argparse_kwargs(type_hints[option.name]),
        )
    return command


def _get_option_parameters(run: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(run).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for an option with this type hint."""
    if get_origin(type_hint) is Literal:
        return {"choices": get_args(type_hint)}
    if get_origin(type_hint) is Sequence:
        return {"nargs": "*"}
    value_type = (get_args(type_hint) or (type_hint,))[0]
    if get_origin(value_type) is Mapping:
        return {"nargs": "+", "metavar": "NAME=NUMBER", "action": _IntMappingAction}
    if value_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if value_type is date else value_type}


class _IntMappingAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            mapping = {
                name: int(number)
                for name, number in (pair.split("=") for pair in values)
            }
        except ValueError:
            parser.error(f"{option_string} takes {self.metavar} pairs")
        setattr(namespace, self.dest, mapping)
