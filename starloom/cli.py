"""Command-line interface. Options are generated from job and query function signatures."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.commands import COMMANDS
from starloom.functions.geo import GRIDS, Grid
from starloom.quality.checks import QualityError
from starloom.registry import QUERIES
from starloom.session import build_session
from starloom.tables.warehouse import MissingTableError, Warehouse
from starloom.workspace import tidy_scratch

MAX_DISPLAY_ROWS = 50


def _get_grid(name: str) -> Grid:
    if name not in GRIDS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(GRIDS)}")
    return GRIDS[name]


# Parameters whose type is not listed here get no CLI option and keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Grid: {"type": _get_grid, "metavar": "|".join(GRIDS)},
    Sequence[str]: {"nargs": "+"},
    Collection[str]: {"nargs": "+"},
}


def build_parser(
    program: str = "starloom",
    description: str = "Dimensional ETL on Spark.",
    jobs: Mapping[str, Callable] = COMMANDS,
    queries: Mapping[str, Callable] = QUERIES,
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job, and a subcommand per query under ``query``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in jobs.items():
        _add_command(subparsers, name, job)

    query_help = "Run a query on a data folder."
    query_subparsers = subparsers.add_parser("query", help=query_help).add_subparsers(
        metavar="NAME", required=True
    )
    for name, query in queries.items():
        _add_command(query_subparsers, name, query)
    return parser


@tidy_scratch()
def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a command, exiting with a non-zero status on any failure."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)

    function = options.pop("function")
    output_path = options.pop("save", None)
    spark_or_warehouse = build_session()
    if "warehouse" in options:
        spark_or_warehouse = Warehouse(
            spark_or_warehouse, options.pop("warehouse"), options.pop("namespace")
        )
    try:
        result = function(spark_or_warehouse, **options)
    except (QualityError, MissingTableError, FileExistsError) as error:
        sys.exit(f"starloom: {error}")
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, list):
        sys.stdout.writelines(f"{item}\n" for item in result)


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    first_parameter, *parameters = signature.parameters.values()
    if first_parameter.annotation is Warehouse:
        parser.add_argument(
            "--warehouse", required=True, help="the folder of the tables"
        )
        parser.add_argument(
            "--namespace", help="where to register the tables in Spark's catalog"
        )
    for parameter in parameters:
        if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {parameter.default}".replace("%", "%%")
                ),
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", help="write all rows to a new Parquet folder, and show none"
        )
