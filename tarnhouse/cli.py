"""The CLI. Each job and warehouse command is a subcommand with options derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tarnhouse.errors import DataQualityError, MissingVersionError
from tarnhouse.plans.catalog import Job, discover_jobs, get_job_summary
from tarnhouse.plans.commands import WAREHOUSE_COMMANDS
from tarnhouse.plans.job_list import RunFailedError
from tarnhouse.session import build_session
from tarnhouse.sources.files import get_file_format

logger = logging.getLogger("tarnhouse")

COMMON_PARAMETERS = {
    "input_dir": "the folder with the raw tables",
    "output_dir": "the warehouse to start or continue; default: a new one below spark.checkpoint.dir",
    "warehouse_dir": "the folder that jobs were given as --output-dir",
    "run_date": "the day to take as today; default: %(default)s",
}


class _Pairs(argparse.Action):
    """Collects ``NAME=VALUE`` arguments into a mapping."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        existing = getattr(namespace, self.dest)
        pairs = dict(value.split("=", 1) for value in values)
        setattr(
            namespace,
            self.dest,
            pairs if existing is self.default else existing | pairs,
        )


def _get_argument_options(hint: Any) -> dict[str, Any] | None:
    """Return the argparse options for a type hint, or None for DataFrames, which can only be passed from Python."""
    if isinstance(hint, types.UnionType):
        hint = typing.get_args(hint)[0]
    base_type = typing.get_origin(hint) or hint
    options_by_type = {
        DataFrame: None,
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Sequence: {"nargs": "+"},
        Mapping: {"nargs": "+", "action": _Pairs, "metavar": "NAME=VALUE"},
    }
    return options_by_type.get(base_type, {"type": base_type})


def _add_arguments(parser: argparse.ArgumentParser, function: Job) -> None:
    hints = typing.get_type_hints(function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        name = parameter.name
        default = parameter.default
        options = _get_argument_options(hints[parameter.name])
        if default is parameter.empty:
            parser.add_argument(name, help=COMMON_PARAMETERS.get(name), **options)
        elif options:
            help_text = COMMON_PARAMETERS.get(
                name, "default: %(default)s" if default else None
            )
            parser.add_argument(
                "--" + name.replace("_", "-"),
                default=default,
                help=help_text,
                **options,
            )
    output_group = parser.add_argument_group("the result")
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: 20",
    )
    output_group.add_argument(
        "--save-to", metavar="FOLDER", help="a new folder for all rows"
    )
    output_group.add_argument(
        "--save-as", default="parquet", choices=("parquet", "csv", "json", "xml")
    )
    output_group.add_argument(
        "--save-table",
        metavar="NAME",
        help="a new table in Spark's catalog for all rows",
    )
    parser.set_defaults(function=function)


def build_parser(functions: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to all jobs and warehouse commands."""
    parser = argparse.ArgumentParser(
        "tarnhouse", description="Build, check and report on a layered lakehouse."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        nargs=1,
        action=_Pairs,
        metavar="NAME=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for function in functions or (*WAREHOUSE_COMMANDS, *discover_jobs().values()):
        help_options = {
            "help": get_job_summary(function),
            "description": inspect.getdoc(function),
        }
        _add_arguments(
            subparsers.add_parser(function.__name__, **help_options), function
        )
    return parser


def _output_result(
    result: DataFrame,
    show: int,
    save_to: str | None,
    save_as: str,
    save_table: str | None,
) -> None:
    if save_to:
        result = get_file_format(save_as).export(result, save_to, mode="error")
    if save_table:
        result.write.saveAsTable(save_table)
        result = result.sparkSession.table(save_table)
    if show:
        result.show(show, truncate=60)


def main(argv: Sequence[str] | None = None, commands: Sequence[Job] = ()) -> int:
    """Run one command. Return exit code 1 if a data quality check or table build fails, 2 for invalid arguments."""
    options = vars(build_parser(commands).parse_args(argv))
    function = options.pop("function")
    master = options.pop("master")
    spark_conf = options.pop("conf")
    output_options = {
        name: options.pop(name) for name in ("show", "save_to", "save_as", "save_table")
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"tarnhouse {function.__name__}", master, spark_conf)
    try:
        result = function(spark, **options)
    except (DataQualityError, RunFailedError) as error:
        logger.error("%s", error)
        return 1
    except (ValueError, MissingVersionError, AnalysisException) as error:
        logger.error("%s", error)
        return 2
    _output_result(result, **output_options)
    return 0
