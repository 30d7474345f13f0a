"""Command-line interface: `coursetally <job> ...` and `coursetally report <query> ...`.

Each job and query takes a SparkSession first; its remaining parameters become CLI options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursetally.commands import COMMANDS
from coursetally.operators.evaluation import temporary_scratch
from coursetally.plans.affinity import queries as affinity
from coursetally.plans.journeys import queries as journeys
from coursetally.plans.learning import queries as learning
from coursetally.plans.quality import queries as quality
from coursetally.plans.sales import queries as sales
from coursetally.plans.sketches import queries as sketches
from coursetally.plans.staging import field_queries as fields
from coursetally.plans.staging import queries as staging
from coursetally.plans.traffic import queries as traffic
from coursetally.session import build_session
from coursetally.sources.workspace import require_shared_warehouse
from coursetally.streaming.runner import StreamRun

REPORTS = [
    function
    for module in (
        sales,
        traffic,
        journeys,
        affinity,
        sketches,
        learning,
        quality,
        staging,
        fields,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

# Jobs persist tables in the cluster's metastore, or in one Spark creates in the working directory.
_PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if param_type is StreamRun:
        parser.add_argument(
            "--checkpoint",
            required=True,
            help="shared folder for the stream's progress",
        )
        parser.add_argument(
            "--interval", help="for example '5 minutes'; without it, catch up and end"
        )
        parser.add_argument(
            "--batch-size",
            type=int,
            help="the most files, or Kafka messages, in one batch",
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(param_type) is Literal:
        parser.add_argument(flag, choices=get_args(param_type), **kwargs)
    elif get_origin(param_type) is list:
        parser.add_argument(flag, nargs="+", **kwargs)
    else:
        help_text = (
            "default: %(default)s" if kwargs.get("default") is not None else None
        )
        parser.add_argument(
            flag, type=_CONVERTERS.get(param_type, param_type), help=help_text, **kwargs
        )


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    name = function.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(function=function)
    for parameter in _get_cli_parameters(function):
        _add_option(parser, parameter)
    if function.__annotations__.get("return") is DataFrame:
        parser.add_argument(
            "--save", help="new Parquet folder for the result; without it, show the top"
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coursetally", description="Sales and traffic analytics."
    )
    job_subparsers = parser.add_subparsers(required=True, metavar="command")
    report_parser = job_subparsers.add_parser(
        "report", help="Run a query on a folder of raw tables."
    )
    query_subparsers = report_parser.add_subparsers(required=True, metavar="query")
    for function in REPORTS:
        _add_command(query_subparsers, function)
    for function in COMMANDS:
        _add_command(job_subparsers, function)
    return parser


@temporary_scratch()
def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {
        parameter.name: (
            StreamRun(options.checkpoint, options.interval, options.batch_size)
            if parameter.annotation is StreamRun
            else getattr(options, parameter.name)
        )
        for parameter in _get_cli_parameters(options.function)
    }
    result = options.function(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.save:
        result.write.parquet(options.save)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coursetally").setLevel(logging.INFO)
    needs_metastore = options.function in COMMANDS
    spark = build_session(settings=_PERSISTENT_CATALOG_CONF if needs_metastore else {})
    if needs_metastore:
        require_shared_warehouse(spark)
    run_command(spark, options)
