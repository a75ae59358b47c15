"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    classes,
    exchange,
    features,
    intermittent,
    monitoring,
    orders,
    planning,
    profiling,
    serving,
    stock,
    study,
    training,
)
from shelfcast.streaming import monitoring as live_monitoring
from shelfcast.streaming import orders as live_orders
from shelfcast.streaming import serving as live_serving

_JOB_MODULES = (
    exchange,
    orders,
    profiling,
    classes,
    features,
    intermittent,
    stock,
    training,
    study,
    planning,
    serving,
    monitoring,
    live_orders,
    live_serving,
    live_monitoring,
)

_PARSERS = {int: int, float: float, date: date.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed command-line arguments."""
    job, options = args.function, vars(args)
    job_kwargs = {}
    for name, default in _get_parameter_defaults(job).items():
        if dataclasses.is_dataclass(default):
            job_kwargs[name] = type(default)(
                **{field: options[field] for field in vars(default)}
            )
        else:
            job_kwargs[name] = options[name]
    return job(spark, args.data_dir, **job_kwargs)


def parse_args(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> argparse.Namespace:
    """Build a subparser for each job and parse the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        for parameter, default in _get_parameter_defaults(job).items():
            options = (
                vars(default)
                if dataclasses.is_dataclass(default)
                else {parameter: default}
            )
            for option, value in options.items():
                _add_option(subparser, option, value)
    return parser.parse_args(argv)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job in the session configured by ``spark-submit``, or in a local session."""
    args = parse_args(argv, modules)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"shelfcast {args.job}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    result = run_job(spark, args)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=40)


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is False:
        parser.add_argument(flag, action="store_true")
        return
    required = default is inspect.Parameter.empty
    is_list = isinstance(default, tuple)
    parser.add_argument(
        flag,
        type=_PARSERS.get(type(default[0] if is_list else default), str),
        nargs="+" if is_list else None,
        default=default,
        required=required,
        help=None if required or is_list or default is None else f"default: {default}",
    )
