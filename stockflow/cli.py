"""Command-line interface with one subcommand per job and an option for each job parameter."""

import argparse
import datetime as dt
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs import discover_jobs
from stockflow.session import build_session
from stockflow.sinks.reports import publish
from stockflow.streaming.job import TriggerConfig

_HELP = {
    "source": "folder that holds the input tables",
    "target": "folder for the job's tables; a new one in the shared folder by default",
    "progress": "folder for the stream's progress; inside the target by default",
    "endpoint": "base URL of the purchasing API; without it no request leaves the job",
    "buckets": "number of buckets that keys are spread over; default: %(default)s",
    "snapshot": "target of snapshot_live_database to start from, instead of the export",
    "kafka": "options of Spark's Kafka connector, such as kafka.bootstrap.servers=HOST:PORT",
    "registry": "folder that holds the table schema_registry; the source by default",
    "url": "JDBC URL of the source database",
}
_PARSERS = {dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's annotated type, unwrapping `T | None` to `T`."""
    is_optional = typing.get_origin(parameter.annotation) in (
        types.UnionType,
        typing.Union,
    )
    return (
        typing.get_args(parameter.annotation)[0]
        if is_optional
        else parameter.annotation
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = _get_parameter_type(parameter)
    if arg_type is TriggerConfig:
        subparser.add_argument(
            "--every", help="keep running, with a batch every e.g. '5 seconds'"
        )
        subparser.add_argument(
            "--max-files", type=int, help="files per source in one batch"
        )
        return
    flag = "--" + parameter.name.replace("_", "-")
    if arg_type is bool:
        subparser.add_argument(flag, action="store_true")
        return
    kwargs = {"help": _HELP.get(parameter.name, "default: %(default)s")}
    if parameter.default is parameter.empty:
        kwargs |= {"required": True, "help": _HELP.get(parameter.name)}
    else:
        kwargs["default"] = parameter.default
    if typing.get_origin(arg_type) is Mapping:
        arg_type = _parse_key_value
        kwargs |= {"nargs": "+", "metavar": "KEY=VALUE"}
    elif typing.get_origin(arg_type) is Sequence:
        arg_type = typing.get_args(arg_type)[0]
        kwargs["nargs"] = "+"
    subparser.add_argument(flag, type=_PARSERS.get(arg_type, arg_type), **kwargs)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `jobs` defaults to the inventory jobs."""
    parser = argparse.ArgumentParser(
        prog="stockflow", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="publish the result here instead of showing its top"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting; may be repeated",
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed command-line options."""

    def resolve_argument(parameter: inspect.Parameter):
        if parameter.annotation is TriggerConfig:
            return TriggerConfig(options.every, options.max_files)
        value = getattr(options, parameter.name)
        return (
            dict(value)
            if value and typing.get_origin(_get_parameter_type(parameter)) is Mapping
            else value
        )

    result = options.job(
        spark, **{p.name: resolve_argument(p) for p in _get_job_parameters(options.job)}
    )
    return publish(result, options.output) if options.output else result


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job from the command line."""
    options = build_parser(jobs).parse_args(argv)
    result = run(
        build_session(f"stockflow {options.name}", dict(options.conf)), options
    )
    if not options.output:
        result.show(truncate=40)
