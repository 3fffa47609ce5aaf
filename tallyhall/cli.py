"""Run a job by name, or run the brokerage application on streaming input.

The exit status is 1 if any audit check fails.
"""

import argparse
import datetime
import inspect
import json
import signal
import sys
import typing
from collections.abc import Mapping, Sequence
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs import JOBS
from tallyhall.plans.audits import failed_checks
from tallyhall.session import build_session
from tallyhall.sources.logs import request_log_from_topic
from tallyhall.sources.outputs import save
from tallyhall.sources.tables import read_table, stream_table
from tallyhall.streaming import application
from tallyhall.streaming.forwarding import stream_records, start_forwarding
from tallyhall.streaming.runner import start_all, wait_for
from tallyhall.streaming.settlement import start_settlement
from tallyhall.workspace import resolve_output_dir

_PARSERS = {datetime.date: datetime.date.fromisoformat, Mapping: json.loads}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    help_text = None if parameter.default is None else f"default: {parameter.default}"
    if param_type is bool:
        subparser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=parameter.default,
            help=help_text,
        )
    else:
        parse = _PARSERS.get(typing.get_origin(param_type) or param_type, param_type)
        subparser.add_argument(
            flag, type=parse, default=parameter.default, help=help_text
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    live_parser = subparsers.add_parser(
        "live", help="Settle live requests and keep the six views."
    )
    live_parser.add_argument(
        "--tables",
        required=True,
        help="folder of the input tables, for the account openings",
    )
    live_parser.add_argument(
        "--out", required=True, help="folder for the books, the views and the audits"
    )
    source_group = live_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--requests", help="folder to which Parquet files of the request log are added"
    )
    source_group.add_argument(
        "--topic", help="Kafka topic of requests; needs Spark's Kafka connector"
    )
    source_group.add_argument(
        "--log-format",
        help="with --stage views: the Spark source of another producer's logs",
    )
    live_parser.add_argument(
        "--partitioned",
        action="store_true",
        help="allow topic partitions, each with its own clock",
    )
    live_parser.add_argument(
        "--sink-format", help="a Spark sink, such as kafka, that also gets all logs"
    )
    for prefix in ("source", "sink"):
        for flag, metavar in (
            (f"--{prefix}-option", "KEY=VALUE"),
            (f"--{prefix}-topic", "LOG=TOPIC"),
        ):
            live_parser.add_argument(
                flag,
                action="append",
                default=[],
                type=lambda arg: arg.split("=", 1),
                metavar=metavar,
            )
    live_parser.add_argument(
        "--every",
        help="trigger interval such as '5 seconds'; without it, catch up and stop",
    )
    live_parser.add_argument(
        "--stage", choices=("all", "settlement", "views"), default="all"
    )

    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out",
            help="folder for the outputs and the result; without it a few rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "tables", "out"):
                _add_option(subparser, parameter)
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    job = JOBS[options.command]
    job_kwargs = {
        name: getattr(options, name)
        for name in list(inspect.signature(job).parameters)[1:]
    }
    if "out" in job_kwargs:
        job_kwargs["out"] = resolve_output_dir(spark, options.command, options.out)
    result = job(spark, **job_kwargs)
    if options.out:
        result = save(options.out, result=result)["result"]
    else:
        result.show()
    if job is application.brokerage_end_to_end_stream:
        return application.read_audits(spark, job_kwargs["out"])
    return [result]


def _read_request_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source_options = dict(options.source_option)
    if not options.topic:
        return stream_table(spark, options.requests, "request_log", **source_options)
    reader = spark.readStream.format("kafka").options(
        subscribe=options.topic, startingOffsets="earliest"
    )
    return request_log_from_topic(
        reader.options(**source_options).load(), partitioned=options.partitioned
    )


def _run_streaming(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    out = options.out
    interval = options.every
    books_dir = f"{options.out}/books"
    stages = []
    if options.partitioned:
        application.mark_partitioned(spark, out)
    if options.stage != "views":
        openings = read_table(spark, options.tables, "account_openings")
        stages.append(
            partial(
                start_settlement,
                _read_request_stream(spark, options),
                openings=openings,
                out=books_dir,
                every=interval,
            )
        )
    if options.log_format:
        view_args = (
            stream_records(spark, options.log_format, dict(options.source_option)),
            out,
            dict(options.source_topic),
        )
        stages.append(
            partial(
                application.start_views_of_logs,
                *view_args,
                interval,
                windowed=not options.partitioned,
            )
        )
    elif options.stage != "settlement":
        stages.append(partial(application.start_views_of_books, spark, out, interval))
    if options.sink_format:
        sink_args = (
            options.sink_format,
            dict(options.sink_option),
            dict(options.sink_topic),
        )
        stages.append(partial(start_forwarding, spark, out, *sink_args, interval))
    if interval:
        stop_event = Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        wait_for(start_all(*stages), stop_event)
        return []
    wait_for(start_all(*stages, in_turn=True))
    return (
        []
        if options.stage == "settlement"
        else list(application.audit_views(spark, out).values())
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command and return its exit status, creating a SparkSession if none is provided."""
    parser = _parser()
    options = parser.parse_args(argv)
    is_live = options.command == "live"
    if is_live and options.stage != "views" and not (options.requests or options.topic):
        parser.error("live needs --requests or --topic")
    results = (_run_streaming if is_live else _run_job)(
        spark or build_session(), options
    )
    if failures := sum(map(failed_checks, results)):
        print(f"{failures} checks failed", file=sys.stderr)
    return int(failures > 0)
