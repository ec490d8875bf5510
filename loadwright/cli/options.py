"""Shared command-line options.

Passwords are read from environment variables because command-line arguments are visible in
process lists and scheduler logs.
"""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from loadwright.session import require_arguments
from loadwright.sources.kafka import KafkaSource
from loadwright.sources.messages import FileSource, MessageSource
from loadwright.streaming.job import StreamJob

PASSWORD_ENV_VAR = "LOADWRIGHT_KAFKA_PASSWORD"
TRUSTSTORE_PASSWORD_ENV_VAR = "LOADWRIGHT_TRUSTSTORE_PASSWORD"
TABLE_AND_PATH_KWARGS = {"nargs": 2, "metavar": ("TABLE", "PATH")}


class Commands:
    """Registers functions as subcommands, using each function's name and docstring."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, handler: Callable[[SparkSession, Namespace], None], *required_flags: str
    ) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        parser = self._parsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for flag in required_flags:
            parser.add_argument(flag, required=True)
        return parser


def add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", nargs="+", metavar="HOST:PORT")
    source_group.add_argument(
        "--files", metavar="PATH", help="messages recorded as Parquet"
    )
    parser.add_argument("--topics", nargs="+", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument(
        "--username", help=f"its password comes from ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--truststore", help=f"its password from ${TRUSTSTORE_PASSWORD_ENV_VAR}"
    )
    parser.add_argument("--skip-hostname-check", action="store_true")
    parser.add_argument(
        "--batch-limit", type=int, help="most messages, or files, per batch"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        nargs="+",
        default=[],
        help="of each topic; for resume on brokers",
    )


def create_source(options: Namespace) -> MessageSource:
    if options.files:
        return FileSource(options.files, max_files_per_batch=options.batch_limit)
    password = os.environ.get(PASSWORD_ENV_VAR)
    require_arguments(**{"--username": options.username, PASSWORD_ENV_VAR: password})
    return KafkaSource(
        options.brokers,
        options.username,
        password,
        truststore_location=options.truststore,
        truststore_password=os.environ.get(TRUSTSTORE_PASSWORD_ENV_VAR),
        verify_hostnames=not options.skip_hostname_check,
        max_messages_per_batch=options.batch_limit,
        partition_counts=dict(zip(options.topics, options.partitions)),
    )


def add_trigger_option(parser: ArgumentParser) -> None:
    help_text = "keep running at this interval instead of stopping when drained"
    parser.add_argument("--every", type=float, metavar="SECONDS", help=help_text)


def run_stream(job: StreamJob, options: Namespace) -> None:
    if options.every is None:
        job.drain()
    else:
        with job.running(timedelta(seconds=options.every)) as query:
            query.awaitTermination()


def today() -> date:
    return datetime.now(UTC).date()
