"""Commands for log ingestion and backfills."""

from argparse import Namespace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from loadwright.backfill.job import Backfill
from loadwright.cli.options import (
    TABLE_AND_PATH_KWARGS,
    Commands,
    add_source_options,
    add_trigger_option,
    run_stream,
    create_source,
    today,
)
from loadwright.ingest.journal import ingest_with_journal
from loadwright.ingest.log import IngestionConfig, ingest_all_messages
from loadwright.ingest.positions import resume_from_offsets
from loadwright.ingest.quarantine import ingest_valid_messages
from loadwright.ingest.reload import ingest_new_payloads
from loadwright.schemas import LOAD_SHIFT_HOURS, LOG_PARTITIONS, PAYLOAD_SCHEMA
from loadwright.tables.table import Table


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append new messages to the log."""
    config = _create_ingestion(spark, options)
    if options.quarantine:
        job = ingest_valid_messages(
            config, Table(spark, *options.quarantine, LOG_PARTITIONS)
        )
    elif options.journal:
        job = ingest_with_journal(config, Table(spark, *options.journal))
    elif options.new_payloads_only:
        job = ingest_new_payloads(config)
    else:
        job = ingest_all_messages(config)
    run_stream(job, options)


def resume(spark: SparkSession, options: Namespace) -> None:
    """Resume ingestion from a consumer group's committed offsets, without its old checkpoint."""
    commits_table = Table.existing(spark, options.commits_table)
    resume_from_offsets(
        _create_ingestion(spark, options), commits_table, options.consumer_group
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing months in the mart."""
    job = _create_backfill(spark, options)
    if options.months:
        job.load_months(options.months)
    elif options.since:
        job.load_history(options.since)
    else:
        job.load_previous_month()


def backfill_daily(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing days in the daily mart."""
    end_date = options.until or today() - timedelta(days=1)
    job = _create_backfill(spark, options)
    job.load_days(
        options.since, end_date, options.source_pattern, options.target_pattern
    )


def add_commands(commands: Commands) -> None:
    output_flags = ("--output-table", "--output-path")
    ingest_parser = commands.add(ingest, *output_flags)
    for parser in (
        ingest_parser,
        commands.add(resume, *output_flags, "--commits-table", "--consumer-group"),
    ):
        add_source_options(parser)
        parser.add_argument("--payload-schema", default=PAYLOAD_SCHEMA, metavar="DDL")
        parser.add_argument("--shift-hours", type=int, default=LOAD_SHIFT_HOURS)
    add_trigger_option(ingest_parser)
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--quarantine", **TABLE_AND_PATH_KWARGS, help="send unusable messages here"
    )
    mode_group.add_argument(
        "--journal", **TABLE_AND_PATH_KWARGS, help="account for each batch here"
    )
    mode_group.add_argument(
        "--new-payloads-only", action="store_true", help="skip known payloads"
    )

    table_flags = ("--source-table", "--target-table", "--target-path")
    monthly_parser = commands.add(backfill, *table_flags)
    daily_parser = commands.add(backfill_daily, *table_flags)
    for parser in (monthly_parser, daily_parser):
        parser.add_argument(
            "--logging-table",
            **TABLE_AND_PATH_KWARGS,
            help="append the run's report here"
        )
    months_group = monthly_parser.add_mutually_exclusive_group(required=True)
    months_group.add_argument("--months", nargs="+", metavar="YYYY-MM-01")
    months_group.add_argument(
        "--since", type=date.fromisoformat, help="all months from this date on"
    )
    months_group.add_argument("--previous-month", action="store_true")
    daily_parser.add_argument("--since", type=date.fromisoformat, required=True)
    daily_parser.add_argument(
        "--until", type=date.fromisoformat, help="inclusive; default: yesterday"
    )
    daily_parser.add_argument("--source-pattern", default="yyyyMMdd")
    daily_parser.add_argument("--target-pattern", default="yyyy-MM-dd")


def _create_ingestion(spark: SparkSession, options: Namespace) -> IngestionConfig:
    return IngestionConfig(
        spark,
        create_source(options),
        options.topics,
        options.output_table,
        options.output_path,
        options.checkpoint,
        payload_schema=options.payload_schema,
        shift_hours=options.shift_hours,
    )


def _create_backfill(spark: SparkSession, options: Namespace) -> Backfill:
    logging_table = (
        Table(spark, *options.logging_table) if options.logging_table else None
    )
    return Backfill(
        spark,
        options.source_table,
        options.target_table,
        options.target_path,
        logging_table,
    )
