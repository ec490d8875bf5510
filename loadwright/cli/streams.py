"""Commands for streaming jobs that maintain tables from the message stream."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from loadwright.cli.options import (
    TABLE_AND_PATH_KWARGS,
    Commands,
    add_source_options,
    add_trigger_option,
    run_stream,
    create_source,
)
from loadwright.schemas import MART_PARTITIONS
from loadwright.streaming import aggregates, confirmations, dedup, sessions
from loadwright.streaming.enrich import enrich_with_clients
from loadwright.streaming.subscriptions import current_terms, upsert_subscriptions
from loadwright.tables.merge import BUCKET, DEFAULT_BUCKETS
from loadwright.tables.table import Table


def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Append deduplicated messages, dropping retries and redeliveries."""
    table = Table(spark, *options.output, dedup.PARTITIONS)
    run_stream(
        dedup.deduplicate(_read_messages(spark, options), table, options.checkpoint),
        options,
    )


def count_hourly(spark: SparkSession, options: Namespace) -> None:
    """Maintain message counts per hour and service."""
    table = Table(spark, *options.output, aggregates.HOURLY_PARTITIONS)
    job = aggregates.count_by_hour_and_service(
        _read_messages(spark, options), table, options.checkpoint
    )
    run_stream(job, options)


def track_sessions(spark: SparkSession, options: Namespace) -> None:
    """Sessionize messages by key."""
    table = Table(spark, *options.output, sessions.SESSION_PARTITIONS)
    job = sessions.track_sessions(
        _read_messages(spark, options), table, options.checkpoint
    )
    run_stream(job, options)


def enrich(spark: SparkSession, options: Namespace) -> None:
    """Enrich each message with its client's mart record and append it to the output table."""
    table = Table(spark, *options.output, MART_PARTITIONS)
    mart = spark.table(options.mart_table)
    job = enrich_with_clients(
        _read_messages(spark, options), mart, table, options.checkpoint
    )
    run_stream(job, options)


def watch_silences(spark: SparkSession, options: Namespace) -> None:
    """Maintain alerts for idle topic partitions."""
    partition_columns = sessions.SILENCE_PARTITIONS
    tables = Table(spark, *options.state, partition_columns), Table(
        spark, *options.output, partition_columns
    )
    job = sessions.detect_partition_silences(
        _read_messages(spark, options), *tables, options.checkpoint
    )
    run_stream(job, options)


def track_terms(spark: SparkSession, options: Namespace) -> None:
    """Record subscription term changes per client and offer, for fold-terms to compact."""
    tables = Table(spark, *options.output, [BUCKET]), Table(
        spark, *options.state, [BUCKET]
    )
    terms = current_terms(*tables, options.buckets)
    job = upsert_subscriptions(
        _read_messages(spark, options), terms, options.checkpoint
    )
    run_stream(job, options)


def fold_terms(spark: SparkSession, options: Namespace) -> None:
    """Compact the tracked changes into the table of current subscription terms."""
    tables = (
        Table.existing(spark, name) for name in (options.table, options.state_table)
    )
    current_terms(*tables).fold()


def match_orders(spark: SparkSession, options: Namespace) -> None:
    """Join orders from the source topics with their billing confirmation times."""
    job = confirmations.match_confirmations(
        _read_messages(spark, options),
        create_source(options).read(spark, [options.billing_topic]),
        Table(spark, *options.output, confirmations.PARTITIONS),
        Table(spark, *options.state, confirmations.PARTITIONS),
        options.checkpoint,
    )
    run_stream(job, options)


def add_commands(commands: Commands) -> None:
    single_table_parsers = [
        *(
            commands.add(handler)
            for handler in (deduplicate, count_hourly, track_sessions)
        ),
        commands.add(enrich, "--mart-table"),
    ]
    terms_parser = commands.add(track_terms)
    terms_parser.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="fixed for good"
    )
    commands.add(fold_terms, "--table", "--state-table")
    state_table_parsers = [
        terms_parser,
        commands.add(watch_silences),
        commands.add(match_orders, "--billing-topic"),
    ]
    for parser in single_table_parsers + state_table_parsers:
        add_source_options(parser)
        add_trigger_option(parser)
        parser.add_argument("--output", **TABLE_AND_PATH_KWARGS, required=True)
    for parser in state_table_parsers:
        parser.add_argument(
            "--state",
            **TABLE_AND_PATH_KWARGS,
            required=True,
            help="the job's own memory"
        )


def _read_messages(spark: SparkSession, options: Namespace) -> DataFrame:
    return create_source(options).read(spark, options.topics)
