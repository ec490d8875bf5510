"""CLI commands for table repair and maintenance."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loadwright.cli.options import TABLE_AND_PATH_KWARGS, Commands, today
from loadwright.ingest.quarantine import LENIENT_RULES, reprocess_quarantine
from loadwright.maintenance.archive import archive_old_days
from loadwright.maintenance.compaction import compact
from loadwright.maintenance.erasure import get_departed_clients, erase_clients
from loadwright.maintenance.mart import refresh_stale_months, repair_duplicate_keys
from loadwright.maintenance.rebuild import rebuild_days
from loadwright.maintenance.replays import remove_replayed_loads
from loadwright.schemas import PAYLOAD_SCHEMA
from loadwright.tables.table import Table


def compact_files(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in fragmented partitions."""
    compact(Table.existing(spark, options.table), options.target_mb * 1024 * 1024)


def archive(spark: SparkSession, options: Namespace) -> None:
    """Archive old daily log partitions as compressed JSON files."""
    log = Table.existing(spark, options.table)
    archive_old_days(
        log, options.archive_path, options.today or today(), options.keep_days
    )


def remove_replays(spark: SparkSession, options: Namespace) -> None:
    """Remove duplicate loads caused by retries from the log and record them in the audit table."""
    remove_replayed_loads(
        Table.existing(spark, options.table), Table(spark, *options.audit)
    )


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the given days from raw messages, for a log partitioned by message time."""
    messages = spark.table(options.messages_table).filter(
        F.col("topic").isin(options.topics)
    )
    log = Table.existing(spark, options.table)
    rebuild_days(log, messages, options.days, options.payload_schema)


def release_quarantine(spark: SparkSession, options: Namespace) -> None:
    """Move messages quarantined only for dd.MM.yyyy dates or padded client IDs to the log."""
    tables = (
        Table.existing(spark, name)
        for name in (options.quarantine_table, options.table)
    )
    reprocess_quarantine(*tables, LENIENT_RULES, payload_schema=options.payload_schema)


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase departed clients from the given tables and append audit records."""
    clients = get_departed_clients(spark.table(options.feed_table), options.departed_by)
    audit = Table(spark, *options.audit)
    for name in options.tables:
        audit.append(erase_clients(Table.existing(spark, name), clients))


def refresh_mart(spark: SparkSession, options: Namespace) -> None:
    """Reload monthly mart partitions that differ from the source."""
    refresh_stale_months(
        Table.existing(spark, options.table), spark.table(options.source_table)
    )


def repair_mart(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the mart to one row per client and month."""
    repair_duplicate_keys(Table.existing(spark, options.table))


def add_commands(commands: Commands) -> None:
    commands.add(compact_files, "--table").add_argument(
        "--target-mb", type=int, default=128
    )
    archive_parser = commands.add(archive, "--table", "--archive-path")
    archive_parser.add_argument("--keep-days", type=int, required=True)
    archive_parser.add_argument("--today", type=date.fromisoformat)
    commands.add(remove_replays, "--table").add_argument(
        "--audit", **TABLE_AND_PATH_KWARGS, required=True
    )
    rebuild_parser = commands.add(rebuild, "--table", "--messages-table")
    rebuild_parser.add_argument("--topics", nargs="+", required=True)
    rebuild_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, required=True
    )
    for parser in (
        rebuild_parser,
        commands.add(release_quarantine, "--table", "--quarantine-table"),
    ):
        parser.add_argument("--payload-schema", default=PAYLOAD_SCHEMA, metavar="DDL")
    erase_parser = commands.add(erase, "--feed-table")
    erase_parser.add_argument("--tables", nargs="+", required=True)
    erase_parser.add_argument("--departed-by", type=date.fromisoformat, required=True)
    erase_parser.add_argument("--audit", **TABLE_AND_PATH_KWARGS, required=True)
    commands.add(refresh_mart, "--table", "--source-table")
    commands.add(repair_mart, "--table")
