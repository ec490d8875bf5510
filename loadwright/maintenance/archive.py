"""Retention: archive expired daily log partitions as compressed JSON files."""

import uuid
from datetime import date, timedelta
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.filesystem import Location, ScratchFolder, merge_directories
from loadwright.operators.bounded import collect_bounded
from loadwright.operators.rows import digest_of
from loadwright.tables.partitions import build_partition_filter
from loadwright.tables.table import Table

logger = getLogger(__name__)

DAY_COLUMN = "update_date"
ATTEMPT_COLUMN = "archive_attempt"
# Spark's default JSON timestamp format only has millisecond precision.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived rows do not exactly match the rows about to be dropped."""


def read_archive(
    spark: SparkSession, archive_path: str, schema: StructType
) -> DataFrame:
    reader = spark.read.schema(schema).options(mode="FAILFAST", **JSON_OPTIONS)
    return reader.json(archive_path).select(*schema.names)


def archive_old_days(
    log: Table, archive_path: str, today: date, keep_days: int
) -> list[str]:
    """Archive each day before `today - keep_days` to a gzipped JSON directory and return the days.

    A day is dropped only after its archived row count and checksum are verified. Mismatches are
    raised after all other days have been moved. Late-arriving rows for an archived day are
    appended to its directory. Archived files are immutable.

    Each archived row is tagged with its attempt ID. An attempt stays open until its days are
    dropped, so a rerun after an interruption copies only the missing rows.
    """
    log.recover()
    archive = Location(log.spark, archive_path)
    changes = Location(log.spark, f"{archive.uri}.changes")
    archive.make_folder()
    cutoff = (today - timedelta(days=keep_days)).isoformat()
    day_index = log.partition_by.index(DAY_COLUMN)
    expired = {
        key
        for key in log.partitions()
        if key[day_index] is not None and key[day_index] < cutoff
    }
    days = {(key[day_index],) for key in expired}

    open_attempts = (changes / "open").names()
    attempt_id = open_attempts[0] if open_attempts else uuid.uuid4().hex
    if expired:
        (changes / f"open/{attempt_id}").make_folder()
        expired_df = log.read(expired).withColumn(ATTEMPT_COLUMN, F.lit(attempt_id))

        def read_archived_rows() -> DataFrame:
            archive_df = read_archive(log.spark, archive_path, expired_df.schema)
            return archive_df.filter(
                build_partition_filter([DAY_COLUMN], days)
                & (F.col(ATTEMPT_COLUMN) == attempt_id)
            )

        _write_days(
            expired_df.exceptAll(read_archived_rows()) if open_attempts else expired_df,
            archive,
            changes,
        )
        mismatched_days = {
            day
            for day, *_ in _compute_daily_checksums(expired_df)
            - _compute_daily_checksums(read_archived_rows())
        }
        log.drop({key for key in expired if key[day_index] not in mismatched_days})
        if mismatched_days:
            raise ArchiveMismatchError(
                f"{archive_path} differs on {sorted(mismatched_days)}"
            )
        logger.info("%s: archived %d days, up to %s", log.name, len(days), *max(days))
    if expired or open_attempts:
        (changes / f"open/{attempt_id}").move_to(changes / f"closed/{attempt_id}")
    return sorted(day for (day,) in days)


def _write_days(rows: DataFrame, archive: Location, changes: Location) -> None:
    """Stage files next to the archive, then move them in so partial files are never visible."""
    with ScratchFolder(changes) as scratch:
        staging_dir = scratch / "days"
        writer = rows.hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN)
        writer.options(compression="gzip", **JSON_OPTIONS).json(staging_dir.uri)
        merge_directories(
            (staging_dir / day, archive / day) for day in staging_dir.names()
        )


def _compute_daily_checksums(rows: DataFrame) -> set[tuple]:
    """Return the row count and an order-independent checksum for each day."""
    digest = digest_of(*rows.columns).cast("decimal(20,0)")
    return set(
        map(
            tuple,
            collect_bounded(rows.groupBy(DAY_COLUMN).agg(F.count("*"), F.sum(digest))),
        )
    )
