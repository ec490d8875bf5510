"""Rebuild daily log partitions from the raw topics, for example after a parser fix."""

from collections.abc import Collection
from datetime import date
from logging import getLogger
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.times import DAY as ONE_DAY
from loadwright.functions.times import timestamp_literal
from loadwright.ingest.log import LOG_COLUMNS
from loadwright.operators.messages import parse_bodies, with_load_timestamps
from loadwright.schemas import PAYLOAD_SCHEMA
from loadwright.session import require_arguments
from loadwright.tables.partitions import count_by_partition, build_partition_filter
from loadwright.tables.table import Table

logger = getLogger(__name__)

DAY_COLUMN = "update_date"


class DayRebuildResult(NamedTuple):
    day: str
    status: str
    log_rows: int
    messages: int


def rebuild_days(
    log: Table,
    messages: DataFrame,
    days: Collection[date],
    payload_schema: StructType | str = PAYLOAD_SCHEMA,
) -> list[DayRebuildResult]:
    """Overwrite the given days with re-parsed messages, in a log partitioned by message time.

    Each day's status is `rebuilt`, `empty` or `refused`. A day is refused if it has more log rows
    than topic messages, which means some messages have expired. All days are replaced in one
    operation, and no checkpoint is used.
    """
    require_arguments(days=days)
    # Unlike the derived day key, a `msg_ts` range filter enables data skipping in the scan.
    scan_range = timestamp_literal(str(min(days) - ONE_DAY)), timestamp_literal(
        str(max(days) + ONE_DAY)
    )
    timestamped_df = with_load_timestamps(
        messages.filter(F.col("msg_ts").between(*scan_range)), F.col("msg_ts")
    )
    log.prepare(
        parse_bodies(timestamped_df, payload_schema).select(*LOG_COLUMNS).schema
    )
    requested_days = sorted({(day.isoformat(),) for day in days})
    log_counts, message_counts = (
        count_by_partition(
            df.filter(build_partition_filter([DAY_COLUMN], requested_days)),
            [DAY_COLUMN],
        )
        for df in (log.read(), timestamped_df)
    )
    results = [
        _get_rebuild_result(*day, log_counts.get(day, 0), message_counts.get(day, 0))
        for day in requested_days
    ]

    if rebuilt_days := {
        (result.day,) for result in results if result.status == "rebuilt"
    }:
        parsed_df = parse_bodies(
            timestamped_df.filter(build_partition_filter([DAY_COLUMN], rebuilt_days)),
            payload_schema,
        )
        day_index = log.partition_by.index(DAY_COLUMN)
        partitions_to_replace = {
            key for key in log.partitions() if (key[day_index],) in rebuilt_days
        }
        log.replace(partitions_to_replace, parsed_df.select(*LOG_COLUMNS))
    for result in results:
        logger.info("%s, %s: %s (%d log rows, %d messages)", log.name, *result)
    return results


def _get_rebuild_result(
    day: str, log_rows: int, message_count: int
) -> DayRebuildResult:
    if log_rows > message_count:
        return DayRebuildResult(day, "refused", log_rows, message_count)
    return DayRebuildResult(
        day, "rebuilt" if message_count else "empty", log_rows, message_count
    )
