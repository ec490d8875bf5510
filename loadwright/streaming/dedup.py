"""Deduplicate messages repeated by producer retries and broker redeliveries."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.rows import Sieve, digest_of, unseen_rows
from loadwright.session import cached
from loadwright.streaming.job import StreamJob
from loadwright.tables.partitions import (
    Partition,
    build_partition_filter,
    get_partitions,
)
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table
from loadwright.workspace import Steps

PARTITIONS = ("msg_day",)
DEDUP_KEYS = ("topic", "msg_day", "msg_key", "msg_value")
DIGEST_COLUMN = "msg_digest"


def deduplicate(messages: DataFrame, table: Table, checkpoint: str) -> StreamJob:
    """Append the first message per topic, key, payload and day to a table partitioned by day.

    The target table serves as the deduplication state. Each batch probes only the `msg_digest`
    column of the partitions it has rows for. Stored payloads are read only from partitions with a
    digest match, and only candidate duplicates are shuffled.
    """
    stream = messages.withColumn("msg_day", F.to_date("msg_ts")).select(
        *DEDUP_KEYS,
        "msg_partition",
        "msg_offset",
        digest_of(*DEDUP_KEYS).alias(DIGEST_COLUMN),
    )

    def write_batch(rows: DataFrame, batch_id: BatchId) -> None:
        if table.is_done_with(batch_id):
            return
        stored_days = table.partitions()
        # Skip caching when there are no partitions to probe, since the batch is read only once.
        with cached(rows) if stored_days else nullcontext(), Steps(
            table.spark
        ) as steps:
            candidates = _find_digest_matches(table, stored_days, rows, steps)
            table.append_once(
                unseen_rows(rows, candidates, [DIGEST_COLUMN, *DEDUP_KEYS]), batch_id
            )

    if table.exists() and DIGEST_COLUMN not in table.read().columns:
        raise ValueError(
            f"{table.name} has no column {DIGEST_COLUMN}, so its copies would be missed"
        )
    table.prepare(stream.schema)
    return StreamJob(stream, checkpoint, write_batch)


def _find_digest_matches(
    table: Table, stored_days: set[Partition], rows: DataFrame, steps: Steps
) -> DataFrame:
    """Return stored rows that may be duplicates of `rows`, based on their digests.

    Only rows that fall in an existing partition can have a stored duplicate, so others are skipped.
    """
    digest = F.col(DIGEST_COLUMN)
    batch_digests = rows.filter(build_partition_filter(PARTITIONS, stored_days)).select(
        *PARTITIONS, DIGEST_COLUMN
    )
    with cached(batch_digests):
        if not (days := get_partitions(batch_digests, PARTITIONS)):
            return table.read(())
        stored_digests = table.read(days).select(*PARTITIONS, DIGEST_COLUMN)
        matches = (
            Sieve(batch_digests, digest)
            .narrow(stored_digests, digest)
            .join(batch_digests, DIGEST_COLUMN, "left_semi")
        )
        matches = steps.temporary(matches)
    return Sieve(matches, digest).narrow(
        table.read(get_partitions(matches, PARTITIONS)), digest
    )
