"""Ingestion that routes invalid messages to a quarantine table instead of the log."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.dates import parse_day, parse_day_leniently
from loadwright.functions.text import is_client_number
from loadwright.ingest.log import LOG_COLUMNS, IngestionConfig
from loadwright.operators.messages import parse_bodies, with_load_timestamps
from loadwright.schemas import (
    LOAD_TIMESTAMP_COLUMNS,
    LOG_PARTITIONS,
    PAYLOAD_SCHEMA,
    POSITION_COLUMNS,
)
from loadwright.session import cached
from loadwright.streaming.job import StreamJob
from loadwright.tables.partitions import get_partitions
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table

ACCEPTED = "accepted"
RAW_COLUMNS = ("msg_key", "msg_value")
# Sentinel month partition value for quarantined rows staged for release to the log.
RELEASING = "releasing"


@dataclass(frozen=True)
class ValidationRules:
    """Date parsing and client ID validation rules for message payloads."""

    read_day: Callable[[Column], Column] = parse_day
    is_client: Callable[[Column], Column] = is_client_number

    def verdict(self) -> Column:
        """Return the first validation error for a parsed message, or `accepted` if it is valid."""
        payload = F.col("payload")
        start, expiration = map(
            self.read_day, (payload.start_date, payload.expiration_date)
        )
        is_valid_expiration = payload.expiration_date.isNull() | (expiration >= start)
        return (
            F.when(F.col("msg_value").isNull(), "tombstone")
            .when(payload.isNull(), "malformed")
            .when(~self.is_client(payload.client_id), "bad_client")
            .when(start.isNull(), "bad_start")
            .when(is_valid_expiration, ACCEPTED)
            .otherwise("bad_expiration")
        )


STRICT_RULES = ValidationRules()
LENIENT_RULES = ValidationRules(
    parse_day_leniently, lambda client_id: is_client_number(F.trim(client_id))
)


def ingest_valid_messages(
    config: IngestionConfig, quarantine: Table, rules: ValidationRules = STRICT_RULES
) -> StreamJob:
    """Append valid messages to the log and quarantine the rest with their raw bytes and verdict.

    Each table tracks its own committed batches, so a crash between the writes causes no duplicates.
    """
    is_rejected = F.col("verdict") != ACCEPTED
    stream_df = (
        config.messages()
        .withColumn("verdict", rules.verdict())
        .withColumns({name: F.when(is_rejected, F.col(name)) for name in RAW_COLUMNS})
        .select(*POSITION_COLUMNS, *RAW_COLUMNS, "verdict", *LOG_COLUMNS)
    )

    def select_accepted(df: DataFrame) -> DataFrame:
        return df.filter(~is_rejected).drop(*RAW_COLUMNS, "verdict")

    def select_rejected(df: DataFrame) -> DataFrame:
        columns = (
            *POSITION_COLUMNS,
            *RAW_COLUMNS,
            "client_id",
            "verdict",
            *LOAD_TIMESTAMP_COLUMNS,
        )
        return df.filter(is_rejected).select(*columns)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            config.log.append_once(select_accepted(batch_df), batch_id, rebalance=False)
            quarantine.append_once(select_rejected(batch_df), batch_id, rebalance=False)

    config.log.prepare(select_accepted(stream_df).schema)
    quarantine.prepare(select_rejected(stream_df).schema)
    return StreamJob(stream_df, config.checkpoint, write_batch)


def reprocess_quarantine(
    quarantine: Table,
    log: Table,
    rules: ValidationRules,
    clock: Column | None = None,
    payload_schema: StructType | str = PAYLOAD_SCHEMA,
) -> None:
    """Revalidate quarantined messages and move those that now pass to the log exactly once.

    Valid rows first move to a quarantine staging partition unique to this release, in the same
    commit that updates the other verdicts. That partition is appended to the log idempotently and
    only then dropped, so any run that finds a leftover staging partition can finish the move.
    """
    quarantine.recover()

    def revalidate(df: DataFrame) -> DataFrame:
        return parse_bodies(df, payload_schema).withColumn(
            "new_verdict", rules.verdict()
        )

    changed_df = revalidate(quarantine.read()).filter(
        F.col("new_verdict") != F.col("verdict")
    )
    if partitions := get_partitions(
        changed_df.filter(F.col("update_month") != RELEASING), LOG_PARTITIONS
    ):
        is_accepted = F.col("new_verdict") == ACCEPTED
        staging_spec = zip(LOG_PARTITIONS, (RELEASING, uuid.uuid4().hex), strict=True)
        partition_exprs = {
            key: F.when(is_accepted, value).otherwise(F.col(key))
            for key, value in staging_spec
        }
        updated_df = revalidate(quarantine.read(partitions)).withColumns(
            {"verdict": F.col("new_verdict"), **partition_exprs}
        )
        quarantine.replace(partitions, updated_df)

    for staged_partition in (
        key for key in quarantine.partitions() if key[0] == RELEASING
    ):
        parsed_df = parse_bodies(quarantine.read([staged_partition]), payload_schema)
        log_df = with_load_timestamps(parsed_df, clock).select(
            *POSITION_COLUMNS, *LOG_COLUMNS
        )
        log.append_once(
            log_df, BatchId(f"release-{staged_partition[1]}", 0), rebalance=False
        )
        quarantine.drop([staged_partition])
