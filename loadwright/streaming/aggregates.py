"""Incrementally maintained aggregate tables that account for late-arriving rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.backfill.versions import MART_KEY, VERSION_ORDER, get_active_versions
from loadwright.functions.dates import is_month_key, month_key
from loadwright.functions.times import HOUR, truncate_timestamp
from loadwright.operators.messages import with_payload_fields
from loadwright.streaming.job import StreamJob
from loadwright.tables.merge import merge_into
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table

HOURLY_PARTITIONS = ("msg_month",)


def merge_stream(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    combine: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Merge a stream of per-row partial aggregates into a table, exactly once per batch."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_into(table, batch_df, combine, batch_id)

    table.prepare(stream.schema)
    return StreamJob(stream, checkpoint, write_batch)


def count_by_hour_and_service(
    messages: DataFrame, counts: Table, checkpoint: str
) -> StreamJob:
    """Maintain message counts per event-time hour and service, partitioned by `msg_month`."""
    stream = with_payload_fields(messages, "service", "client_id").select(
        truncate_timestamp("msg_ts", HOUR).alias("hour_start"),
        "service",
        F.lit(1).cast("long").alias("messages"),
        F.col("client_id").isNull().cast("long").alias("without_client"),
        F.col("msg_ts").alias("last_msg_ts"),
        month_key("msg_ts").alias("msg_month"),
    )

    def combine(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("msg_month", "hour_start", "service").agg(
            F.sum("messages").alias("messages"),
            F.sum("without_client").alias("without_client"),
            F.max("last_msg_ts").alias("last_msg_ts"),
        )

    return merge_stream(stream, counts, checkpoint, combine)


def maintain_monthly_mart(
    snapshots: DataFrame, mart: Table, checkpoint: str
) -> StreamJob:
    """Maintain the latest active version and active version count per client and `mondate`."""
    versions = get_active_versions(snapshots).filter(is_month_key("mondate"))
    stream = versions.withColumn("active_rows", F.lit(1).cast("long"))

    def combine(partial_aggregates: DataFrame) -> DataFrame:
        return (
            partial_aggregates.groupBy(*MART_KEY)
            .agg(
                F.max(F.struct(*VERSION_ORDER)).alias("newest"),
                F.sum("active_rows").alias("active_rows"),
            )
            .select(*MART_KEY, "newest.*", "active_rows")
        )

    return merge_stream(stream, mart, checkpoint, combine)
