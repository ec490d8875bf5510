"""Individual steps of the two load pipelines, run against a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.backfill import versions
from loadwright.backfill.queries import REQUESTED_MONTHS
from loadwright.operators.messages import (
    decode_messages,
    parse_bodies,
    with_payload_fields,
)
from loadwright.operators.rows import get_latest_per_key
from loadwright.schemas import MART_PARTITIONS, PAYLOAD_FIELDS, POSITION_COLUMNS
from loadwright.sources.dataset import read_table
from loadwright.tables.partitions import build_partition_filter


def decode_key_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each message's key and body to strings, flagging invalid UTF-8."""
    return decode_messages(read_table(spark, sf_dir, "topic_messages"))


def parsed_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's payload as a struct, or null if its body is not a JSON object."""
    return parse_bodies(read_table(spark, sf_dir, "topic_messages")).select(
        *POSITION_COLUMNS, "payload"
    )


def flattened_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each message's payload into one column per field."""
    messages = read_table(spark, sf_dir, "topic_messages")
    return with_payload_fields(messages, *PAYLOAD_FIELDS).select(
        *POSITION_COLUMNS, *PAYLOAD_FIELDS
    )


def snapshots_in_mart_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select and rename snapshot columns to match the mart."""
    return versions.select_mart_columns(read_table(spark, sf_dir, "client_snapshots"))


def snapshots_without_delete_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all snapshots with the null `delete_date` column required by the mart schema."""
    return versions.add_null_delete_date(read_table(spark, sf_dir, "client_snapshots"))


def mart_rows_of_requested_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the existing mart rows that cause a backfill to skip a requested month."""
    partition_filter = build_partition_filter(
        MART_PARTITIONS, [(month,) for month in REQUESTED_MONTHS]
    )
    return read_table(spark, sf_dir, "client_mart").filter(partition_filter)


def active_snapshots_of_requested_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active snapshots that are load candidates for the requested months."""
    snapshots = read_table(spark, sf_dir, "client_snapshots")
    return snapshots.filter(
        versions.is_active() & F.col("snapshot_month").isin(*REQUESTED_MONTHS)
    )


def distinct_active_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active versions, deduplicated after projection to the mart columns."""
    return versions.get_active_versions(
        read_table(spark, sf_dir, "client_snapshots")
    ).distinct()


def newest_snapshot_per_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's latest snapshot across all periods, including cancelled snapshots."""
    order_by = [*versions.VERSION_ORDER, "is_cancel", "snapshot_month"]
    return get_latest_per_key(
        read_table(spark, sf_dir, "client_snapshots"), ["record_id"], order_by
    )
