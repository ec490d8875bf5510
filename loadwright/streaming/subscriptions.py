"""Maintain the current subscription term per client and offer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.text import decode_utf8
from loadwright.operators.messages import with_payload_fields
from loadwright.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS
from loadwright.streaming.job import StreamJob
from loadwright.tables.merge import DEFAULT_BUCKETS, IS_DELETE, MergeOnReadTable
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table

MESSAGE_ORDER = ("msg_ts", *POSITION_COLUMNS)


def current_terms(
    terms: Table, changes: Table, buckets: int = DEFAULT_BUCKETS
) -> MergeOnReadTable:
    """Return a merge-on-read table of the latest message per client and offer.

    Both underlying tables are partitioned by `bucket`.
    """
    return MergeOnReadTable(
        terms, changes, ["client_id", "soc"], MESSAGE_ORDER, buckets=buckets
    )


def upsert_subscriptions(
    messages: DataFrame, table: MergeOnReadTable, checkpoint: str
) -> StreamJob:
    """Upsert messages into `current_terms`. A tombstone deletes all earlier terms for its key."""
    is_tombstone = F.col("msg_value").isNull()
    client_id = F.when(is_tombstone, decode_utf8(F.col("msg_key"))).otherwise(
        F.col("client_id")
    )
    stream = (
        with_payload_fields(messages, *PAYLOAD_FIELDS)
        .withColumn("client_id", client_id)
        .select(*PAYLOAD_FIELDS, *MESSAGE_ORDER, is_tombstone.alias(IS_DELETE))
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Filter here, not in the stream, so Spark does not parse each payload once per condition.
        is_valid = F.col("client_id").isNotNull() & (
            F.col(IS_DELETE) | F.col("soc").isNotNull()
        )
        table.apply(batch_df.filter(is_valid), batch_id)

    table.prepare(stream.schema)
    return StreamJob(stream, checkpoint, write_batch)
