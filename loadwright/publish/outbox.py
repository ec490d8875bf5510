"""Republish the log as messages so that new consumers can replay its history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.dates import month_key
from loadwright.functions.text import hash_bucket
from loadwright.operators.messages import is_blank, load_time_utc
from loadwright.operators.running import Ordering, with_row_number
from loadwright.operators.skew import build_hot_key_condition
from loadwright.schemas import PAYLOAD_FIELDS
from loadwright.tables.table import Table

OUTBOX_PARTITIONS = ("msg_month",)
# Rows in a load share a timestamp, so a hot key's load is further split into this many blocks.
_BLOCKS_PER_LOAD = 64


def republish(log: DataFrame, outbox: Table) -> None:
    """Write one JSON message to the outbox per log row with a payload, keyed by client ID.

    `sequence_no` numbers each key's messages from 1 in timestamp order. The outbox is fully
    overwritten, so reruns are idempotent.
    """
    messages = log.filter(~is_blank()).select(
        F.col("client_id").cast("binary").alias("msg_key"),
        load_time_utc().alias("msg_ts"),
        F.to_json(F.struct(*PAYLOAD_FIELDS)).cast("binary").alias("msg_value"),
    )
    time_ordering = Ordering(
        ["msg_key"],
        ["msg_ts", "lot", "msg_value"],
        block=F.struct("msg_ts", "lot"),
        split=build_hot_key_condition(messages, ["msg_key"]),
    )
    bucketed = messages.withColumn("lot", hash_bucket("msg_value", _BLOCKS_PER_LOAD))
    numbered = with_row_number(bucketed, time_ordering, "sequence_no").select(
        "msg_key",
        "sequence_no",
        "msg_ts",
        "msg_value",
        month_key("msg_ts").alias("msg_month"),
    )
    outbox.prepare(numbered.schema)
    outbox.replace(outbox.partitions(), numbered)
