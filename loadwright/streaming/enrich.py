"""Enrich messages with client attributes from the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.backfill.versions import MART_KEY, VERSION_ORDER
from loadwright.functions.dates import month_key
from loadwright.functions.times import add_hours
from loadwright.operators.messages import with_payload_fields
from loadwright.operators.rows import Sieve, digest_of, get_latest_per_key
from loadwright.operators.skew import salted_join
from loadwright.schemas import LOAD_SHIFT_HOURS, MART_PARTITIONS, POSITION_COLUMNS
from loadwright.session import cached
from loadwright.streaming.job import StreamJob
from loadwright.tables.partitions import build_partition_filter, get_partitions
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table

ENRICHED_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, client_id string, mondate string, "
    "is_known boolean, bon string, create_date date"
)


def enrich_with_clients(
    messages: DataFrame, mart: DataFrame, enriched: Table, checkpoint: str
) -> StreamJob:
    """Left join messages to the mart on client and month, and append the result to `enriched`.

    If a client has multiple mart records in a month, the latest is used. Each batch reads only the
    month partitions it needs and shuffles only its own clients' records. The join is salted to
    spread skewed clients across all tasks.
    """
    month = month_key(add_hours("msg_ts", LOAD_SHIFT_HOURS))
    stream = with_payload_fields(messages, "client_id").select(
        *POSITION_COLUMNS, "client_id", month.alias("mondate")
    )
    lookup = mart.select(
        "mondate",
        F.col("client_id").cast("string"),
        F.lit(True).alias("is_known"),
        *VERSION_ORDER,
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            month_filter = build_partition_filter(
                MART_PARTITIONS, get_partitions(batch_df, MART_PARTITIONS)
            )
            key_digest = digest_of(*MART_KEY)
            candidates = Sieve(batch_df, key_digest).narrow(
                lookup.filter(month_filter), key_digest
            )
            latest_records = get_latest_per_key(candidates, MART_KEY, VERSION_ORDER)
            joined = salted_join(batch_df, latest_records, MART_KEY, "left")
            enriched.append_once(
                joined.fillna(False, "is_known"), batch_id, rebalance=False
            )

    enriched.prepare(ENRICHED_SCHEMA)
    return StreamJob(stream, checkpoint, write_batch)
