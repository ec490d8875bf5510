"""Ingestion with a per-batch audit journal, for processing a backlog incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.ingest.log import LOG_COLUMNS, IngestionConfig
from loadwright.operators.messages import is_blank
from loadwright.schemas import POSITION_COLUMNS, TOPIC_PARTITION
from loadwright.session import to_struct_type, cached
from loadwright.streaming.job import StreamJob
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table

JOURNAL_SCHEMA = (
    "stream_id string, batch_id bigint, topic string, msg_partition int, rows_loaded bigint, "
    "blank_rows bigint, first_offset bigint, next_offset bigint"
)


def ingest_with_journal(config: IngestionConfig, journal: Table) -> StreamJob:
    """Append every message to the log and write one journal row per batch and topic partition.

    Batch size is configured on the source. Writes to both tables are idempotent on batch replay.
    """
    stream_df = config.messages().select(*POSITION_COLUMNS, *LOG_COLUMNS)
    is_blank_row = is_blank(to_struct_type(config.payload_schema).names)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        metrics_df = batch_df.groupBy(*TOPIC_PARTITION).agg(
            F.lit(batch_id.stream_id).alias("stream_id"),
            F.lit(batch_id.number).alias("batch_id"),
            F.count("*").alias("rows_loaded"),
            F.count_if(is_blank_row).alias("blank_rows"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
        with cached(batch_df):
            config.log.append_once(
                batch_df.drop(*POSITION_COLUMNS), batch_id, rebalance=False
            )
            journal.append_once(metrics_df, batch_id)

    config.log.prepare(stream_df.drop(*POSITION_COLUMNS).schema)
    journal.prepare(JOURNAL_SCHEMA)
    return StreamJob(stream_df, config.checkpoint, write_batch)


def aggregate_journal(journal_df: DataFrame) -> DataFrame:
    """Aggregate row counts and offset ranges per topic partition across all batches."""
    return journal_df.groupBy(*TOPIC_PARTITION).agg(
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("blank_rows").alias("blank_rows"),
        F.min("first_offset").alias("first_offset"),
        F.max("next_offset").alias("next_offset"),
    )
