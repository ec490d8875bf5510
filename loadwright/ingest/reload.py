"""Ingestion for reading topics again into a log that already holds part of them."""

from pyspark.sql import DataFrame

from loadwright.ingest.log import LOG_COLUMNS, IngestionConfig
from loadwright.operators.rows import Sieve, digest_of, unseen_rows
from loadwright.session import to_struct_type, cached
from loadwright.streaming.job import StreamJob
from loadwright.tables.staging import BatchId


def ingest_new_payloads(config: IngestionConfig) -> StreamJob:
    """Deduplicate payloads and append those not already present in any partition of the log.

    Each batch scans the log's payloads, but shuffles only the candidates that match its digests.
    """
    stream = config.messages().select(*LOG_COLUMNS)
    payload_cols = to_struct_type(config.payload_schema).names
    log = config.log

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            digest = digest_of(*payload_cols)
            candidates_df = Sieve(batch_df, digest).narrow(log.read(), digest)
            log.append_once(
                unseen_rows(batch_df, candidates_df, payload_cols),
                batch_id,
                rebalance=False,
            )

    log.prepare(stream.schema)
    return StreamJob(stream, config.checkpoint, write_batch)
