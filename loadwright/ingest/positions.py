"""Recovery from checkpoint loss using a table of committed offsets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import utc_now
from loadwright.ingest.log import LOG_COLUMNS, IngestionConfig
from loadwright.operators.bounded import collect_bounded
from loadwright.operators.rows import Sieve, digest_of, unseen_rows
from loadwright.schemas import (
    CONSUMER_COMMITS_SCHEMA,
    LOG_PARTITIONS,
    POSITION_COLUMNS,
    TOPIC_PARTITION,
)
from loadwright.session import cached
from loadwright.sources.messages import build_start_offset_filter
from loadwright.streaming.job import StreamJob
from loadwright.tables.partitions import get_partitions
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table


def get_committed_offsets(commits_df: DataFrame) -> DataFrame:
    """Return the latest offset per consumer group and topic partition, even after a rewind."""
    return commits_df.groupBy("consumer_group", *TOPIC_PARTITION).agg(
        F.max_by("next_offset", "batch_id").alias("next_offset")
    )


def resume_from_offsets(
    config: IngestionConfig, commits: Table, consumer_group: str
) -> None:
    """Ingest the consumer group's unread messages exactly once, then commit the new offsets.

    The source starts at the committed offsets, or at the earliest message for partitions without
    one. Log rows retain their topic, partition and offset to deduplicate redeliveries across
    batches and retries. The log is scanned once for daily partitions with rows not covered by the
    committed offsets. Later reads are limited to those partitions and the ones this run writes.
    """
    commits.prepare(CONSUMER_COMMITS_SCHEMA)
    group_commits_df = commits.read().filter(F.col("consumer_group") == consumer_group)
    committed_offsets = collect_bounded(get_committed_offsets(group_commits_df))
    start_offsets = {
        (row.topic, row.msg_partition): row.next_offset for row in committed_offsets
    }
    resume_config = replace(config, source=config.source.starting_at(start_offsets))
    stream_df = resume_config.messages().select(*POSITION_COLUMNS, *LOG_COLUMNS)
    log = config.log
    is_unread = build_start_offset_filter(start_offsets)
    key_hash = digest_of(*POSITION_COLUMNS)
    log.prepare(stream_df.schema)
    log_partitions = get_partitions(
        log.read().dropna(subset=POSITION_COLUMNS).filter(is_unread), LOG_PARTITIONS
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            existing_df = Sieve(batch_df, key_hash).narrow(
                log.read(log_partitions).filter(is_unread), key_hash
            )
            log_partitions.update(get_partitions(batch_df, LOG_PARTITIONS))
            log.append_once(
                unseen_rows(batch_df, existing_df, POSITION_COLUMNS),
                batch_id,
                rebalance=False,
            )

    StreamJob(stream_df, config.checkpoint, write_batch).drain()

    last_batch_id = group_commits_df.agg(F.max("batch_id")).scalar()
    ingested_df = log.read(log_partitions).filter(
        is_unread & F.col("topic").isin(*config.topics)
    )
    by_topic_partition = ingested_df.groupBy(*TOPIC_PARTITION)
    commits.append(
        by_topic_partition.agg(
            (F.max("msg_offset") + 1).alias("next_offset")
        ).withColumns(
            {
                "consumer_group": F.lit(consumer_group),
                "batch_id": F.coalesce(last_batch_id + 1, F.lit(0)),
                "committed_at": utc_now(),
            }
        )
    )
