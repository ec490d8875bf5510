"""Ingestion configuration and the basic job, which writes one timestamped log row per message."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.operators.messages import parse_bodies, with_load_timestamps
from loadwright.schemas import (
    LOAD_SHIFT_HOURS,
    LOAD_TIMESTAMP_COLUMNS,
    LOG_PARTITIONS,
    PAYLOAD_SCHEMA,
)
from loadwright.session import require_arguments
from loadwright.sources.messages import MessageSource
from loadwright.streaming.job import StreamJob, append_stream
from loadwright.tables.table import Table

LOG_COLUMNS = ("payload.*", *LOAD_TIMESTAMP_COLUMNS)


@dataclass(frozen=True, eq=False)
class IngestionConfig:
    """Source topics, target table and checkpoint location for an ingestion job.

    `payload_schema` supports additive schema evolution between runs: new fields are added to the
    table and read as null for existing rows. `clock` overrides the current UTC load time with a
    literal or a message envelope column.
    """

    spark: SparkSession
    source: MessageSource
    topics: Sequence[str]
    output_table: str
    output_path: str
    checkpoint: str
    payload_schema: StructType | str = PAYLOAD_SCHEMA
    clock: Column | None = None
    shift_hours: int = LOAD_SHIFT_HOURS

    def __post_init__(self) -> None:
        require_arguments(
            source=self.source,
            topics=self.topics,
            output_table=self.output_table,
            output_path=self.output_path,
            checkpoint=self.checkpoint,
        )
        if isinstance(self.topics, str):
            raise TypeError("topics must be a list of names")

    @property
    def log(self) -> Table:
        return Table(self.spark, self.output_table, self.output_path, LOG_PARTITIONS)

    def messages(self) -> DataFrame:
        """Return the stream of message envelopes with a parsed `payload` and load timestamps.

        Timestamps are part of the streaming plan, so a replayed batch keeps its original load time.
        """
        parsed_df = parse_bodies(
            self.source.read(self.spark, self.topics), self.payload_schema
        )
        return with_load_timestamps(parsed_df, self.clock, self.shift_hours)


def ingest_all_messages(
    config: IngestionConfig, *, rebalance: bool = False
) -> StreamJob:
    """Append exactly one row per message, with null payloads for tombstones and malformed bodies.

    By default there is no shuffle: a batch has one load date, and each task writes its own input.
    Set `rebalance` if `clock` varies by row; otherwise each task writes a small file per date.
    """
    stream_df = config.messages().select(*LOG_COLUMNS)
    return append_stream(stream_df, config.log, config.checkpoint, rebalance=rebalance)
