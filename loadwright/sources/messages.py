"""Message source protocol for ingestion, and a Parquet file implementation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.filesystem import Location
from loadwright.schemas import ENVELOPE_SCHEMA
from loadwright.session import require_arguments
from loadwright.tables.partitions import sql_text

Offsets = Mapping[tuple[str, int], int]
"""Inclusive starting offsets keyed by (topic, partition). Partitions may be omitted."""


class MessageSource(Protocol):
    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Return a stream of messages from the given topics, using `schemas.ENVELOPE_SCHEMA`."""

    def starting_at(self, start_offsets: Offsets) -> Self:
        """Return a source that starts at these offsets. Unlisted partitions are read in full."""


@dataclass(frozen=True)
class FileSource:
    """Message source backed by a Parquet file or a directory that receives new Parquet files.

    Set at most one of the two batch limits. With neither, a batch reads the entire backlog.
    """

    path: str
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    starts: Offsets = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_arguments(path=self.path)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        limits = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "maxBytesPerTrigger": self.max_bytes_per_batch,
        }
        options = {name: limit for name, limit in limits.items() if limit is not None}
        messages = stream_files(spark, self.path, ENVELOPE_SCHEMA, **options)
        return messages.filter(
            F.col("topic").isin(*topics) & build_start_offset_filter(self.starts)
        )

    def starting_at(self, start_offsets: Offsets) -> Self:
        return replace(self, starts=start_offsets)


def build_start_offset_filter(start_offsets: Offsets) -> Column:
    """Build a predicate that excludes messages before their partition's starting offset.

    Columns are compared directly with literals so predicate pushdown can skip Parquet row groups.
    """
    conditions = [
        f"(topic != {sql_text(topic)} OR msg_partition != {partition:d} OR msg_offset >= {start:d})"
        for (topic, partition), start in sorted(start_offsets.items())
    ]
    return F.expr(" AND ".join(conditions) or "true")


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, **options: int
) -> DataFrame:
    """Stream a single Parquet file, or all Parquet files arriving under a directory."""
    location = Location(spark, path)
    if location.is_file():
        # Spark's file stream source rejects a single file path but accepts a glob that matches it.
        directory, _, name = location.uri.rpartition("/")
        path = f"{directory}/{{{name}}}"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)
