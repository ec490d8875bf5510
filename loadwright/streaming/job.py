"""Checkpointed `foreachBatch` jobs that run on a schedule or as long-running queries."""

import json
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwright.filesystem import Location
from loadwright.session import require_arguments
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming DataFrame with its checkpoint location and batch writer.

    Spark retries a batch if a run fails before committing it to the checkpoint, so `write_batch`
    must be idempotent. Passing the `BatchId` to the table write ensures this.
    """

    stream: DataFrame
    checkpoint: str
    write_batch: Callable[[DataFrame, BatchId], None]

    def __post_init__(self) -> None:
        require_arguments(checkpoint=self.checkpoint)

    def drain(self) -> None:
        """Process all data available since the last checkpoint, commit progress and stop."""
        with self._started(availableNow=True) as query:
            query.awaitTermination()

    def running(self, interval: timedelta) -> AbstractContextManager[StreamingQuery]:
        """Run the query for the duration of a `with` block, triggering once per `interval`."""
        return self._started(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )

    @contextmanager
    def _started(self, **trigger: bool | str) -> Iterator[StreamingQuery]:
        metadata_file = Location(self.stream.sparkSession, self.checkpoint) / "metadata"

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            self.write_batch(
                batch_df, BatchId(json.loads(metadata_file.read_text())["id"], epoch_id)
            )

        writer = self.stream.writeStream.option("checkpointLocation", self.checkpoint)
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
        try:
            yield query
        finally:
            query.stop()


def wait_for_available_data(query: StreamingQuery) -> None:
    """Block until a running query has written all data that arrived before this call."""
    # The first call can return early if a poll listed the source just before the input arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def append_stream(
    stream: DataFrame, table: Table, checkpoint: str, *, rebalance: bool = False
) -> StreamJob:
    """Append every row of a stream to a table exactly once."""
    table.prepare(stream.schema)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append_once(batch_df, batch_id, rebalance=rebalance)

    return StreamJob(stream, checkpoint, write_batch)
