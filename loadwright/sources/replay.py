"""Replay recorded rows to a streaming job incrementally to simulate their original arrival."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import DAY, timestamp_literal
from loadwright.operators.bounded import collect_bounded
from loadwright.schemas import TOPIC_PARTITION
from loadwright.session import create_local_dataframe
from loadwright.sources.messages import stream_files
from loadwright.workspace import Workspace

SplitPoints = Sequence[datetime | str]

DEFAULT_DELIVERIES = 3
# Small row groups let tasks split a file, but are too small to benefit from dictionary encoding.
FILE_OPTIONS = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.enable.dictionary": False,
}


class Replay:
    """Split rows, unmodified, into numbered chunks (deliveries) and replay them one at a time.

    Each iteration moves the next delivery into the landing directory. Use as a context manager
    to remove the temporary files on exit.
    """

    def __init__(
        self,
        workspace: Workspace,
        rows: DataFrame,
        delivery_index: Column,
        num_deliveries: int,
        columns: Sequence[str] = ("*",),
    ):
        self._deliveries = num_deliveries
        self._schema = rows.select(*columns).schema
        self._folder = workspace.scratch()
        self.landing = self._folder / "landing"
        self.landing.make_folder()
        (
            rows.select(*columns, delivery_index.alias("delivery"))
            .write.options(**FILE_OPTIONS)
            .partitionBy("delivery")
            .parquet((self._folder / "waiting").uri)
        )

    @classmethod
    def by_time(
        cls,
        workspace: Workspace,
        rows: DataFrame,
        time_col: str,
        splits: SplitPoints = (),
    ) -> Self:
        """Create one delivery ending before each split point, and one for the remaining rows.

        Without split points, the rows are divided into three deliveries of roughly equal size.
        """
        splits = splits or _compute_even_split_points(rows, time_col)
        before_splits = [F.col(time_col) < timestamp_literal(split) for split in splits]
        return cls(workspace, rows, _first_true_index(before_splits), len(splits) + 1)

    @classmethod
    def as_arrived(cls, workspace: Workspace, messages: DataFrame) -> Self:
        """Create three deliveries in per-partition offset order, preserving late arrivals.

        In each partition, a delivery ends just before the first message whose timestamp is at or
        after its split point.
        """
        splits = _compute_even_split_points(messages, "msg_ts")
        offset = F.col("msg_offset")
        min_offsets = [
            F.min(F.when(F.col("msg_ts") >= timestamp_literal(split), offset))
            for split in splits
        ]
        end_offsets = messages.groupBy(*TOPIC_PARTITION).agg(
            F.array(*min_offsets).alias("_ends")
        )
        # Safe to broadcast: one row per topic partition, and `collect_bounded` checks the count.
        end_offsets = F.broadcast(
            create_local_dataframe(
                workspace.spark, collect_bounded(end_offsets), end_offsets.schema
            )
        )
        before_ends = [
            ~(offset >= F.col("_ends")[i]).eqNullSafe(True) for i in range(len(splits))
        ]
        joined = messages.join(end_offsets, list(TOPIC_PARTITION))
        delivery_index = _first_true_index(before_ends)
        return cls(workspace, joined, delivery_index, len(splits) + 1, messages.columns)

    def stream(self) -> DataFrame:
        """Return a stream of the current and future deliveries in the landing directory."""
        return stream_files(self.landing.spark, self.landing.uri, self._schema)

    def deliver(self, delivery_index: int) -> None:
        """Move an entire delivery to the landing directory. No-op if empty or already delivered."""
        pending_dir = self._folder / f"waiting/delivery={delivery_index}"
        if pending_dir.exists():
            pending_dir.move_to(self.landing / str(delivery_index))

    def deliver_all(self) -> None:
        for delivery_index in range(self._deliveries):
            self.deliver(delivery_index)

    def __iter__(self) -> Iterator[int]:
        for delivery_index in range(self._deliveries):
            self.deliver(delivery_index)
            yield delivery_index

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()


def _compute_even_split_points(rows: DataFrame, time_col: str) -> SplitPoints:
    """Return the day boundaries that split the rows into roughly equal deliveries."""
    daily_counts = rows.groupBy(F.to_date(time_col)).count().dropna()
    counts = sorted(collect_bounded(daily_counts)) or [(date.min, 0)]
    running_totals = list(accumulate(count for _, count in counts))
    targets = (
        running_totals[-1] * i / DEFAULT_DELIVERIES
        for i in range(1, DEFAULT_DELIVERIES)
    )
    return [
        str(counts[bisect_left(running_totals, target)][0] + DAY) for target in targets
    ]


def _first_true_index(conditions: Sequence[Column]) -> Column:
    """Return the index of the first true condition, or `len(conditions)` if none is true."""
    indices = (F.when(condition, index) for index, condition in enumerate(conditions))
    return F.coalesce(*indices, F.lit(len(conditions)))
