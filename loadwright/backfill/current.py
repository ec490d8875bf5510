"""Current and forward-filled client views. Unlike the monthly mart, both apply cancellations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.backfill.versions import filter_valid_client_states, is_active
from loadwright.functions.dates import is_month_key
from loadwright.operators.rows import get_latest_per_key
from loadwright.tables.merge import DEFAULT_BUCKETS, IS_DELETE, MergeOnReadTable
from loadwright.tables.table import Table


class CurrentClients:
    """Merge-on-read table of clients whose latest state is active, built from both snapshot feeds.

    Timestamp ties prefer a cancellation, then the higher account code, then the daily feed.
    Batches may arrive out of order or be replayed. Both tables are partitioned by `bucket`.
    """

    def __init__(
        self, clients_table: Table, changes_table: Table, buckets: int = DEFAULT_BUCKETS
    ):
        self._rows = MergeOnReadTable(
            clients_table,
            changes_table,
            keys=["client_id"],
            order=["snapshot_timestamp"],
            tie_breakers=["bon", F.col("origin") == "daily"],
            buckets=buckets,
        )

    def merge(self, snapshots: DataFrame, origin: str) -> None:
        """Merge one batch from the `monthly` or `daily` feed."""
        changes = (
            filter_valid_client_states(snapshots)
            .filter(F.col("snapshot_timestamp").isNotNull())
            .select(
                "client_id",
                "bon",
                "snapshot_timestamp",
                F.lit(origin).alias("origin"),
                (~is_active()).alias(IS_DELETE),
            )
        )
        self._rows.prepare(changes.schema)
        self._rows.apply(changes)

    def read(self) -> DataFrame:
        return self._rows.read()

    def fold(self) -> None:
        """Compact all pending changes into the base clients table."""
        self._rows.fold()


def forward_fill_active_clients(
    snapshots: DataFrame, months: Sequence[str]
) -> DataFrame:
    """For each month, return the clients whose latest state as of that month is active."""
    month = F.col("snapshot_month")
    states = filter_valid_client_states(snapshots).filter(
        (month <= max(months)) & is_month_key(month)
    )
    month_end_states = get_latest_per_key(
        states,
        ["client_id", "snapshot_month"],
        ["snapshot_timestamp", "is_cancel", "bon"],
    )
    next_month = F.lead(month).over(Window.partitionBy("client_id").orderBy(month))
    is_superseded = (F.col("next_month") <= F.col("mondate")).eqNullSafe(True)
    return (
        month_end_states.withColumn("next_month", next_month)
        .filter(is_active())
        .withColumn("mondate", F.explode(F.lit(sorted(set(months)))))
        .filter((month <= F.col("mondate")) & ~is_superseded)
        .select(
            "mondate",
            "client_id",
            "bon",
            "snapshot_timestamp",
            month.alias("source_month"),
        )
    )
