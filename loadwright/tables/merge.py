"""Upserts into partitioned tables, with cost that scales with the incoming data, not the table."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from loadwright.functions.text import hash_bucket
from loadwright.operators.rows import get_latest_per_key, diff_row_counts
from loadwright.session import cached
from loadwright.tables.partitions import Partition, get_partitions
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table
from loadwright.workspace import Steps

BUCKET = "bucket"
IS_DELETE = "is_delete"
DEFAULT_BUCKETS = 8


def merge_into(
    table: Table,
    updates_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch: BatchId | None = None,
) -> None:
    """Merge partial aggregates into a prepared table with the same schema.

    `aggregate` reduces rows of that schema, for example by summing counts per key. It is applied to
    the updates first, then to their union with the existing rows of the affected partitions.
    """
    if table.is_done_with(batch):
        return
    with cached(aggregate(updates_df)) as agg_df:
        if affected_partitions := get_partitions(agg_df, table.partition_by):
            table.replace(
                affected_partitions,
                aggregate(agg_df.unionByName(table.read(affected_partitions))),
                batch,
            )


def replace_rows(
    table: Table,
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    batch: BatchId | None,
    *,
    new: DataFrame | None = None,
) -> None:
    """Replace the table rows in `before_df` with `after_df`. `keys` must be unique and non-null.

    Only partitions with deleted or updated rows are rewritten; the others are appended to.
    Rows in `new` must not exist yet: they skip the diff and are inserted in the same commit.
    """
    with Steps(table.spark) as steps:
        diff_df = steps.temporary(diff_row_counts(after_df, before_df))
        removed_df = diff_df.filter(F.col("surplus") < 0)
        affected_partitions = get_partitions(removed_df, table.partition_by)
        unchanged_df = table.read(affected_partitions).join(
            removed_df, list(keys), "left_anti"
        )
        added_df = diff_df.filter(F.col("surplus") > 0).drop("surplus")
        if new is not None:
            added_df = added_df.unionByName(new)
        table.replace(affected_partitions, unchanged_df.unionByName(added_df), batch)


@dataclass(frozen=True, eq=False)
class MergeOnReadTable:
    """Maintains the latest row per key from out-of-order inserts, updates and deletes.

    `apply` only appends a batch's latest changes to the change log `changes`, and `read` merges
    them with the base `table`. `fold` compacts the log into `table`, which keeps reads cheap; run
    it often enough for consumers that query the base table directly.

    A delete specifies only the first key column, the owner key, and removes all of that owner's
    rows that are not newer by `order`. Each owner's latest delete survives compaction as a
    tombstone, so late-arriving rows cannot restore deleted data. Applying changes is idempotent.

    Both tables are partitioned by `bucket`, a hash of the owner key, and store the bucket count as
    a table property.
    """

    table: Table
    changes: Table
    keys: Sequence[str]
    order: Sequence[str]
    tie_breakers: Sequence[Column | str] = ()
    buckets: int = DEFAULT_BUCKETS

    def prepare(self, change_schema: StructType) -> None:
        """Prepare both tables for `change_schema`: the data columns plus the `is_delete` flag."""
        fields = [*change_schema, StructField(BUCKET, IntegerType())]
        self.table.prepare(
            StructType([field for field in fields if field.name != IS_DELETE])
        )
        self.changes.prepare(StructType(fields))
        for table in (self.table, self.changes):
            table.pin("buckets", self.buckets)

    def apply(self, changes_df: DataFrame, batch: BatchId | None = None) -> None:
        latest_df = self._newest(changes_df, [*self.keys, IS_DELETE])
        bucket = hash_bucket(self._owner, self.buckets)
        self.changes.append_once(latest_df.withColumn(BUCKET, bucket), batch)

    def read(self) -> DataFrame:
        return self._resolved().drop(BUCKET)

    def fold(self) -> None:
        """Compact the change log. The base table is written first, so a crash loses no data."""
        self.table.recover()
        self.changes.recover()
        buckets = self.changes.partitions()
        self.table.replace(buckets, self._resolved(buckets))
        self.changes.replace(buckets, self._newest_deletes(buckets))

    @property
    def _owner(self) -> str:
        return self.keys[0]

    def _newest(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return get_latest_per_key(df, keys, [*self.order, *self.tie_breakers])

    def _newest_deletes(self, buckets: Collection[Partition] | None) -> DataFrame:
        deletes_df = self.changes.read(buckets).filter(IS_DELETE)
        return get_latest_per_key(deletes_df, [self._owner], self.order)

    def _resolved(self, buckets: Collection[Partition] | None = None) -> DataFrame:
        upserts_df = (
            self.changes.read(buckets).filter(~F.col(IS_DELETE)).drop(IS_DELETE)
        )
        version = F.struct(*self.order)
        deletes_df = self._newest_deletes(buckets).select(
            self._owner, version.alias("_deleted_at")
        )
        return (
            self._newest(upserts_df.unionByName(self.table.read(buckets)), self.keys)
            .join(deletes_df, self._owner, "left")
            .filter(F.col("_deleted_at").isNull() | (version > F.col("_deleted_at")))
            .select(*upserts_df.columns)
        )
